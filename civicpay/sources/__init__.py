"""Reading the feeds and the staged tables, and writing them."""
