"""Operators that prepare web-scale text for training language models.

Each module holds one operator over DataFrames with a ``doc_id`` and a ``text`` column (or
pages, or vectors); :mod:`civicpay.llm.jobs` applies them to the tables of a data folder.
Nothing else in the library imports this subpackage.
"""
