"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, kept string, score string, _row int"


@pytest.fixture()
def documents(spark):
    """A function that makes documents with extra columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, text, "k", "s", 7) for i, text in rows], SCHEMA)
    return make
