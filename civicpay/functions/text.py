"""Text helpers: folding names and reading missing-value spellings."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The spellings a CSV feed uses for a missing value, read as NULL in every column.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "None",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Trim white space at both ends and lower-case (Unicode-aware)."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def fold_spaces(c: Column | str) -> Column:
    """:func:`fold`, with every inner run of white space made one space."""
    return F.regexp_replace(fold(c), r"(?U)\s+", " ")


def null_if_missing_token(c: Column | str) -> Column:
    """NULL when the text is one of the missing-value spellings."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)


def nan_to_null(c: Column | str) -> Column:
    """NULL in place of NaN for a double column."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
