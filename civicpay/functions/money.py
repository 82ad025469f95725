"""Amounts: the reimbursement feed carries money as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number as text: optional sign, digits with an optional point and
# fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# What the reports read as a number: either side of the point may be left out.
READABLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Amount text as a double; NULL and NaN give NULL.

    Any other text (``abc``, ``1,250.00``, ``12f``, ``Infinity``) fails the job instead of
    silently becoming NULL or a number that nobody wrote.
    """
    text = F.trim(_col(c).cast("string"))
    return (F.when(text.isNull() | (F.lower(text) == "nan"), F.lit(None))
             .when(text.rlike(READABLE_PATTERN), text.cast("double"))
             .otherwise(F.raise_error(F.concat(F.lit("unreadable amount: "), text))))


def amount_or_zero(c: Column | str) -> Column:
    """Amount text as a double with NULL and NaN counted as 0."""
    return F.coalesce(parse_amount(c), F.lit(0.0))


def is_decimal_text(c: Column | str) -> Column:
    """Whether the text is a plain decimal number (no NaN, no infinity)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def amount_kind(c: Column | str) -> Column:
    """Classify an amount text: missing, nan, zero, negative, unreadable, or NULL if fine.

    Unreadable is what :func:`parse_amount` fails on.
    """
    text = _col(c)
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(READABLE_PATTERN), trimmed).try_cast("double")
    return (F.when(text.isNull(), F.lit("missing"))
             .when(F.lower(trimmed) == "nan", F.lit("nan"))
             .when(number.isNull(), F.lit("unreadable"))
             .when(number == 0, F.lit("zero"))
             .when(number < 0, F.lit("negative")))
