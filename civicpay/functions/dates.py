"""Payment dates: ISO local date-times held as text, without a zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO local date, optionally followed by T and a time with an optional fraction.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_payment_date(c: Column | str) -> Column:
    """True unless the date is NULL or the empty string."""
    col = _col(c)
    return col.isNotNull() & (col != "")


def payment_timestamp(c: Column | str) -> Column:
    """The text as a TIMESTAMP_NTZ; NULL or empty gives NULL.

    A timestamp without a zone keeps the written wall-clock value whatever the
    session time zone.  Text that is not a whole ISO date (``2022``, ``soon``,
    month 13) fails the job instead of being guessed.
    """
    col = _col(c)
    text = (F.when(~has_payment_date(col), F.lit(None))
             .when(col.rlike(ISO_LOCAL_PATTERN), col)
             .otherwise(F.raise_error(F.concat(F.lit("unreadable payment date: "), col))))
    return text.cast("timestamp_ntz")


def payment_day(c: Column | str) -> Column:
    """The date part of the payment date."""
    return payment_timestamp(c).cast("date")


def month_label(day: Column | str) -> Column:
    """A date's calendar month as ``yyyy-MM`` text."""
    return F.substring(_col(day).cast("string"), 1, 7)


def payment_month(c: Column | str) -> Column:
    """The calendar month of the payment date as ``yyyy-MM``."""
    return month_label(payment_day(c))


def is_iso_local_datetime(c: Column | str) -> Column:
    """Whether the text is an ISO local date or date-time naming a real instant."""
    col = _col(c)
    shaped = col.rlike(ISO_LOCAL_PATTERN)
    # The pattern fixes the shape; the cast rejects month 13, 30 February or
    # hour 25.
    parsed = F.when(shaped, col).try_cast("timestamp_ntz")
    return F.coalesce(shaped & parsed.isNotNull(), F.lit(False))


def readable_payment_day(c: Column | str) -> Column:
    """The date part of an ISO payment date, or NULL when it is missing or unreadable."""
    col = _col(c)
    return F.when(is_iso_local_datetime(col), col).try_cast("timestamp_ntz").cast("date")
