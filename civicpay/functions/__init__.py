"""Column expressions shared by the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from civicpay.functions.money import amount_or_zero, parse_amount, amount_kind, is_decimal_text
from civicpay.functions.dates import (payment_timestamp, payment_day, payment_month,
                                      month_label, has_payment_date, is_iso_local_datetime,
                                      readable_payment_day)
from civicpay.functions.text import fold, fold_spaces, null_if_missing_token, MISSING_TOKENS, nan_to_null

__all__ = [
    "amount_or_zero", "parse_amount", "amount_kind", "is_decimal_text",
    "payment_timestamp", "payment_day", "payment_month", "month_label", "has_payment_date",
    "is_iso_local_datetime", "readable_payment_day", "fold", "fold_spaces", "null_if_missing_token", "MISSING_TOKENS", "nan_to_null",
]
