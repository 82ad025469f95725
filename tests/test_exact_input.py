"""Input that is easy to misread: nested JSON, odd CSV, malformed amounts, similar folder names."""

from __future__ import annotations

import datetime
import json
import logging
import os

import pytest

from civicpay.functions.money import amount_or_zero
from civicpay.plans import catalog
from civicpay.session import stable_dir
from tests.conftest import data_dir

NOW = datetime.datetime(2024, 1, 1)
PAGES = "page_id bigint, page_offset int, http_status int, body string"
FILES = "file_id bigint, fetched_at timestamp, http_status int, body string"


def made_up_pages(spark, *bodies):
    """Made-up feed responses."""
    return spark.createDataFrame([(i, 0, 200, body) for i, body in enumerate(bodies)], PAGES)


def test_amounts_are_numbers_or_fail(spark):
    fine = spark.createDataFrame([("12.50",), (" -3 ",), ("1e2",), (None,), ("NaN",)], "amount string")
    assert [r[0] for r in fine.select(amount_or_zero("amount")).collect()] == [12.5, -3, 100, 0, 0]
    for text in ("12f", "12d", "Infinity", "0x1p3", "", "1,250.00"):
        with pytest.raises(Exception, match="unreadable amount"):
            spark.createDataFrame([(text,)], "amount string").select(amount_or_zero("amount")).collect()


def test_similar_folders_have_their_own_tables(spark):
    folders = ["/data/a-b", "/data/a_b", "/one/" + "x" * 100, "/two/" + "x" * 100]
    assert len({stable_dir(spark, "job", folder) for folder in folders}) == 4
    assert stable_dir(spark, "job", "/data/a-b/") == stable_dir(spark, "job", "/data/a-b")


def test_loads_report_count_and_first_rows(spark, caplog):
    with caplog.at_level(logging.INFO, "civicpay"):
        docs, roster = (load(spark, data_dir("odd")) for load in (catalog.load_reimbursements, catalog.load_roster))
    said = [record.args for record in caplog.records]
    assert [args[0] for args in said] == [docs.count(), roster.count()]
    assert [row["_row_id"] for row in said[0][1]] == [r[0] for r in docs.select("_row_id").orderBy("_row_id").take(5)]


def test_joined_table_is_stored(spark):
    joined = catalog.employee_reimbursements(spark, data_dir("odd"))
    stored = spark.read.parquet(stable_dir(spark, "employee_reimbursements", data_dir("odd")))
    assert stored.columns == joined.columns and stored.count() == joined.count() > 0
