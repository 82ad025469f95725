"""Each job agrees with its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from civicpay.plans import catalog
from civicpay.plans.sql import reference_sql
from tests.compare import rows_match
from tests.conftest import data_dir

TABLES = ("reimbursement_docs", "roster", "reimbursement_pages", "roster_files", "roster_snapshots")

# Jobs whose row order is part of the result.
ORDERED = {
    "top_reimbursements", "employment_mix", "avg_salary_by_department",
    "avg_hourly_rate_by_department", "vouchers_per_person", "monthly_reasons",
    "monthly_voucher_series", "top_salary_departments", "top_hourly_departments",
    "monthly_reasons_2022_2023", "monthly_change", "pay_summary",
    "reimbursement_totals_by_department", "monthly_reimbursement_amounts",
    "department_monthly_reasons", "reimbursement_per_head", "person_reimbursement_totals",
    "top_payees", "department_headcount", "salary_histogram_by_department", "join_fanout_by_key",
    "department_monthly_trend", "reason_taxonomy",
}

SQL = reference_sql()


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    job = getattr(catalog, name)
    got = [tuple(r) for r in job(spark, path).collect()]
    want = duck_rows(path, SQL[name])
    ok, why = rows_match(got, want, ordered=name in ORDERED)
    assert ok, f"{name} on {folder}: {why}"
