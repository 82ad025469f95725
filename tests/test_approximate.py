"""Approximate summaries stay within their stated error, checked against exact counts."""

from __future__ import annotations

import bisect
import math
import os

import duckdb
import pytest

from civicpay.plans import catalog
from tests.conftest import data_dir


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("reimbursement_docs", "roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r["department"]: r for r in catalog.salary_quantiles_by_department(spark, path).collect()}
    rows = _duck(path, "SELECT department, annual_salary FROM roster WHERE department IS NOT NULL "
                       "AND annual_salary IS NOT NULL AND NOT isnan(annual_salary)")
    values: dict[str, list[float]] = {}
    for dept, sal in rows:
        values.setdefault(dept, []).append(sal)
    assert set(got) == set(values)
    for dept, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[dept]["lines"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[dept][name]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert hi > lo, f"{dept} {name}={v} is not a salary of the department"
            target = q * n
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1e-9, (dept, name, v, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_vouchers_error(spark, folder):
    path = data_dir(folder)
    got = {r["department"]: r for r in catalog.approx_vouchers_per_department(spark, path).collect()}
    exact = _duck(path, "SELECT department, COUNT(*), COUNT(DISTINCT voucher_number) FROM reimbursement_docs "
                        "WHERE department IS NOT NULL AND voucher_number IS NOT NULL GROUP BY department")
    assert set(got) == {d for d, _, _ in exact}
    for dept, docs, vouchers in exact:
        row = got[dept]
        assert row["documents"] == docs
        assert row["vouchers"] <= docs
        allowed = 0.05 * vouchers if vouchers >= 1000 else max(0.05 * vouchers, 10)
        assert abs(row["vouchers"] - vouchers) <= allowed, (dept, row["vouchers"], vouchers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    path = data_dir(folder)
    got = {r["vendor_name"]: r["estimated_documents"] for r in catalog.heavy_hitter_payees(spark, path).collect()}
    n = _duck(path, "SELECT COUNT(*) FROM reimbursement_docs")[0][0]
    counts = dict(_duck(path, "SELECT vendor_name, COUNT(*) FROM reimbursement_docs "
                              "WHERE vendor_name IS NOT NULL GROUP BY vendor_name"))
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n and est <= n
    assert math.isfinite(n)
