"""Employment-type imputation (held-out accuracy) and the volume forecast (brute force)."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpay.plans import catalog, models
from civicpay.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_imputation_covers_exactly_the_invalid_lines(spark, folder):
    path = data_dir(folder)
    got = catalog.employment_type_imputation(spark, path)
    want = duckdb.connect().execute(
        "SELECT count(*) FROM read_parquet(?) WHERE full_or_part_time IS NULL "
        "OR full_or_part_time NOT IN ('F', 'P')", [os.path.join(path, "roster.parquet")]).fetchone()[0]
    rows = got.collect()
    assert len(rows) == want
    assert {r["predicted_full_or_part_time"] for r in rows} <= {"F", "P"}
    assert all(0.0 <= r["probability_full_time"] <= 1.0 for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_imputation_beats_majority_on_held_out_lines(spark, folder):
    roster = tables.roster(spark, data_dir(folder))
    known = models.has_valid_employment_type(roster)
    bucket = F.abs(F.xxhash64("name", "job_titles", "department", "annual_salary", "hourly_rate")) % 5
    train, held = known.filter(bucket != 0), known.filter(bucket == 0)
    scored = models.predict_employment_type(models.fit_employment_model(train), held)
    right = F.col("predicted_full_or_part_time") == F.col("full_or_part_time")
    acc = scored.select(F.avg(right.cast("double"))).first()[0]
    share_f = held.select(F.avg((F.col("full_or_part_time") == "F").cast("double"))).first()[0]
    assert acc >= max(share_f, 1 - share_f) + 0.02, (acc, share_f)


def _brute_forecast(rows, horizon, history):
    """numpy least squares over zero-filled months of each reason."""
    months = sorted({m for m, _, _ in rows})
    last_y, last_m = map(int, months[-1].split("-"))

    def index(m):
        y, mo = map(int, m.split("-"))
        return (y - last_y) * 12 + (mo - last_m)

    series: dict = {}
    for m, d, c in rows:
        t = index(m)
        if t > -history:
            series.setdefault(d, np.zeros(history))[t + history - 1] += c
    out = {}
    x = np.arange(-(history - 1), 1, dtype=float)
    for d, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        for h in range(1, horizon + 1):
            total = last_y * 12 + (last_m - 1) + h
            month = f"{total // 12:04d}-{total % 12 + 1:02d}"
            out[(d, month, h)] = max(0.0, intercept + slope * h)
    return out


def _check(got_df, rows, horizon, history):
    got = {(r["description"], r["month"], r["horizon"]): r["forecast"] for r in got_df.collect()}
    want = _brute_forecast(rows, horizon, history)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k


def test_forecast_of_built_series(spark):
    # Made-up monthly counts: gaps, a year boundary, a reason seen only before
    # the fitted window, one falling to zero and one rising.
    rows = [("2022-11", "old", 9), ("2023-03", "rise", 1), ("2023-06", "rise", 3),
            ("2023-12", "rise", 5), ("2024-01", "rise", 8), ("2024-02", "rise", 9),
            ("2023-05", "fall", 30), ("2023-06", "fall", 20), ("2024-02", "fall", 1),
            ("2024-02", "once", 4)]
    df = spark.createDataFrame(rows, "month string, description string, count bigint")
    _check(models.reimbursement_volume_forecast(df, horizon=3, history=12), rows, 3, 12)
    _check(models.reimbursement_volume_forecast(df, horizon=2, history=4), rows, 2, 4)
    _check(models.reimbursement_volume_forecast(df), rows, 3, 16)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_of_tables(spark, folder):
    monthly = catalog.monthly_reasons(spark, data_dir(folder))
    rows = [tuple(r) for r in monthly.collect()]
    first, last = (int(m[:4]) * 12 + int(m[5:]) for m in (min(rows)[0], max(rows)[0]))
    _check(catalog.reimbursement_volume_forecast(spark, data_dir(folder)), rows, 3, last - first + 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_imputed_mix_fills_every_line(spark, folder):
    path = data_dir(folder)
    roster = tables.roster(spark, path)
    filled = models.impute_employment_type(roster)
    assert filled.count() == roster.count()
    assert filled.filter(~F.col("full_or_part_time").isin("F", "P")
                         | F.col("full_or_part_time").isNull()).count() == 0
    mix = {r["department"]: (r["F"], r["P"]) for r in catalog.imputed_employment_mix(spark, path).collect()}
    plain = {r["department"] for r in catalog.employment_mix(spark, path).collect()}
    assert set(mix) >= plain
    for dept, (f, p) in mix.items():
        assert f + p == pytest.approx(1.0), dept
    lines = {r[0]: r[1] for r in roster.filter(F.col("department").isNotNull())
             .groupBy("department").count().collect()}
    valid = {r[0]: (r[1], r[2]) for r in models.has_valid_employment_type(roster)
             .filter(F.col("department").isNotNull()).groupBy("department")
             .agg(F.count_if(F.col("full_or_part_time") == "F"), F.count(F.lit(1))).collect()}
    for dept, n in lines.items():
        known_f, known = valid.get(dept, (0, 0))
        # Imputed lines can only move the share within what the unknown lines allow.
        assert known_f / n - 1e-9 <= mix[dept][0] <= (known_f + n - known) / n + 1e-9, dept
