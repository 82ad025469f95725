"""Roster loads, payee matching and repeated payments on small made-up tables, against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicpay.functions import payment_day
from civicpay.operators.joins import join_common_keys
from civicpay.operators.windows import repeat_rows
from civicpay.plans import catalog, identities, payments, reports, roster_loads
from civicpay.sources import tables
from civicpay.sources.tables import DOCUMENTS_DDL, ROSTER_COLUMNS, ROSTER_DDL
from tests.conftest import data_dir

DAYS = [datetime.date(2022, m, 1) for m in (1, 4, 7, 10)]


def lines_of(frame):
    return Counter(tuple(map(repr, r)) for r in frame.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_load_reads_back_from_the_history(spark, folder):
    loads = tables.roster_loads(spark, data_dir(folder))
    history = catalog.roster_history(spark, data_dir(folder)).persist()
    plain = roster_loads._lines(loads)
    for (day,) in loads.select("snapshot_date").distinct().collect():
        assert lines_of(roster_loads.roster_on(history, day)) == lines_of(
            plain.filter(F.col("snapshot_date") == day).drop("snapshot_date"))
    history.unpersist()


def made_up_loads(spark, rows):
    """Loads from (load number, name, salary) with all else equal or missing."""
    return spark.createDataFrame([(DAYS[i], name, None, None, "F", None, None, pay, None) for i, name, pay in rows],
                                 f"snapshot_date date, {ROSTER_DDL}")


def test_history_starts_a_row_when_a_line_returns_or_changes_its_copies(spark):
    loads = made_up_loads(spark, [(0, "A", 1.0), (1, "B", 1.0), (2, "A", 1.0), (2, "A", 1.0), (3, "A", 1.0),
                                  (0, None, float("nan")), (1, None, None), (2, None, None), (3, None, None)])
    found = {(r.name, r.copies, r.valid_from, r.valid_to) for r in roster_loads.roster_history(loads).collect()}
    assert found == {("A", 1, DAYS[0], DAYS[1]), ("B", 1, DAYS[1], DAYS[2]), ("A", 2, DAYS[2], DAYS[3]),
                     ("A", 1, DAYS[3], None), (None, 1, DAYS[0], None)}
    assert roster_loads.roster_history(loads.limit(0)).count() == 0


def test_changes_pair_what_is_left_in_order_of_pay(spark):
    loads = made_up_loads(spark, [(0, "A", 3.0), (0, "A", 1.0), (0, "A", 2.0), (0, "A", 2.0), (0, "B", 9.0),
                                  (1, "A", 2.0), (1, "A", None), (1, "A", 5000.0), (1, None, 1.0), (1, None, 1.0)])
    found = roster_loads.roster_changes_between_loads(loads).select(
        "snapshot_date", "name", "change", "old_annual_salary", "new_annual_salary").collect()
    day = DAYS[1]
    assert Counter(map(tuple, found)) == Counter([
        (day, "A", "changed", 1.0, 5000.0), (day, "A", "changed", 2.0, None), (day, "A", "removed", 3.0, None),
        (day, "B", "removed", 9.0, None), (day, None, "added", None, 1.0), (day, None, "added", None, 1.0)])
    assert roster_loads.roster_changes_between_loads(loads.filter(F.col("snapshot_date") == day)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_explain_the_difference_in_lines(spark, folder):
    sizes = dict(tables.roster_loads(spark, data_dir(folder)).groupBy("snapshot_date").count().collect())
    changes = catalog.roster_changes_between_loads(spark, data_dir(folder)).groupBy("snapshot_date", "change").count()
    n = {(r.snapshot_date, r.change): r["count"] for r in changes.collect()}
    days = sorted(sizes)
    for before, day in zip(days, days[1:]):
        assert n.get((day, "added"), 0) - n.get((day, "removed"), 0) == sizes[day] - sizes[before]


def made_up_documents(spark, rows):
    """Documents from (_row_id, voucher, amount, payment date, payee, department)."""
    return spark.createDataFrame([(i, v, a, d, p, "TRAVEL", dep, datetime.datetime(2022, 1, 1))
                                  for i, v, a, d, p, dep in rows], DOCUMENTS_DDL)


def test_payments_before_between_and_after_employment(spark):
    loads = made_up_loads(spark, [(1, "GAP", 1.0), (3, "GAP", 1.0), *((i, "ALWAYS", 1.0) for i in range(4)), (2, None, 1.0)])
    docs = made_up_documents(spark, [
        (1, "v", "1", "2022-01-01", "GAP", None), (2, "v", "1", "2022-04-01T23:59:59.999", "GAP", None),
        (3, "v", "1", "2022-09-30", "GAP", None), (4, "v", "1", "2021-12-31", "GAP", None),
        (5, "v", "1", "2022-08-01", "ALWAYS", None), (6, "v", "1", "2022-08-01", "FIRM", None),
        (7, "v", "1", "", "GAP", None), (8, "v", "1", None, "GAP", None), (9, "v", "1", "2022-08-01", None, None)])
    found = roster_loads.payments_outside_employment(docs, loads).orderBy("_row_id").collect()
    assert [tuple(r)[0::1][3:] for r in found] == [(DAYS[0], None, DAYS[1]), (DAYS[2], DAYS[1], DAYS[3])]
    assert [r._row_id for r in found] == [1, 3]


def test_turnover_tells_moves_from_departures(spark):
    rows = [(0, "STAYS", "X"), (0, "moves ", "X"), (1, "MOVES", "Y"), (1, "MOVES", "Y"), (1, "STAYS", "X"), (0, "LEAVES", None),
            (2, "LEAVES", None), (2, "STAYS", "X"), (2, "STAYS", "Y"), (2, None, "Y")]
    loads = spark.createDataFrame([(DAYS[i], name, dep) for i, name, dep in rows],
                                  "snapshot_date date, name string, department string")
    found = {(DAYS.index(r[0]), r[1]): tuple(r)[2:] for r in roster_loads.workforce_turnover(loads).collect()}
    # previous, joined, moved in, departed, moved out, employees
    assert found == {(1, "X"): (2, 0, 0, 0, 1, 1), (1, "Y"): (0, 0, 1, 0, 0, 1), (1, None): (1, 0, 0, 1, 0, 0),
                     (2, "X"): (1, 0, 0, 0, 0, 1), (2, "Y"): (1, 0, 1, 1, 0, 1), (2, None): (0, 1, 0, 0, 0, 1)}


def roster_download(file_id, day, text, status=200):
    return file_id, datetime.datetime.fromisoformat(f"{day}T23:30:00"), status, text


def test_payees_match_by_department_then_by_a_name_only_one_employee_has(spark):
    roster = spark.createDataFrame(
        [(name, None, dep, None, None, None, None, None) for name, dep in [
            ("Ärm,  A", "FIRE"), ("ÄRM,  A ", "FIRE"), ("TWO,  B", "FIRE"), ("two,  b", "POLICE"), ("LOST,  C", None)]], ROSTER_DDL)
    docs = made_up_documents(spark, [(i, None, None, None, p, d) for i, (p, d) in enumerate([
        (" ärm,  a\t", None), ("ÄRM,  A", "POLICE"), ("ÄRM,  A", "FIRE"), ("TWO,  B", "POLICE"), ("TWO,  B", "OTHER"),
        ("TWO,  B", None), ("LOST,  C", None), (None, "FIRE"), ("FIRM", "FIRE")])])
    found = [tuple(r)[1:] for r in identities.match_payees_to_employees(roster, docs).orderBy("_row_id").collect()]
    assert found == [("name", "ärm,  a", "FIRE"), ("name", "ärm,  a", "FIRE"), ("department", "ärm,  a", "FIRE"),
                     ("department", "two,  b", "POLICE"), ("ambiguous", None, None), ("ambiguous", None, None),
                     ("none", None, None), ("none", None, None), ("none", None, None)]


def test_rows_of_common_keys_join_like_all_others(spark):
    # 0 holds a third of the rows, 1 to 1500 are rare, and some rows have no key.
    left = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 1500 + 1).alias("key"))
    right = spark.range(0, 1200).select(F.col("id").alias("k"), (F.col("id") * 2).alias("double"))
    for how in ("inner", "left"):
        got = join_common_keys(left, right, "key", "k", how)
        assert lines_of(got) == lines_of(left.join(right, F.col("key") == F.col("k"), how))
    plan = join_common_keys(left, right, "key", "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_rows_repeat_in_blocks(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7)], "x string, n long")
    found = sorted((r.x, r.i) for r in repeat_rows(rows, "n", "i", block=3).collect())
    assert found == [("b", 0)] + [("c", i) for i in range(7)]


def repeated(rows, days=30):
    """Every payment with the last earlier one under another voucher, by looking at all pairs."""
    out = {}
    for i, v, a, d, p, _ in rows:
        earlier = [(e, j) for j, w, b, e, q, _ in rows if p == q and float(a) == float(b) and v != w and (e, j) < (d, i)
                   and (datetime.date.fromisoformat(d) - datetime.date.fromisoformat(e)).days <= days]
        if earlier:
            out[i] = max(earlier)[1]
    return out


@pytest.mark.parametrize("block_bits", [0, 2, 20])
def test_repeated_payments_against_all_pairs(spark, block_bits):
    draw = random.Random(block_bits)
    rows = [(i, f"RV{draw.randrange(3)}", draw.choice(["250", "250.00", "9"]),
             str(datetime.date(2022, 1, 1) + datetime.timedelta(draw.choice([0, 1, 1, 2, 40, 41, 80]))),
             draw.choice("AAAAB"), str(i)) for i in range(120)]
    found = payments.suspected_double_payments(made_up_documents(spark, rows), block_bits=block_bits).collect()
    assert {r._row_id: r.earlier_row_id for r in found} == repeated(rows) and found


def test_monthly_figures_as_they_stood(spark):
    path = data_dir("odd")
    roster, docs = tables.roster(spark, path), tables.documents(spark, path)
    by_day = reports.monthly_reasons_by_load_date(roster, docs).persist()
    for day in (datetime.date(2022, 3, 31), datetime.date(2023, 6, 15), datetime.date(2030, 1, 1)):
        known = docs.filter(F.col("loaded_at").cast("date") <= F.lit(day))
        assert reports.monthly_reasons_on(by_day, day).collect() == reports.monthly_reasons_from(roster, known).collect()
    by_day.unpersist()


@pytest.mark.parametrize("text", ["2022", "2022-7", "07/11/2022", "2022-13-01", "soon"])
def test_dates_that_are_no_whole_iso_date_fail(spark, text):
    rows = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception):
        rows.select(payment_day("d")).collect()
