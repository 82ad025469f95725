"""The eight workforce reports and the summaries built on them.

Each function takes the staged tables as DataFrames (documents with
``vendor_name``, the roster with NaN pay values read as NULL) and returns a
lazy DataFrame.  Where the order of rows is part of a report it ends in an
``orderBy``.

Reports over employees' reimbursements count rows of the roster-document
join, where a key on k roster lines and m documents gives k x m rows.  Rather
than build those rows, the ``*_from`` variants aggregate each side on the
join key first (documents per key and reason and day, roster lines per key)
and multiply the counts: the result is the same, the shuffle carries a
fraction of the rows, and a payee holding a tenth of all documents collapses
to a few hundred rows before it is shuffled.  The ``*_of`` variants take a
materialized join instead, as the refresh job does.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window, functions as F

from civicpay.functions.dates import has_payment_date, payment_month
from civicpay.functions.money import amount_or_zero
from civicpay.operators.aggregates import (category_shares, crosstab_long, drop_null_keys,
                                           group_mean, max_value, top_groups)
from civicpay.operators.joins import join_every_pair, null_safe_join
from civicpay.operators.ranking import top_k
from civicpay.operators.windows import partition_max, stack_offsets
from civicpay.sources.tables import ROSTER_COLUMNS

EMPLOYMENT_TYPES = ("F", "P")
TOTAL = "Total"
EMPLOYEE_KEYS = ("name", "department")
DOCUMENT_KEYS = ("vendor_name", "department")
JOINED_DOCUMENT_COLUMNS = ("_row_id", "voucher_number", "amount", "payment_date", "description",
                           "loaded_at")


# ------------------------------------------------------------ roster reports

def top_reimbursements(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest single payments as (department, amount), largest first.

    NULL and NaN amounts count as 0; a NULL department is labelled ``nan``;
    on equal amounts the earlier document (smaller ``_row_id``) wins.
    """
    scored = docs.select("_row_id",
                         F.coalesce(F.col("department"), F.lit("nan")).alias("department"),
                         amount_or_zero("amount").alias("amount"))
    best = top_k(scored, [F.desc("amount"), F.asc("_row_id")], k)
    return best.select("department", "amount")


def employment_mix(roster: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """Full-time and part-time share of each department, then a total row."""
    return category_shares(roster, "department", "full_or_part_time", EMPLOYMENT_TYPES, total_label)


def employment_crosstab(roster: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """Roster lines by department and employment type, zero cells and margins, long form."""
    return crosstab_long(roster, "department", "full_or_part_time", total_label)


def employment_shares_long(roster: DataFrame) -> DataFrame:
    """The shares of :func:`employment_mix` as (department, series, share) rows."""
    mix = employment_mix(roster)
    return mix.unpivot(["department"], list(EMPLOYMENT_TYPES), "series", "share")


def employment_stack_offsets(roster: DataFrame) -> DataFrame:
    """Each share with the start of its bar segment: the sum of earlier series."""
    return stack_offsets(employment_shares_long(roster), "department", "series", "share")


def avg_salary_by_department(roster: DataFrame) -> DataFrame:
    """Mean annual salary per department, lowest first, NULL means last."""
    means = group_mean(roster, "department", "annual_salary")
    return means.orderBy(F.asc_nulls_last("annual_salary"), "department")


def avg_hourly_rate_by_department(roster: DataFrame) -> DataFrame:
    """Mean hourly rate per department over all its lines, lowest first."""
    means = group_mean(roster, "department", "hourly_rate")
    return means.orderBy(F.asc_nulls_last("hourly_rate"), "department")


def pay_summary(roster: DataFrame) -> DataFrame:
    """Both means per department in one table, each skipping its own NULLs."""
    rows = drop_null_keys(roster, ["department"])
    sal, rate = F.col("annual_salary"), F.col("hourly_rate")
    return (rows.groupBy("department")
                .agg(F.avg(F.when(~F.isnan(sal), sal)).alias("annual_salary"),
                     F.avg(F.when(~F.isnan(rate), rate)).alias("hourly_rate"))
                .orderBy("department"))


def top_salary_departments(roster: DataFrame) -> DataFrame:
    """The department(s) with the highest mean salary, ties kept."""
    return top_groups(group_mean(roster, "department", "annual_salary"), "department", "annual_salary")


def top_hourly_departments(roster: DataFrame) -> DataFrame:
    """The department(s) with the highest mean hourly rate, ties kept."""
    return top_groups(group_mean(roster, "department", "hourly_rate"), "department", "hourly_rate")


def max_department_salary(roster: DataFrame) -> DataFrame:
    """The highest departmental mean salary, one value."""
    return max_value(group_mean(roster, "department", "annual_salary"), "annual_salary")


def max_department_hourly_rate(roster: DataFrame) -> DataFrame:
    """The highest departmental mean hourly rate, one value."""
    return max_value(group_mean(roster, "department", "hourly_rate"), "hourly_rate")


# ---------------------------------------------------------- employee reports

def employee_reimbursements(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Every (roster line, document) pair with equal name and department.

    NULL matches NULL and text is exact.  Columns: the roster's, then the
    document's own (``_row_id`` ... ``loaded_at`` and any extra ones); the
    key columns appear once, from the roster.  Lines and documents without a
    name all meet within their department, so the pairs of a key are made by
    many tasks.
    """
    left = roster
    right = docs.withColumnRenamed("department", "__doc_department")
    joined = join_every_pair(left, right, list(EMPLOYEE_KEYS), ["vendor_name", "__doc_department"])
    extra_left = [c for c in roster.columns if c not in ROSTER_COLUMNS]
    extra_right = [c for c in joined.columns
                   if c not in roster.columns and c not in JOINED_DOCUMENT_COLUMNS]
    return joined.select(*ROSTER_COLUMNS, *extra_left, *JOINED_DOCUMENT_COLUMNS, *extra_right)


def _roster_lines_per_key(roster: DataFrame) -> DataFrame:
    return roster.groupBy(*EMPLOYEE_KEYS).agg(F.count(F.lit(1)).alias("__lines"))


def _joined_counts(roster: DataFrame, docs_per_key: DataFrame) -> DataFrame:
    """Join documents pre-aggregated per key with roster line counts per key.

    ``docs_per_key`` has ``vendor_name``, ``department`` and ``__docs``; the
    result adds ``__rows`` = lines x docs, the number of joined rows.
    """
    lines = _roster_lines_per_key(roster)
    joined = null_safe_join(docs_per_key, lines, list(DOCUMENT_KEYS), list(EMPLOYEE_KEYS))
    return joined.withColumn("__rows", F.col("__docs") * F.col("__lines"))


def monthly_reasons_from(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Joined rows per (month, description), without building the join's rows.

    Documents are counted per (payee, department, payment date, reason) and
    the roster per (name, department); the month is read only for groups
    that meet a roster line, so a bad date outside the join does not fail.
    """
    kept = docs.filter(has_payment_date("payment_date") & F.col("description").isNotNull())
    per_key = (kept.groupBy(*DOCUMENT_KEYS, "payment_date", "description")
                   .agg(F.count(F.lit(1)).alias("__docs")))
    counted = _joined_counts(roster, per_key)
    out = (counted.groupBy(payment_month("payment_date").alias("month"), "description")
                  .agg(F.sum("__rows").cast("bigint").alias("count")))
    return out.orderBy("month", F.desc("count"), "description")


def monthly_reasons_by_load_date(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """The monthly reason counts along a second axis: the day on which documents were loaded.

    For each month, reason and load day that occur: ``added``, the joined rows loaded on that day,
    and ``count``, those loaded up to then.  Late documents change months already reported; this
    table gives every figure as it stood (:func:`monthly_reasons_on`) and what was added since.
    The running totals run over one row per month, reason and load day.
    """
    kept = docs.filter(has_payment_date("payment_date") & F.col("description").isNotNull())
    loaded = F.col("loaded_at").cast("timestamp_ntz").cast("date").alias("load_date")
    per_key = (kept.groupBy(*DOCUMENT_KEYS, "payment_date", "description", loaded)
                   .agg(F.count(F.lit(1)).alias("__docs")))
    added = (_joined_counts(roster, per_key)
             .groupBy(payment_month("payment_date").alias("month"), "description", "load_date")
             .agg(F.sum("__rows").cast("bigint").alias("added")))
    so_far = Window.partitionBy("month", "description").orderBy("load_date")
    return added.withColumn("count", F.sum("added").over(so_far))


def monthly_reasons_on(by_load_date: DataFrame, day: datetime.date) -> DataFrame:
    """The monthly reason counts as they stood at the end of ``day``."""
    known = by_load_date.filter(F.col("load_date") <= F.lit(day))
    return (known.groupBy("month", "description").agg(F.max("count").alias("count"))
                 .orderBy("month", F.desc("count"), "description"))


def monthly_reasons_of(joined: DataFrame) -> DataFrame:
    """Joined rows per (month, description) over a materialized join; each date is read once, not per row."""
    kept = joined.filter(has_payment_date("payment_date") & F.col("description").isNotNull())
    per_date = kept.groupBy("payment_date", "description").agg(F.count(F.lit(1)).alias("__rows"))
    out = (per_date.groupBy(payment_month("payment_date").alias("month"), "description")
                   .agg(F.sum("__rows").alias("count")))
    return out.orderBy("month", F.desc("count"), "description")


def monthly_voucher_series_of(monthly: DataFrame) -> DataFrame:
    """Monthly reason counts with ``bar_height``, the month's largest count.

    The window runs over the small monthly table (months x reasons).
    """
    return (partition_max(monthly, "month", "count", "bar_height")
            .orderBy("month", F.desc("count"), "description"))


def vouchers_per_person_from(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct vouchers per employee (name, department) over the join.

    Only whether a document meets some roster line matters, not how many.  Vouchers are counted
    per payee before the join: repeats are dropped by payee and voucher together, so those of a
    payee with very many documents are spread over all tasks, and the join sees one row per payee.
    """
    keys = drop_null_keys(roster, list(EMPLOYEE_KEYS)).select(*EMPLOYEE_KEYS).distinct()
    paid = drop_null_keys(docs, list(DOCUMENT_KEYS)).withColumnRenamed("vendor_name", "name")
    counted = paid.groupBy(*EMPLOYEE_KEYS).agg(F.count_distinct("voucher_number").alias("voucher_number"))
    # An inner join, as the keys are distinct: Spark would move a semi join below the counting.
    return counted.join(keys, list(EMPLOYEE_KEYS)).orderBy("name", "department")


def vouchers_per_person_of(joined: DataFrame) -> DataFrame:
    """Distinct vouchers per employee over a materialized join."""
    rows = drop_null_keys(joined, list(EMPLOYEE_KEYS))
    out = rows.groupBy(*EMPLOYEE_KEYS).agg(F.count_distinct("voucher_number").alias("voucher_number"))
    return out.orderBy("name", "department")


def monthly_reasons_between(monthly: DataFrame, first: str, last: str) -> DataFrame:
    """Monthly reason counts for months from ``first`` to ``last`` (``yyyy-MM``, inclusive)."""
    return (monthly.filter((F.col("month") >= first) & (F.col("month") <= last))
                   .orderBy("month", F.desc("count"), "description"))


def monthly_rows_from(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Joined rows per month (rows with a NULL or empty date left out)."""
    kept = docs.filter(has_payment_date("payment_date"))
    per_key = kept.groupBy(*DOCUMENT_KEYS, "payment_date").agg(F.count(F.lit(1)).alias("__docs"))
    counted = _joined_counts(roster, per_key)
    return (counted.groupBy(payment_month("payment_date").alias("month"))
                   .agg(F.sum("__rows").cast("bigint").alias("rows")))


def monthly_change_from(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Month-over-month change in employees' reimbursement rows.

    ``previous_rows`` is the latest earlier month that occurs; gaps are
    skipped.  The window runs over one row per month.
    """
    monthly = monthly_rows_from(roster, docs)
    prev = F.lag("rows").over(Window.orderBy("month"))
    return (monthly.select("month", "rows", prev.alias("previous_rows"))
                   .withColumn("change", F.col("rows") - F.col("previous_rows"))
                   .orderBy("month"))


# ------------------------------------------------------ department profiles

def department_headcount(roster: DataFrame) -> DataFrame:
    """Roster lines, distinct names, and exact F and P lines per department."""
    rows = drop_null_keys(roster, ["department"])
    fpt = F.col("full_or_part_time")
    out = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("name").alias("names"),
        F.count_if(fpt == "F").alias("full_time"),
        F.count_if(fpt == "P").alias("part_time"))
    return out.orderBy("department")


def salary_histogram_by_department(roster: DataFrame, band: int = 10000) -> DataFrame:
    """Roster lines per department and salary band (the salary rounded down to ``band``)."""
    sal = F.col("annual_salary")
    rows = roster.filter(F.col("department").isNotNull() & sal.isNotNull() & ~F.isnan(sal))
    start = (F.floor(sal / F.lit(band)) * F.lit(band)).cast("bigint")
    out = rows.groupBy("department", start.alias("band_start")).agg(F.count(F.lit(1)).alias("lines"))
    return out.orderBy("department", "band_start")


def salary_quantiles_by_department(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of annual salary per department.

    ``percentile_approx`` keeps a mergeable quantile summary per department in
    each task; its rank error is at most ``lines / accuracy``, and every
    answer is a salary present in the department.
    """
    sal = F.col("annual_salary")
    rows = roster.filter(F.col("department").isNotNull() & sal.isNotNull() & ~F.isnan(sal))
    q = F.percentile_approx(sal, [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("department").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select("department", "lines", F.col("__q")[0].alias("p10"),
                      F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))


# ------------------------------------------------ payments against the roster

def reimbursement_per_head(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Each department's total payments divided by its roster lines.

    Both sides are aggregated to one row per department before the join.
    """
    heads = (drop_null_keys(roster, ["department"]).groupBy("department")
             .agg(F.count(F.lit(1)).alias("headcount")))
    paid = (drop_null_keys(docs, ["department"]).groupBy(F.col("department").alias("__d"))
            .agg(F.sum(amount_or_zero("amount")).alias("total_amount")))
    joined = heads.join(paid, heads["department"] == paid["__d"])
    out = joined.select("department", "headcount", "total_amount",
                        (F.col("total_amount") / F.col("headcount")).alias("per_head"))
    return out.orderBy(F.desc("per_head"), "department")


def _payee_totals(docs: DataFrame) -> DataFrame:
    """Documents and total amount per payee key, NULL parts left out."""
    return (drop_null_keys(docs, list(DOCUMENT_KEYS)).groupBy(*DOCUMENT_KEYS)
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(amount_or_zero("amount")).alias("total_amount")))


def person_reimbursement_totals(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Payments and total amount per employee, each document counted once.

    Documents are totalled per (payee, department) first, then kept where the
    key is on the roster; how many roster lines hold it does not matter.
    """
    keys = drop_null_keys(roster, list(EMPLOYEE_KEYS)).select(*EMPLOYEE_KEYS).distinct()
    totals = _payee_totals(docs)
    joined = totals.join(keys, (totals["vendor_name"] == keys["name"])
                         & (totals["department"] == keys["department"]), "left_semi")
    out = joined.select(F.col("vendor_name").alias("name"), "department", "payments", "total_amount")
    return out.orderBy("name", "department")


def reimbursement_to_salary_ratio(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Total reimbursement over annual salary, for keys with exactly one salaried line.

    Keys with several positive salaries are ambiguous and left out.
    """
    sal = F.col("annual_salary")
    salaried = drop_null_keys(roster, list(EMPLOYEE_KEYS)).filter(
        sal.isNotNull() & ~F.isnan(sal) & (sal > 0))
    single = (salaried.groupBy(*EMPLOYEE_KEYS)
                      .agg(F.count(F.lit(1)).alias("__n"), F.max(sal).alias("annual_salary"))
                      .filter(F.col("__n") == 1))
    totals = _payee_totals(docs)
    joined = single.join(totals, (single["name"] == totals["vendor_name"])
                         & (single["department"] == totals["department"]))
    return joined.select(single["name"], single["department"], "annual_salary", "total_amount",
                         (F.col("total_amount") / F.col("annual_salary")).alias("ratio"))
