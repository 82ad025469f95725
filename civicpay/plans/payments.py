"""Reports over the reimbursement documents alone, employees or not.

Every function takes the staged documents (with ``vendor_name``) and returns
a lazy DataFrame.  Amounts are read with :func:`amount_or_zero` (NULL and NaN
count as 0, other unreadable text fails the job) and months with
:func:`payment_month` unless a report says otherwise.

The skew of the data shapes the plans: one payee holds about a tenth of all
documents and one department about a third.  Grouped totals therefore rely
on Spark's partial (map-side) aggregation, so a hot key reaches the shuffle
as one row per map task; per-group rankings use ``row_number`` with a limit,
which Spark turns into a partial ``WindowGroupLimit`` before the shuffle; and
the running total cuts each payee into ordered chunks instead of sorting the
hot payee in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicpay.functions.dates import (has_payment_date, payment_day, payment_month, payment_timestamp,
                                      readable_payment_day)
from civicpay.functions.money import amount_or_zero, parse_amount
from civicpay.functions.text import fold_spaces
from civicpay.operators.ranking import top_k, top_k_per_group
from civicpay.operators.windows import running_sum
from civicpay.plans.checks import deduplicated_reimbursements

PAYEE = ("vendor_name", "department")


def reimbursement_totals_by_department(docs: DataFrame) -> DataFrame:
    """Payments and total amount per non-NULL department, largest total first."""
    rows = docs.filter(F.col("department").isNotNull())
    out = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount_or_zero("amount")).alias("total_amount"))
    return out.orderBy(F.desc("total_amount"), "department")


def monthly_reimbursement_amounts(docs: DataFrame) -> DataFrame:
    """Payments and total amount per calendar month (``yyyy-MM``) of all documents."""
    rows = docs.filter(has_payment_date("payment_date"))
    out = rows.groupBy(payment_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount_or_zero("amount")).alias("total_amount"))
    return out.orderBy("month")


def department_monthly_trend(docs: DataFrame, months: int = 3) -> DataFrame:
    """Payments and amount per department and month, with a trailing mean of the amount.

    ``trailing_mean_amount`` is the mean total over the ``months`` calendar
    months ending with this one, a month without payments counting 0, so a
    department's spending can be compared with its recent level.  The window
    runs over one row per department and month, after the aggregation, so a
    department holding a third of all documents is a few dozen rows by then.
    """
    rows = docs.filter(has_payment_date("payment_date") & F.col("department").isNotNull())
    monthly = rows.groupBy("department", payment_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount_or_zero("amount")).alias("total_amount"))
    index = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))
    recent = Window.partitionBy("department").orderBy("__index").rangeBetween(-(months - 1), 0)
    out = monthly.withColumn("__index", index).withColumn(
        "trailing_mean_amount", F.sum("total_amount").over(recent) / F.lit(float(months)))
    return out.drop("__index").orderBy("department", "month")


def reason_taxonomy(docs: DataFrame) -> DataFrame:
    """Reimbursement reasons with spellings that differ only in case or white space merged.

    ``reason_key`` is the description trimmed, lower-cased, with inner white
    space runs made one space; ``reason`` is its most frequent spelling (the
    smallest on a tie), with the number of spellings and documents it
    covers.  Documents are counted per exact spelling first, so the most
    common reason is one row per spelling before the second aggregation.
    """
    spellings = (docs.filter(F.col("description").isNotNull()).groupBy("description")
                     .agg(F.count(F.lit(1)).alias("__docs"))
                     .withColumn("reason_key", fold_spaces("description")))
    best = Window.partitionBy("reason_key").orderBy(F.desc("__docs"), "description")
    ranked = spellings.withColumn("__rank", F.row_number().over(best))
    out = ranked.groupBy("reason_key").agg(
        F.max(F.when(F.col("__rank") == 1, F.col("description"))).alias("reason"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("__docs").alias("documents"))
    return out.orderBy(F.desc("documents"), "reason_key")


def department_monthly_reasons(docs: DataFrame) -> DataFrame:
    """Documents per (month, department, description), reasons compared exactly."""
    rows = docs.filter(has_payment_date("payment_date") & F.col("department").isNotNull()
                       & F.col("description").isNotNull())
    out = (rows.groupBy(payment_month("payment_date").alias("month"), "department", "description")
               .agg(F.count(F.lit(1)).alias("count")))
    return out.orderBy("month", "department", F.desc("count"), "description")


def top_payees(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` payees (vendor_name, department) with the largest total amount.

    Ties go to the smaller name, then department with NULL last.  The totals
    are aggregated map-side first; the top-k needs no full sort.
    """
    rows = docs.filter(F.col("vendor_name").isNotNull())
    totals = rows.groupBy(*PAYEE).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount_or_zero("amount")).alias("total_amount"))
    return top_k(totals, [F.desc("total_amount"), F.asc("vendor_name"),
                          F.asc_nulls_last("department")], k)


def top_payments_per_department(docs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest single payments of each department, ranked 1..k.

    Equal amounts go to the smaller ``_row_id``.  Each map task keeps only its
    own best ``k`` per department before the shuffle, so the department
    holding a third of all rows sends a handful of rows, not a third.
    """
    rows = docs.filter(F.col("department").isNotNull()).select(
        "department", "_row_id", "vendor_name", amount_or_zero("amount").alias("amount"))
    ranked = top_k_per_group(rows, ["department"], [F.desc("amount"), F.asc("_row_id")], k)
    return ranked.select("department", F.col("rank").cast("int").alias("rank"),
                         "_row_id", "vendor_name", "amount")


def payment_span_by_payee(docs: DataFrame) -> DataFrame:
    """Payments and first and last payment day per payee (vendor_name, department).

    Dates that cannot be read are skipped, as NULL and empty ones are.
    """
    rows = docs.filter(F.col("vendor_name").isNotNull())
    day = readable_payment_day("payment_date")
    return rows.groupBy(*PAYEE).agg(
        F.count(F.lit(1)).alias("payments"),
        F.min(day).alias("first_payment"),
        F.max(day).alias("last_payment"))


def running_amount_by_payee(docs: DataFrame, chunk_rows_bits: int = 20) -> DataFrame:
    """Each payment with its payee's running total, in payment date then ``_row_id`` order.

    The window is not run over whole payees: a payee holding a tenth of all
    documents would be sorted by one task.  :func:`running_sum` cuts each
    payee by payment time and a bucket of ``2**chunk_rows_bits`` row ids,
    sums each chunk locally, and adds the sum of the payee's earlier chunks
    (one small row per chunk) to every row.
    """
    rows = docs.filter(F.col("vendor_name").isNotNull() & has_payment_date("payment_date"))
    rows = rows.select("_row_id", "vendor_name", "department",
                       payment_timestamp("payment_date").alias("__paid"),
                       amount_or_zero("amount").alias("amount"))
    chunk = [F.col("__paid"), F.floor(F.col("_row_id") / F.lit(1 << chunk_rows_bits))]
    out = running_sum(rows, list(PAYEE), ["__paid", "_row_id"], "amount", "running_total", chunk)
    return out.select("_row_id", "vendor_name", "department", "amount", "running_total")


def amount_outliers(docs: DataFrame, factor: float = 10.0) -> DataFrame:
    """Payments above ``factor`` times the median amount of their description.

    The median is exact (``percentile``, which interpolates between the two
    middle values).  It is aggregated per description with partial buffers
    of value counts, then joined back to the rows on the description; only
    descriptions with a positive median can flag a row.
    """
    rows = docs.filter(F.col("description").isNotNull()).select(
        "_row_id", "description", parse_amount("amount").alias("amount"))
    rows = rows.filter(F.col("amount").isNotNull())
    medians = (rows.groupBy("description")
                   .agg(F.percentile("amount", 0.5).alias("median"))
                   .filter(F.col("median") > 0)
                   .withColumnRenamed("description", "__d"))
    joined = rows.join(medians, rows["description"] == medians["__d"])
    flagged = joined.filter(F.col("amount") > F.lit(factor) * F.col("median"))
    return flagged.select("_row_id", "description", "amount", "median",
                          (F.col("amount") / F.col("median")).alias("ratio"))


def _last_other(row: Column, before: Column, window) -> Column:
    """The latest earlier row under another voucher, for rows in the order of ``window``.

    Rows under one voucher that follow each other form a run.  The row in ``before``, if under
    another voucher than ``row``, ends the run before; the rest of a run carries it on.
    """
    ends = F.when(before["voucher_number"] != row["voucher_number"], before)
    return F.last(ends, ignorenulls=True).over(window)


def suspected_double_payments(docs: DataFrame, days: int = 30, block_bits: int = 20) -> DataFrame:
    """Payments that repeat one made at most ``days`` days earlier under another voucher.

    Payments are alike if payee, reason and amount are equal; copies stored by reloads are left
    out first.  ``earlier_row_id`` is the latest payment repeated.  No pairs are formed: an ordered
    scan carries the latest payment and the latest one under another voucher.

    A payee may get the same amount for the same reason very often, so the scan runs within a day
    and a block of ``2**block_bits`` row ids.  A second scan over one row per block tells each
    block what came before it.
    """
    amount = parse_amount("amount")
    alike = ["vendor_name", "description", "amount"]
    rows = (deduplicated_reimbursements(docs)
            .filter(F.col("vendor_name").isNotNull() & F.col("description").isNotNull()
                    & F.col("voucher_number").isNotNull() & has_payment_date("payment_date"))
            .select("vendor_name", "description", amount.alias("amount"), F.struct(
                payment_day("payment_date").alias("payment_day"), "_row_id", "voucher_number").alias("__row"))
            .filter(F.col("amount") > 0))
    block = ["__day", "__block"]
    rows = rows.select("*", F.col("__row.payment_day").alias("__day"),
                       F.shiftright("__row._row_id", block_bits).alias("__block"))
    row = F.col("__row")
    in_block = Window.partitionBy(*alike, *block).orderBy("__row")
    scanned = (rows.withColumn("__before", F.lag("__row").over(in_block))
                   .withColumn("__other", _last_other(row, F.col("__before"), in_block)))

    # Of each block the last row and the last one under another voucher, which may lie further back.
    in_order = Window.partitionBy(*alike).orderBy(*block)
    blocks = (scanned.groupBy(*alike, *block)
                     .agg(F.max("__row").alias("__last"), F.max_by("__other", "__row").alias("__last_other"))
                     .withColumn("__before", F.lag("__last").over(in_order)))
    ends = F.when(F.col("__last_other").isNotNull(), F.col("__last_other")).when(
        F.col("__before.voucher_number") != F.col("__last.voucher_number"), F.col("__before"))
    earlier = (blocks.withColumn("__carried", F.last(ends, ignorenulls=True).over(in_order))
                     .select(*alike, *block, F.col("__before").alias("__latest"),
                             F.lag("__carried").over(in_order).alias("__latest_other")))
    found = scanned.drop("__before").join(earlier, [*alike, *block]).withColumn("__earlier", F.coalesce(
        "__other",
        F.when(F.col("__latest.voucher_number") != row["voucher_number"], F.col("__latest")),
        "__latest_other"))
    return found.filter(F.datediff("__day", "__earlier.payment_day") <= days).select(
        "__row._row_id", "vendor_name", "description", "amount", "__row.payment_day",
        F.col("__earlier._row_id").alias("earlier_row_id"))


def voucher_line_profile(docs: DataFrame) -> DataFrame:
    """Vouchers on several documents, with their distinct payees and departments."""
    rows = docs.filter(F.col("voucher_number").isNotNull())
    out = rows.groupBy("voucher_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("vendor_name").alias("payees"),
        F.count_distinct("department").alias("departments"))
    return out.filter(F.col("lines") >= 2)


def approx_vouchers_per_department(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Documents and an estimate of distinct vouchers per department.

    HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per
    department in each map task, so the shuffle carries sketches instead of
    voucher numbers.  ``rsd`` is the relative standard deviation of the
    estimate; the estimate is capped at the exact document count.
    """
    rows = docs.filter(F.col("department").isNotNull() & F.col("voucher_number").isNotNull())
    out = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("voucher_number", rsd).alias("__vouchers"))
    return out.select("department", "documents",
                      F.least(F.col("__vouchers"), F.col("documents")).cast("bigint").alias("vouchers"))


def heavy_hitter_payees(docs: DataFrame, share: float = 0.01) -> DataFrame:
    """Payees receiving at least ``share`` of all documents, with their counts.

    Counts are exact: map-side partial aggregation leaves one row per payee
    per task, which is as small as a per-task frequent-items summary and
    needs no error bound.  The total is a scalar subquery over the same scan.
    """
    total = docs.select(F.count(F.lit(1))).scalar()
    counts = (docs.filter(F.col("vendor_name").isNotNull())
                  .groupBy("vendor_name").agg(F.count(F.lit(1)).alias("estimated_documents")))
    return counts.filter(F.col("estimated_documents") >= F.lit(share) * total)


def late_reimbursements(docs: DataFrame, days: int = 90) -> DataFrame:
    """Documents stored more than ``days`` days after their payment day.

    Both times are read as written, without a zone: ``loaded_at`` is a
    timestamp without a time zone, and the payment day is compared at
    midnight.  Unreadable payment dates give no row.
    """
    day = readable_payment_day("payment_date")
    rows = docs.select("_row_id", day.alias("payment_day"),
                       F.col("loaded_at").cast("timestamp_ntz").alias("__loaded"), "loaded_at")
    rows = rows.filter(F.col("payment_day").isNotNull())
    limit = F.date_add("payment_day", days).cast("timestamp_ntz")
    late = rows.filter(F.col("__loaded") > limit)
    return late.select("_row_id", "payment_day", "loaded_at",
                       F.datediff(F.col("__loaded").cast("date"), "payment_day").cast("int").alias("lag_days"))


def capped_reimbursements(docs: DataFrame, n: int | None = 20000) -> DataFrame:
    """The ``n`` documents with the smallest ``_row_id`` (every one when ``n`` is None)."""
    if n is None:
        return docs
    if n <= 0:
        raise ValueError("the cap must be a positive row count")
    return top_k(docs, [F.asc("_row_id")], n)


__all__ = [
    "reimbursement_totals_by_department", "monthly_reimbursement_amounts",
    "department_monthly_reasons", "top_payees", "top_payments_per_department",
    "payment_span_by_payee", "running_amount_by_payee", "amount_outliers",
    "voucher_line_profile", "approx_vouchers_per_department", "heavy_hitter_payees",
    "late_reimbursements", "capped_reimbursements",
]
