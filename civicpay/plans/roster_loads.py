"""The roster over time: reports over its dated loads.

Each load is a whole roster; lines of one load share their ``snapshot_date``.  Lines carry no
identity from load to load, so two lines are the same if all eight roster columns are equal (NULL
equal to NULL, NaN counting as NULL).

Tables with one row per load date are the only ones broadcast: there is at most one a day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicpay.functions.dates import has_payment_date, month_label, payment_day
from civicpay.functions.money import amount_or_zero
from civicpay.functions.text import fold, nan_to_null
from civicpay.operators.joins import join_common_keys
from civicpay.operators.windows import repeat_rows, running_sum
from civicpay.sources.tables import PAY_COLUMNS, ROSTER_COLUMNS

PERSON = ("name", "department")
PAY = ("annual_salary", "hourly_rate")


def _lines(loads: DataFrame) -> DataFrame:
    return loads.select("snapshot_date", *(nan_to_null(c).alias(c) if c in PAY_COLUMNS else c
                                           for c in ROSTER_COLUMNS))


def _load_dates(loads: DataFrame) -> DataFrame:
    """Each load's date and number, and the dates of the loads before and after it."""
    in_order = Window.orderBy("snapshot_date")
    return loads.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(in_order).alias("__load"),
        F.lag("snapshot_date").over(in_order).alias("__before"),
        F.lead("snapshot_date").over(in_order).alias("__after"))


# ------------------------------------------------------------------- history

def roster_history(loads: DataFrame) -> DataFrame:
    """All loads as one table of lines with the dates from and to which each was on the roster.

    One row per line and longest unbroken run of loads that hold it with the same number of
    copies.  ``valid_to`` is the date of the first load without it, NULL if the last load has it.
    Lines are counted per load before anything else, so that a line repeated many times is one row
    when its runs are looked for.
    """
    counts = _lines(loads).groupBy("snapshot_date", *ROSTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    dated = counts.join(F.broadcast(_load_dates(loads)), "snapshot_date")
    # Load numbers rise by one within a run, as row numbers do, so their difference tells runs apart.
    same_line = Window.partitionBy(*ROSTER_COLUMNS, "copies").orderBy("__load")
    runs = dated.withColumn("__run", F.col("__load") - F.row_number().over(same_line))
    return (runs.groupBy(*ROSTER_COLUMNS, "copies", "__run")
                .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("__after", "__load").alias("valid_to"))
                .drop("__run"))


def roster_on(history: DataFrame, day: datetime.date) -> DataFrame:
    """The roster in force on ``day``, read back from :func:`roster_history`: each line with its copies."""
    valid = (F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True))
    return repeat_rows(history.filter(valid), "copies", "__copy").select(*ROSTER_COLUMNS)


# ------------------------------------------------------------------- changes

def roster_changes_between_loads(loads: DataFrame) -> DataFrame:
    """Lines added, removed or changed in pay from each load to the next.

    Lines are matched within a name and department.  Those with equal pay in both loads cancel one
    for one: their counts are subtracted.  What is left of each load is put in order of pay and
    paired first with first; a pair has changed pay, a line without partner was added or removed.

    Places in that order come from a running sum over counts that is cut into salary bands, so no
    task has to sort all lines of a common name.
    """
    counts = _lines(loads).groupBy("snapshot_date", *PERSON, *PAY).agg(F.count(F.lit(1)).alias("__n"))
    dated = counts.join(F.broadcast(_load_dates(loads)), "snapshot_date")
    # A load's lines count for the change that led to it and against the one that follows.
    parts = F.array(
        F.when(F.col("__before").isNotNull(), F.struct(F.col("snapshot_date").alias("day"), F.col("__n").alias("n"))),
        F.when(F.col("__after").isNotNull(), F.struct(F.col("__after").alias("day"), (-F.col("__n")).alias("n"))))
    signed = dated.select(*PERSON, *PAY, F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("__part"))
    left = (signed.groupBy(F.col("__part.day").alias("snapshot_date"), *PERSON, *PAY)
                  .agg(F.sum("__part.n").alias("__n")).filter(F.col("__n") != 0)
                  .select("snapshot_date", *PERSON, *PAY, (F.col("__n") > 0).alias("__new"), F.abs("__n").alias("__n")))
    beyond = F.lit(2**53).cast("long")
    bands = [F.coalesce(F.floor(F.col("annual_salary") / 100).cast("long"), beyond),
             F.when(F.col("annual_salary").isNull(), F.coalesce(F.floor("hourly_rate").cast("long"), beyond))]
    ends = running_sum(left, ["snapshot_date", *PERSON, "__new"], [F.asc_nulls_last(c) for c in PAY], "__n", "__end", bands)
    lines = repeat_rows(ends, "__n", "__copy").withColumn(
        "__place", F.col("__end").cast("long") - F.col("__n") + F.col("__copy"))

    def side(new: bool, value: Column) -> Column:
        return F.max(F.when(F.col("__new") == new, value))

    paired = lines.groupBy("snapshot_date", *PERSON, "__place").agg(
        F.bool_or("__new").alias("__later"), F.bool_and("__new").alias("__only_later"),
        *(side(new, F.col(c)).alias(f"{when}_{c}") for c in PAY for when, new in (("old", False), ("new", True))))
    change = (F.when(F.col("__only_later"), "added").when(F.col("__later"), "changed").otherwise("removed"))
    return paired.select("snapshot_date", *PERSON, change.alias("change"),
                         *(f"{when}_{c}" for c in PAY for when in ("old", "new")))


def workforce_turnover(loads: DataFrame) -> DataFrame:
    """People who joined, left or changed department from each load to the next, per department.

    A person is a name, without regard to case and outer white space.  People are counted once per
    department and load before anything else, so that a common name has at most one row for each
    department when its other departments are looked up.
    """
    people = loads.filter(F.col("name").isNotNull()).select(
        "snapshot_date", fold("name").alias("__person"), "department").distinct()
    dated = people.join(F.broadcast(_load_dates(loads)), "snapshot_date")
    # A load's people count for the change that led to it and for the one that follows.
    sides = F.array(
        F.struct(F.when(F.col("__before").isNotNull(), F.col("snapshot_date")).alias("day"), F.lit(True).alias("now")),
        F.struct(F.col("__after").alias("day"), F.lit(False).alias("now")))
    listed = (dated.select("__person", "department", F.inline(sides)).filter(F.col("day").isNotNull())
                   .groupBy(F.col("day").alias("snapshot_date"), "__person", "department")
                   .agg(F.bool_or("now").alias("__here"), F.bool_or(~F.col("now")).alias("__was_here")))
    anywhere = Window.partitionBy("snapshot_date", "__person")
    known = listed.select("*", F.bool_or("__here").over(anywhere).alias("__employed"),
                          F.bool_or("__was_here").over(anywhere).alias("__was_employed"))
    here, was_here = F.col("__here"), F.col("__was_here")
    return known.groupBy("snapshot_date", "department").agg(
        F.count_if(was_here).alias("previous"),
        F.count_if(here & ~F.col("__was_employed")).alias("joined"),
        F.count_if(here & ~was_here & F.col("__was_employed")).alias("moved_in"),
        F.count_if(was_here & ~F.col("__employed")).alias("departed"),
        F.count_if(was_here & ~here & F.col("__employed")).alias("moved_out"),
        F.count_if(here).alias("employees"))


# ------------------------------------------- payments against the roster in force

def payments_outside_employment(docs: DataFrame, loads: DataFrame) -> DataFrame:
    """Payments to people whom some roster load lists, but not the one in force on the payment day.

    The load in force is the latest dated on or before the payment day.  A name's load dates are
    one short list, so each payment is judged by itself once it has met its payee's list: there is
    no join on date ranges.  Names that every load lists are left out before the join, and payments
    to common payees are not shuffled.
    """
    dates = loads.select(F.array_sort(F.collect_set("snapshot_date"))).scalar()
    listed = (loads.filter(F.col("name").isNotNull()).groupBy("name")
                   .agg(F.array_sort(F.collect_set("snapshot_date")).alias("__listed"))
                   .filter(F.size("__listed") < F.size(dates)))
    paid = docs.filter(has_payment_date("payment_date")).select(
        "_row_id", "vendor_name", payment_day("payment_date").alias("payment_day"), dates.alias("__loads"))
    dated = paid.select("_row_id", "vendor_name", "payment_day", F.array_max(
        F.filter("__loads", lambda d: d <= F.col("payment_day"))).alias("snapshot_date"))
    # Payments before the first load go after the join, so that counting payees needs no dates.
    known = join_common_keys(dated, listed, "vendor_name", "name").filter(F.col("snapshot_date").isNotNull())
    in_force = F.col("snapshot_date")
    return known.filter(~F.array_contains("__listed", in_force)).select(
        "_row_id", "vendor_name", "payment_day", "snapshot_date",
        F.array_max(F.filter("__listed", lambda d: d < in_force)).alias("last_listed"),
        F.array_min(F.filter("__listed", lambda d: d > in_force)).alias("next_listed"))


def reimbursements_by_job_title(docs: DataFrame, loads: DataFrame) -> DataFrame:
    """Documents, payees and total amount by the job title that payees held when they were paid.

    The title is the one in the latest load, up to the payment day, that lists the payee in the
    document's department with a title; lines that disagree there give none.  Payments before the
    first load are left out.

    Documents are added up per payee, department and day first.  What is joined then has at most
    one row a day for the most frequent payee, so no key is hot.
    """
    first = loads.select(F.min("snapshot_date")).scalar()
    paid = docs.filter(has_payment_date("payment_date")).groupBy(
        fold("vendor_name").alias("__person"), "department", payment_day("payment_date").alias("__day")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(amount_or_zero("amount")).alias("total_amount"))
    in_load = loads.dropna(subset=["name", "department", "job_titles"]).groupBy(
        fold("name").alias("__person"), "department", "snapshot_date").agg(
        F.when(F.min("job_titles") == F.max("job_titles"), F.min("job_titles")).alias("title"))
    titles = in_load.groupBy("__person", "department").agg(
        F.collect_list(F.struct("snapshot_date", "title")).alias("__titles"))
    held = F.array_max(F.filter("__titles", lambda t: t["snapshot_date"] <= F.col("__day")))["title"]
    dated = paid.filter(F.col("__day") >= first).join(titles, ["__person", "department"], "left")
    payees = dated.groupBy(held.alias("job_titles"), "__person").agg(
        F.sum("documents").alias("documents"), F.sum("total_amount").alias("total_amount"))
    return payees.groupBy("job_titles").agg(
        F.sum("documents").alias("documents"), F.count("__person").alias("payees"),
        F.sum("total_amount").alias("total_amount"))


# ------------------------------------------------------------ cost per department

def department_spending(docs: DataFrame) -> DataFrame:
    """Reimbursements paid per department and month; ``month`` is the month's first day."""
    month = F.trunc(payment_day("payment_date"), "month").alias("month")
    return docs.filter(has_payment_date("payment_date")).groupBy(month, "department").agg(
        F.sum(amount_or_zero("amount")).alias("reimbursed"))


def department_monthly_cost(loads: DataFrame, spending: DataFrame) -> DataFrame:
    """Roster lines, their pay, reimbursements and the sum of both per month and department.

    ``spending`` comes from :func:`department_spending`; it is small and read twice, so store it.
    Months run from the first load's to the latest with a load or payment.  Each uses the latest
    load dated in or before it, so a load's pay is added up once, however many months it serves.
    """
    month = F.trunc("snapshot_date", "month")
    latest = loads.groupBy(month.alias("month")).agg(F.max("snapshot_date").alias("snapshot_date"))
    following = F.lead("month").over(Window.orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.greatest("month", spending.select(F.max("month")).scalar()))
    served = latest.select("snapshot_date", "month", until.alias("__until")).select(
        "snapshot_date", F.explode(F.sequence("month", "__until", F.expr("interval 1 month"))).alias("month"))
    monthly = F.coalesce(nan_to_null("annual_salary") / 12,
                         nan_to_null(F.col("typical_hours") * F.col("hourly_rate")) * 52 / 12, F.lit(0.0))
    payroll = loads.groupBy("snapshot_date", "department").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(monthly).alias("pay")).join(F.broadcast(served), "snapshot_date")
    since = spending.filter(F.col("month") >= loads.select(F.min(month)).scalar())
    both = payroll.select("month", "department", "lines", "pay", F.lit(0.0).alias("reimbursed")).unionByName(
        since.select("month", "department", F.lit(0).cast("long").alias("lines"), F.lit(0.0).alias("pay"), "reimbursed"))
    return (both.filter(F.col("department").isNotNull()).groupBy(month_label("month").alias("month"), "department")
                .agg(*(F.sum(c).alias(c) for c in ("lines", "pay", "reimbursed")))
                .withColumn("total", F.col("pay") + F.col("reimbursed")))
