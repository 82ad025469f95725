"""Data checks on the staged tables: what the reports would silently get wrong.

Each check returns the offending rows (or a profile) as a lazy DataFrame, so
a load can inspect, quarantine or fail on them.  Keys are compared exactly,
as in the reports: a trailing space or another case makes another name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicpay.functions.money import amount_kind
from civicpay.functions.text import fold
from civicpay.operators.joins import null_safe_join
from civicpay.sources.tables import CONTENT_COLUMNS, ROSTER_COLUMNS

EMPLOYEE_KEYS = ("name", "department")
DOCUMENT_KEYS = ("vendor_name", "department")


# ------------------------------------------------------------ join coverage

def unmatched_reimbursements(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents no roster line matches on (name, department), NULL matching NULL.

    An anti join against the distinct roster keys: repeated roster lines do
    not matter, and the hot payee's documents stream through the probe side.
    """
    keys = roster.select(*EMPLOYEE_KEYS).distinct()
    rows = docs.select("_row_id", *DOCUMENT_KEYS)
    return null_safe_join(rows, keys, list(DOCUMENT_KEYS), list(EMPLOYEE_KEYS), how="left_anti")


def join_fanout_by_key(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Roster lines, documents and joined rows for each key present in both tables."""
    lines = roster.groupBy(*EMPLOYEE_KEYS).agg(F.count(F.lit(1)).alias("roster_lines"))
    counts = docs.groupBy(*DOCUMENT_KEYS).agg(F.count(F.lit(1)).alias("documents"))
    joined = null_safe_join(lines, counts, list(EMPLOYEE_KEYS), list(DOCUMENT_KEYS))
    out = joined.select(*EMPLOYEE_KEYS, "roster_lines", "documents",
                        (F.col("roster_lines") * F.col("documents")).alias("joined_rows"))
    return out.orderBy(F.desc("joined_rows"), F.asc_nulls_last("name"), F.asc_nulls_last("department"))


def ambiguous_roster_keys(roster: DataFrame) -> DataFrame:
    """(name, department) pairs on two or more roster lines, NULL a value of its own."""
    out = roster.groupBy(*EMPLOYEE_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("job_titles").alias("distinct_titles"))
    return out.filter(F.col("lines") >= 2)


def payee_name_near_misses(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Payee names on no roster line that equal roster names after trimming and case folding.

    Both sides are reduced to distinct names before the fold join: the
    documents to (name, documents) with partial aggregation, the roster to
    its distinct names.
    """
    names = roster.select(F.col("name").alias("roster_name")).filter(F.col("roster_name").isNotNull()).distinct()
    payees = (docs.filter(F.col("vendor_name").isNotNull())
                  .groupBy("vendor_name").agg(F.count(F.lit(1)).alias("documents")))
    unknown = payees.join(names, payees["vendor_name"] == names["roster_name"], "left_anti")
    folded_names = names.withColumn("__f", fold("roster_name"))
    pairs = unknown.withColumn("__f", fold("vendor_name")).join(folded_names, "__f")
    return pairs.select("vendor_name", "roster_name", "documents")


def department_mismatches(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents whose payee is on the roster, but never under the document's department.

    The roster is reduced to one row per name with its sorted departments, a
    short list; documents are joined to it on the name alone.
    """
    per_name = (roster.filter(F.col("name").isNotNull())
                      .groupBy(F.col("name").alias("__name"))
                      .agg(F.array_sort(F.collect_set("department")).alias("roster_departments")))
    rows = docs.filter(F.col("vendor_name").isNotNull() & F.col("department").isNotNull())
    joined = rows.join(per_name, rows["vendor_name"] == per_name["__name"])
    off = joined.filter(~F.array_contains("roster_departments", F.col("department")))
    return off.select("_row_id", "vendor_name", "department", "roster_departments")


def department_fill_from_roster(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """A department for documents that lack one, where the payee's roster lines name exactly one."""
    per_name = (roster.filter(F.col("name").isNotNull())
                      .groupBy(F.col("name").alias("__name"))
                      .agg(F.count_distinct("department").alias("__n"),
                           F.min("department").alias("__dept"))
                      .filter(F.col("__n") == 1))
    rows = docs.filter(F.col("department").isNull() & F.col("vendor_name").isNotNull())
    joined = rows.join(per_name, rows["vendor_name"] == per_name["__name"])
    return joined.select("_row_id", "vendor_name", F.col("__dept").alias("department"))


# --------------------------------------------------------------- duplicates

def _content_groups(docs: DataFrame) -> DataFrame:
    """Documents grouped by content (NULL equal to NULL), with the first stored copy.

    The aggregates keep fixed-width values where they can, which lets Spark group by hashing.
    """
    rest = [c for c in docs.columns if c not in (*CONTENT_COLUMNS, "_row_id")]
    return docs.groupBy(*CONTENT_COLUMNS).agg(
        F.min("_row_id").alias("_row_id"), *(F.min_by(c, "_row_id").alias(c) for c in rest),
        F.count(F.lit(1)).alias("copies"), F.max("loaded_at").alias("last_loaded_at"))


def reload_duplicates(docs: DataFrame) -> DataFrame:
    """Content groups stored more than once: first _row_id, copies, latest load time."""
    groups = _content_groups(docs.select("_row_id", "loaded_at", *CONTENT_COLUMNS)).filter(F.col("copies") > 1)
    return groups.select(F.col("_row_id").alias("first_row_id"), "copies", "last_loaded_at")


def deduplicated_reimbursements(docs: DataFrame) -> DataFrame:
    """The documents with reload copies removed, keeping each content's first stored row."""
    return _content_groups(docs).select(*docs.columns)


def duplicate_roster_lines(roster: DataFrame) -> DataFrame:
    """Roster lines identical in all eight columns that occur at least twice.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    out = roster.groupBy(*ROSTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return out.filter(F.col("copies") >= 2)


# ------------------------------------------------------------------ values

def amount_anomalies(docs: DataFrame) -> DataFrame:
    """Documents whose amount is missing, NaN, zero, negative or unreadable."""
    rows = docs.select("_row_id", amount_kind("amount").alias("kind"), "amount")
    return rows.filter(F.col("kind").isNotNull())


def employment_type_anomalies(roster: DataFrame) -> DataFrame:
    """One row per failed check per roster line: type, basis, salary or rate."""
    fpt, basis = F.col("full_or_part_time"), F.col("salary_or_hourly")
    sal, rate = F.col("annual_salary"), F.col("hourly_rate")
    checks = [
        ("type", ~F.coalesce(fpt.isin("F", "P"), F.lit(False))),
        ("basis", ~F.coalesce(basis.isin("Salary", "Hourly"), F.lit(False))),
        ("salary", F.coalesce(basis == "Salary", F.lit(False)) & (sal.isNull() | F.isnan(sal))),
        ("rate", F.coalesce(basis == "Hourly", F.lit(False)) & (rate.isNull() | F.isnan(rate))),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    rows = roster.select("name", "department", "full_or_part_time", "salary_or_hourly",
                         F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return rows


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL values of every column of every named table (NaN counts as NULL).

    One aggregation pass per table computes all its columns' counts; the
    one-row results are turned into long form and stacked.
    """
    parts = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if field.dataType.typeName() in ("double", "float"):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"__n{i}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
            F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                                for i, f in enumerate(df.schema.fields)])).alias("__c"))
        parts.append(stacked.select("table_name", "__c.column_name", "rows", "__c.nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
