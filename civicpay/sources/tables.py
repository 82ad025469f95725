"""The five tables and where they live.

A data folder holds one Parquet table per name: ``<folder>/<name>.parquet``.
Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "reimbursement_docs"
ROSTER = "roster"
PAGES = "reimbursement_pages"
ROSTER_FILES = "roster_files"
ROSTER_LOADS = "roster_snapshots"

DOCUMENT_COLUMNS = ("_row_id", "voucher_number", "amount", "payment_date", "vendor_name",
                    "description", "department", "loaded_at")
ROSTER_COLUMNS = ("name", "job_titles", "department", "full_or_part_time", "salary_or_hourly",
                  "typical_hours", "annual_salary", "hourly_rate")
CONTENT_COLUMNS = ("voucher_number", "amount", "payment_date", "vendor_name", "description",
                   "department")
PAY_COLUMNS = ("typical_hours", "annual_salary", "hourly_rate")

DOCUMENTS_DDL = ("_row_id bigint, voucher_number string, amount string, payment_date string, "
                 "vendor_name string, description string, department string, loaded_at timestamp")
ROSTER_DDL = ("name string, job_titles string, department string, full_or_part_time string, "
              "salary_or_hourly string, typical_hours double, annual_salary double, hourly_rate double")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """Fail early, by name, when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; it has {df.columns}")
    return df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The staged reimbursement documents (columns of every stored file merged)."""
    df = read_table(spark, folder, DOCUMENTS, merge_schema=True)
    return require_columns(df, DOCUMENT_COLUMNS, DOCUMENTS)


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """The staged roster, values as stored (reports read NaN pay values as missing)."""
    return require_columns(read_table(spark, folder, ROSTER), ROSTER_COLUMNS, ROSTER)


def roster_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The dated roster loads: every load's lines, told apart by ``snapshot_date``."""
    return require_columns(read_table(spark, folder, ROSTER_LOADS), ("snapshot_date", *ROSTER_COLUMNS), ROSTER_LOADS)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES)


def roster_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER_FILES)
