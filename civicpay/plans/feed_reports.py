"""From raw feed responses to reports in one run.

A run lands both feeds, sets records aside that the reports could not read, stages the rest with
the roster and writes the eight reports.  All its tables lie in one folder:

* ``landed_reimbursements`` (JSON) and ``landed_roster`` (CSV), what the feeds delivered;
* ``quarantine``, each bad record whole with its unreadable values;
* ``reimbursements`` and ``roster``, the staged tables;
* each report under its name.

Each step ends with a marker, so a run that was stopped goes on after its last finished step.  Any
failure fails the run, and a run's tables count only once all of them are written: readers take
the folder of the latest finished run (:func:`civicpay.sources.staged.finished_run`), so they
never see a new roster beside old reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpay.plans import refresh
from civicpay.plans.refresh import report_path, write_once
from civicpay.session import read_text_file, write_text_file
from civicpay.sources import feeds, landing

STAGED = ("reimbursements", "quarantine", "roster")


def _land(spark: SparkSession, run: str, pages: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both snapshots once; return the landed records and roster files as read back."""
    records, downloads, done = (f"{run}/{x}" for x in ("landed_reimbursements", "landed_roster", "_landed"))
    if read_text_file(spark, done) is None:
        landing.land_reimbursement_feed(pages, records)
        landing.land_roster_feed(files, downloads)
        write_text_file(spark, done, "1")
    return (landing.read_landed_records(spark, records),
            landing.read_landed_roster(spark, downloads, files.schema))


def readable_documents(flagged: DataFrame) -> DataFrame:
    """The records without problems as documents, numbered 1, 2, ... by page and place in it.

    Columns follow from all records, bad ones too, as when everything is staged.
    """
    place = F.row_number().over(Window.partitionBy("page_id").orderBy("element")) - 1
    good = flagged.filter(F.size("problems") == 0).select("page_id", place.alias("element"), "record")
    docs = feeds.records_as_documents(good, feeds.extra_record_fields(flagged))
    return feeds.number_records(docs, feeds.page_starts(good), 0)


def feeds_to_reports(spark: SparkSession, pages: DataFrame, files: DataFrame, run: str) -> DataFrame:
    """Write all tables of a run in the folder ``run``; return (table_name, num_records) for each.

    ``reimbursements`` and ``quarantine`` together hold every record of every page that delivered
    data; pages and files fetched again count again.
    """
    records, downloads = _land(spark, run, pages, files)
    # Every record is parsed once, into a table that both the staged records and the bad ones come from.
    write_once(spark, run, "checked_records", lambda: landing.flag_unreadable(records))
    flagged = spark.read.parquet(report_path(run, "checked_records"))
    builders = {
        "reimbursements": lambda: readable_documents(flagged),
        "quarantine": lambda: flagged.filter(F.size("problems") > 0),
        "roster": lambda: feeds.parse_roster_files(downloads),
    }
    counts = [(table, write_once(spark, run, table, builders[table])) for table in STAGED]
    staged_docs, staged_roster = (spark.read.parquet(report_path(run, x)) for x in ("reimbursements", "roster"))
    reports = refresh.workforce_refresh(spark, staged_roster, staged_docs, run)
    return spark.createDataFrame(counts, "table_name string, num_records bigint").unionAll(reports)
