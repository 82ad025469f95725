"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, works on everything
the stage before it kept and returns a DataFrame; all but the last return the columns of the
documents.  Every stage's result is written before the next stage starts, so that a lost executor
costs at most one stage's work.  Each stage then deletes the tables that the one before made for
its own use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpay.llm import exact_copies, near_copies, packing, secrets, toxicity
from civicpay.llm.common import adding, delete_stored, noting_stored, stored

# Documents that score higher are dropped.
TOXIC = 0.5
# Documents sent to a Python process at a time.  Their texts are held several times over there and
# in the executor, so Spark's 10,000 rows take hundreds of MB.
ROWS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


# Tables that the latest stage made for its own use; its result may read them until it is written.
_inner_tables: list[str] = []


def _stage(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        delete_stored(spark, _inner_tables)
        # It stays set, as the result is computed when the caller writes it.
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= ROWS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, ROWS_AT_ONCE)
        with noting_stored(_inner_tables):
            return work(spark, docs, folder)
    return run_stage


@adding()
def _without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return toxicity.score_toxicity(docs, labels).filter(F.col("score") < TOXIC)


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that compress like toxic text, as learnt from the labelled ones."""
    return _without_toxic(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose three-word fingerprints differ in at most 3 bits."""
    return near_copies.drop_near_copies(docs, radius=3, shingle=3)


@_stage
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark and keep every document."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_stage
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens: one row per piece, with its place."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, folder)
