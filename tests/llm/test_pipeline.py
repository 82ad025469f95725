"""Every stage of the corpus pipeline on odd rows, and all of them in a row."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import corpus_pipeline
from civicpay.llm.common import numbered, stored, without_rows

# Made-up texts: copies, near copies, missing, empty and very long ones, repeated ids, a made-up key.
TEXTS = [(1, "a plain text about gardens and rain"), (2, "a plain text about gardens and rain"), (3, None), (4, ""), (4, ""),
         (5, "word " * 60_000), (6, 'password = "Zx81kQ77tt"'), (None, "no id here"), (7, "word " * 60_000 + "end")]
DDL = "doc_id long, text string, lang string, n_chars long, kept string, score string, _row int, fingerprint int"


@pytest.fixture()
def folder(spark, scratch_dir):
    # Made-up labels: insults are toxic.
    docs = [(i, t, "en", len(t or ""), "k", "s", 7, 8) for i, t in TEXTS]
    docs += [(100 + i, f"you are a stupid useless idiot number {i} and everybody hates you", "en", 60, "k", "s", 7, 8) for i in range(20)]
    docs += [(200 + i, f"the garden has {i} trees and a quiet bench by the river", "en", 50, "k", "s", 7, 8) for i in range(20)]
    spark.createDataFrame(docs, DDL).repartition(3).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i < 200)) for i in [*range(100, 120), *range(200, 220)]],
                          "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    return scratch_dir


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), folder).count() == 0
        result = stage(spark, docs, folder)
        result.write.parquet(f"{folder}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
            docs = spark.read.parquet(f"{folder}/{k}")
            left[name] = docs.collect()
    ids = {name: sorted(r.doc_id or 0 for r in rows if (r.doc_id or 0) < 100) for name, rows in left.items()}
    assert ids["toxicity"] == sorted(i or 0 for i, _ in TEXTS)
    assert ids["exact dedup"] == [0, 2, 4, 5, 6, 7]
    assert ids["near dedup"] == ids["secret scan"] == [0, 2, 4, 5, 6]
    assert all("Zx81kQ77tt" not in (r.text or "") for r in left["secret scan"])
    assert {r.kept for r in left["secret scan"]} == {"k"}
    packed = spark.read.parquet(f"{folder}/4")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in left["secret scan"]}
    again = corpus_pipeline.run(spark, folder)
    assert sorted(r.ids_crc32 for r in again.collect()) == sorted(r.ids_crc32 for r in packed.collect())


def test_python_processes_get_few_documents_at_a_time(spark, folder):
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    try:
        for given, used in ((10_000, corpus_pipeline.ROWS_AT_ONCE), (0, corpus_pipeline.ROWS_AT_ONCE), (50, 50)):
            spark.conf.set(rows, given)
            docs = corpus_pipeline.drop_near_copies(spark, spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text"), folder)
            sizes = docs.mapInPandas(lambda batches: (pd.DataFrame({"size": [len(b)]}) for b in batches), "size long").collect()
            assert 0 < max(r.size for r in sizes) <= used
    finally:
        spark.conf.set(rows, before)


def test_rows_are_dropped_where_they_are(spark):
    rows = stored(numbered(spark.range(1000).repartition(7), "_row"), "test_rows")
    kept = without_rows(rows, rows.filter("id % 3 = 0"))
    assert sorted(r.id for r in kept.collect()) == [i for i in range(1000) if i % 3]
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert without_rows(rows, rows.limit(0)).count() == 1000
