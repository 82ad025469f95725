"""Exact nearest vectors by inner product, from sorted lists that are read only as far as needed.

Every component of a set of vectors is a sorted list, read from the end that serves the query.  A
vector's score then lies between two bounds: what has been read of it, plus the worst and the best
that the unread rest of each list can still add.  Once the k-th best lower bound is out of reach
for all other vectors, these are done with; only the scores of the remaining few are worked out.
This is the no-random-access algorithm of Fagin, Lotem and Naor, for many queries at once: the
bounds of all vectors are matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

SCALE = 256
# Vectors and queries that meet in one task, at most about so many of each.
GROUP = 32768
# Shares of the lists after which the bounds are compared.
DEPTHS = (0.25, 0.5, 1.0)
QUERIES_AT_ONCE = 64


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False))), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers floor(SCALE * x), one row per vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    flat = np.floor(SCALE * np.asarray(vectors.flatten()).astype(float))
    sizes = np.asarray(vectors.value_lengths()).astype(np.int64)
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return rows


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's k best vectors other than itself."""
    found, lists, n = [], np.sort(vectors, axis=0), len(vectors)
    worst = lists[0], lists[-1]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        chunk = np.arange(start, min(start + QUERIES_AT_ONCE, len(queries)))
        for share in DEPTHS:
            read = math.ceil(share * n)
            high, low = lists[n - read], lists[read - 1]
            rising, falling = np.maximum(queries[chunk], 0), np.minimum(queries[chunk], 0)
            upper = rising @ np.maximum(vectors, high).T + falling @ np.minimum(vectors, low).T
            lower = (rising @ np.where(vectors >= high, vectors, worst[0]).T
                     + falling @ np.where(vectors <= low, vectors, worst[1]).T)
            own = query_ids[chunk][:, None] == ids
            upper[own], lower[own] = -np.inf, -np.inf
            bar = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(chunk), -np.inf)
            within = (upper >= bar[:, None]) & ~own
            # Read on for queries that still have many vectors within reach.
            done = (within.sum(axis=1) <= max(4 * k, n // 16)) | (share == 1)
            for query, row in zip(chunk[done].tolist(), within[done]):
                left = np.flatnonzero(row)
                scores = vectors[left] @ queries[query]
                best = np.lexsort((ids[left], -scores))[:k]
                found += [(int(query_ids[query]), int(ids[left[i]]), int(scores[i])) for i in best]
            chunk = chunk[~done]
            if not len(chunk):
                break
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vector_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, all if there are fewer.

    Components count as floor(256 * x), so scores are whole numbers and exact.  Ties go to the
    smaller id.  Queries are the rows of ``vectors`` where ``is_query`` holds, and are compared
    with every row of another id.  Vectors that are missing or hold a missing or non-finite
    component take no part, nor do rows without an id.
    """
    rows = (vectors.filter(usable(vector) & F.col(vector_id).isNotNull())
                   .select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector"),
                           is_query.alias("is_query")))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    # Blocks of vectors meet blocks of queries, so that neither side has to fit in one task.
    parts = max(math.ceil(n / GROUP), min(2 * vectors.sparkSession.sparkContext.defaultParallelism, n // 1024), 1)
    query_parts = max(math.ceil(n_queries / GROUP), 1)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            a, b = _matrix(left["vector"]), _matrix(right["vector"])
            width = max(a.shape[1], b.shape[1])
            a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
            found = search(a, np.asarray(left["id"]), b, np.asarray(right["id"]), k)
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))],
                        names=["query_id", "vec_id", "score"])

    held = rows.select("id", "vector", block(parts).alias("part"), every(query_parts).alias("query_part"))
    asked = rows.filter("is_query").select("id", "vector", every(parts).alias("part"),
                                           block(query_parts).alias("query_part"))
    found = (held.groupBy("part", "query_part").cogroup(asked.groupBy("part", "query_part"))
                 .applyInArrow(match, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
