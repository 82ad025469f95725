"""Window operators: stacked-chart offsets, partition maxima, skew-safe running sums, repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicpay.operators.joins import null_safe_join


def stack_offsets(df: DataFrame, group: str, series: str, value: str,
                  offset_name: str = "offset") -> DataFrame:
    """Where each series' bar segment starts: the sum of earlier series in the group.

    The first series starts at 0, never NULL.
    """
    w = (Window.partitionBy(group).orderBy(series)
               .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(offset_name, F.coalesce(F.sum(value).over(w), F.lit(0.0)))


def partition_max(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Adds the largest ``value`` within each ``group``."""
    return df.withColumn(name, F.max(value).over(Window.partitionBy(group)))


def repeat_rows(df: DataFrame, times: str, position: str, block: int = 10000) -> DataFrame:
    """Each row as often as its column ``times`` says, numbered 0, 1, ... in ``position``.

    The numbers are made in blocks, so that a row repeated very often needs no large array.
    """
    last = F.col(times) - 1
    blocks = df.filter(F.col(times) > 0).withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(block).cast("long"))))
    return blocks.withColumn(position, F.explode(F.sequence(
        F.col("__from"), F.least(F.col("__from") + block - 1, last)))).drop("__from")


def running_sum(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], value: str,
                name: str, chunk: Sequence[Column]) -> DataFrame:
    """Running total of ``value`` within ``partition`` in ``order``.

    A plain window would send each partition to one task, so a payee holding
    a third of all rows would be sorted by one task.  Instead every partition
    is cut into ordered chunks (``chunk`` must be a prefix of ``order``, or
    monotone in it, e.g. the payment day and a bucket of the row id).  Each
    chunk gets a local running sum; the chunk totals, one row per chunk, get
    their own running sum per partition; and joining the two adds each
    chunk's starting offset.  Partition keys match NULL to NULL.
    """
    chunk_names = [f"__chunk{i}" for i in range(len(chunk))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(chunk, chunk_names)])
    chunk_keys = list(partition) + chunk_names
    local_w = (Window.partitionBy(*chunk_keys).orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.withColumn("__local", F.sum(value).over(local_w))
    totals = keyed.groupBy(*chunk_keys).agg(F.sum(value).alias("__chunk_sum"))
    prior_w = (Window.partitionBy(*partition).orderBy(*chunk_names)
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(c).alias(f"__o_{c}") for c in chunk_keys],
                            F.coalesce(F.sum("__chunk_sum").over(prior_w), F.lit(0.0)).alias("__offset"))
    joined = null_safe_join(local, offsets, chunk_keys, [f"__o_{c}" for c in chunk_keys])
    return (joined.withColumn(name, F.col("__local") + F.col("__offset"))
                  .drop("__local", "__offset", *chunk_names))


def dense_offsets(df: DataFrame, order: str, size: str, name: str,
                  block_bits: int = 16) -> DataFrame:
    """For rows with a unique, ordered ``order`` key, the sum of ``size`` over earlier rows.

    This numbers items consecutively across rows (e.g. records across pages)
    without a window over the whole table: rows are grouped into blocks of
    ``2**block_bits`` consecutive keys, block totals get a running sum (one
    row per block), and rows get a running sum within their block.
    """
    block = F.floor(F.col(order) / F.lit(1 << block_bits)).cast("long")
    keyed = df.withColumn("__block", block)
    within = (Window.partitionBy("__block").orderBy(order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    keyed = keyed.withColumn("__within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    blocks = keyed.groupBy("__block").agg(F.sum(size).alias("__bsum"))
    # One row per block: a window without partitioning over this tiny table is cheap.
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("__block").alias("__b"),
                           F.coalesce(F.sum("__bsum").over(before), F.lit(0)).alias("__bstart"))
    out = keyed.join(blocks, keyed["__block"] == blocks["__b"])
    return (out.withColumn(name, (F.col("__bstart") + F.col("__within")).cast("long"))
               .drop("__block", "__within", "__b", "__bstart"))
