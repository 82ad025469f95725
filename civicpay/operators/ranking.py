"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own best ``k`` and only those reach the final merge, so there
    is no full sort and no shuffle of the input.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each
    map task sends at most ``k`` rows per group; a group holding a third of
    all rows no longer lands whole in one task.  ``order`` must be a total
    order (end it with a unique column) for the result to be deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .filter(F.col(rank_name) <= k))
