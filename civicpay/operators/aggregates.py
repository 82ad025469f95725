"""Grouped aggregates: means, margins, contingency tables, extreme groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with every key present, as grouping in the reports requires."""
    return df.dropna(subset=list(keys))


def group_mean(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Mean of ``value`` per non-NULL ``key``; NaN counts as missing.

    A group whose values are all missing is kept with a NULL mean.
    """
    v = F.col(value)
    return (drop_null_keys(df, [key])
            .groupBy(key)
            .agg(F.avg(F.when(~F.isnan(v), v)).alias(alias or value)))


def category_shares(df: DataFrame, group: str, category: str, values: Sequence[str],
                    total_label: str = "Total") -> DataFrame:
    """Share of each listed category in each group, plus a total row.

    One pass: ``rollup(group)`` with one ``count_if`` per category computes
    the group rows and the margin together.  Rows missing either key are left
    out; categories not listed count in the denominator only.  No qualifying
    rows give no rows.  Rows: groups ascending, then the total.
    """
    base = drop_null_keys(df, [group, category])
    aggs = [F.count(F.lit(1)).alias("__n"), F.grouping(group).alias("__total")]
    aggs += [F.count_if(F.col(category) == v).alias(f"__c{i}") for i, v in enumerate(values)]
    rolled = base.rollup(group).agg(*aggs).filter(F.col("__n") > 0)
    out = rolled.select(
        F.when(F.col("__total") == 1, F.lit(total_label)).otherwise(F.col(group)).alias(group),
        *[(F.col(f"__c{i}").cast("double") / F.col("__n")).alias(v) for i, v in enumerate(values)],
        F.col("__total"), F.col(group).alias("__key"))
    return out.orderBy("__total", "__key").drop("__total", "__key")


def crosstab_long(df: DataFrame, row: str, col: str, total_label: str = "Total",
                  count_name: str = "count") -> DataFrame:
    """Two-way counts in long form with zero cells and Total margins.

    One aggregation over the input gives the counts of the pairs that occur.  Every row value
    also gets a zero for each column value, and a cube over this small table adds cells and
    margins up.  Rows missing either key are left out; no qualifying rows give no rows.
    """
    counts = drop_null_keys(df, [row, col]).groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    values = counts.select(F.collect_set(col)).scalar()
    zeros = counts.select(row).distinct().select(
        row, F.explode(values).alias(col), F.lit(0).cast("bigint").alias(count_name))
    cells = counts.unionByName(zeros).cube(row, col).agg(
        F.sum(count_name).alias(count_name), F.grouping(row).alias("__all_rows"), F.grouping(col).alias("__all_cols"))

    def label(key: str, total: str) -> Column:
        return F.when(F.col(total) == 1, F.lit(total_label)).otherwise(F.col(key)).alias(key)

    return cells.filter(F.col(count_name).isNotNull()).select(
        label(row, "__all_rows"), label(col, "__all_cols"), count_name)


def top_groups(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest value; ties kept, NULLs skipped.

    ``df`` has one row per group, so ranking it in one window is cheap.  Each value is computed
    once: doubles summed twice, in another order, need not be equal.
    """
    ranked = df.filter(F.col(value).isNotNull()).withColumn(
        "__rank", F.rank().over(Window.orderBy(F.desc(value))))
    return ranked.filter(F.col("__rank") == 1).drop("__rank").orderBy(key)


def max_value(df: DataFrame, value: str) -> DataFrame:
    """One row holding the largest non-NULL ``value`` (NULL if there is none)."""
    return df.agg(F.max(value).alias(value))
