"""Joins on text keys where a missing key matches a missing key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

FILTER_BITS = 1 << 26


def null_safe_condition(left: DataFrame, right: DataFrame,
                        left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key pair, combined with AND.

    Spark plans ``<=>`` as an ordinary equi-join (hash or sort-merge), so the
    condition costs no nested loop.
    """
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str] | None = None, how: str = "inner",
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on several keys, NULL matching NULL, text compared exactly.

    Output columns are the left table's, then the right table's non-key
    columns.  A right column whose name the left table also uses gets the
    right suffix and the left one the left suffix.  For semi and anti joins
    only the left columns are returned.
    """
    right_keys = list(right_keys or left_keys)
    left_keys = list(left_keys)
    cond = null_safe_condition(left, right, left_keys, right_keys)
    joined = left.join(right, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    right_rest = [c for c in right.columns if c not in right_keys]
    clash = set(left.columns) & set(right_rest)
    cols = [left[c].alias(c + suffixes[0]) if c in clash else left[c] for c in left.columns]
    cols += [right[c].alias(c + suffixes[1]) if c in clash else right[c] for c in right_rest]
    return joined.select(*cols)


def mark_possible_matches(rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a boolean column: False only where no row of ``others`` has the row's keys.

    One bit per hash of the keys tells, so ``rows`` are not shuffled, and at most a 64th of
    ``FILTER_BITS`` rows are broadcast.  A few rows without a match are marked True too.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(__place & 63 as int))")
    bits = (others.select(place.alias("__place")).groupBy(F.shiftright("__place", 6).alias("__word"))
                  .agg(F.bit_or(bit).alias("__bits")))
    placed = rows.withColumn("__place", place).withColumn("__word", F.shiftright("__place", 6))
    return placed.join(F.broadcast(bits), "__word", "left").select(
        *[F.col(c) for c in rows.columns], F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False)).alias(name))


def join_every_pair(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                    right_keys: Sequence[str], pairs: int = 1_000_000, side: int = 1000) -> DataFrame:
    """:func:`null_safe_join` (inner) for keys that many rows of both sides share.

    A key on k left and m right rows gives k x m rows, all in one task of a plain join however few
    rows go in.  Here the rows of such a key are cut into parts, left ones of about ``side`` rows,
    and every left part meets every right part in a task of its own with about ``pairs`` results.
    """
    names = [f"__k{i}" for i in range(len(left_keys))]

    def sizes(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        return df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias(name))

    n, m = F.col("__n"), F.col("__m")
    shared = null_safe_join(sizes(left, left_keys, "__n"), sizes(right, right_keys, "__m"), names)
    parts = F.broadcast(shared.filter(n * m > pairs).select(
        *names, F.ceil(n / side).alias("__left_parts"), F.ceil(m * F.least(n, F.lit(side)) / pairs).alias("__right_parts")))

    def placed(df: DataFrame, keys: Sequence[str], own: str, other: str) -> DataFrame:
        """Each row in one of its side's parts, once for every part of the other side."""
        same_key = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
        count = {c: F.coalesce(F.col(f"{c}s"), F.lit(1)) for c in (own, other)}
        # A row takes its part before it is copied, so that all copies are in the same one.
        own_part = F.pmod(F.monotonically_increasing_id(), count[own]).alias(own)
        known = df.join(parts, same_key, "left").select(
            *[F.col(c).alias(c) for c in df.columns], own_part, count[other].alias("__copies"))
        return known.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1))).drop("__copies")

    cell = ["__left_part", "__right_part"]
    return null_safe_join(placed(left, left_keys, *cell), placed(right, right_keys, *reversed(cell)),
                          [*left_keys, *cell], [*right_keys, *cell]).drop(*cell)


def join_common_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     how: str = "inner") -> DataFrame:
    """Join ``right``, which has one row per key, without moving left rows of common keys.

    A key is common if it holds over a thousandth of the left rows.  There are at most a thousand
    such keys, so their right rows are broadcast and the left rows stay in the tasks that read
    them; so do left rows without a key, which match nothing.  Only the other left rows are
    shuffled, and no key is hot among them.  ``how`` is inner or left.
    """
    size = left.select(F.count(F.lit(1))).scalar()
    common = (left.groupBy(F.col(left_key).alias("__common"))
                  .agg((F.count(F.lit(1)) * 1000 > size).alias("__many"))
                  .filter(F.col("__many") | F.col("__common").isNull()).select("__common"))
    answers = common.join(right, F.col("__common") == F.col(right_key), how)
    is_common = F.col(left_key).eqNullSafe(F.col("__common"))
    stay = left.join(F.broadcast(answers), is_common).drop("__common")
    move = left.join(F.broadcast(common), is_common, "left_anti")
    return stay.unionByName(move.join(right, F.col(left_key) == F.col(right_key), how))
