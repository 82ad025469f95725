"""Connected components of a large undirected graph held as an edge DataFrame.

The alternating large-star / small-star method of Kiveris et al. ("Connected
Components in MapReduce and Beyond", 2014) turns every component into a star
around its smallest node in O(log^2 n) rounds.  Each round is two
aggregations and two joins on the node id, so it runs as ordinary shuffles:
no node's neighbour list is ever collected, and a hub with millions of edges
costs one partial ``min`` plus a join that adaptive execution splits when it
is skewed.  Each round's edges are checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor recompute one round
rather than all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicpay.session import work_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (child, parent) with parent < child; loops dropped."""
    e = edges.filter(F.col("src") != F.col("dst"))
    return (e.select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
             .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        edges.select(F.col("parent").alias("u"), F.col("child").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = both.filter(F.col("v") > F.col("u")).join(low, "u")
    return linked.select(F.col("v").alias("child"), F.col("m").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    low = edges.groupBy("child").agg(F.min("parent").alias("m"))
    joined = edges.join(low, "child")
    moved = joined.filter(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent"))
    kept = low.select("child", F.col("m").alias("parent"))
    return moved.unionByName(kept).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    parents = edges.groupBy("child").agg(F.count(F.lit(1)).alias("n"))
    many = parents.filter(F.col("n") > 1).limit(1).count()
    if many:
        return False
    roots = edges.select(F.col("parent").alias("child")).distinct()
    return edges.join(roots, "child", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; component = smallest node.

    ``edges`` has string or numeric columns ``src`` and ``dst``.  Nodes are
    compared with Spark's ordering of the column type (binary order for
    strings).  Nodes without edges are not in the result; callers add them
    as their own components.  Rounds are checkpointed under the session's
    shared checkpoint folder (:func:`work_dir`).
    """
    work_dir(edges.sparkSession)
    current = _oriented(edges).checkpoint()
    while not _is_forest_of_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    children = current.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return children.unionByName(roots).distinct()
