"""Payee identities: which name spellings belong to one payee, and which employee a payee is.

Names are linked when they share a voucher or are equal after trimming and
case folding.  A voucher (or a folded name) shared by n spellings is linked
as a star, every spelling to the group's smallest one, which keeps the edge
list linear in the data: a voucher listing thousands of names adds thousands
of edges, not millions of pairs.  The clusters are the connected components
of those links, found by :func:`connected_components` in a few distributed
rounds however long the chains of links are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicpay.functions.money import amount_or_zero
from civicpay.functions.text import fold
from civicpay.operators.components import connected_components
from civicpay.operators.joins import join_common_keys


def _star_edges(pairs: DataFrame) -> DataFrame:
    """Edges from each name of a group to the group's smallest name.

    ``pairs`` holds distinct (group, name) rows.  The minimum per group is a
    partial aggregation; the join back on the group is the one place a huge
    group lands in one partition, and adaptive execution splits it.
    """
    low = pairs.groupBy("group").agg(F.min("name").alias("dst"))
    return (pairs.join(low, "group").filter(F.col("name") != F.col("dst"))
                 .select(F.col("name").alias("src"), "dst"))


def payee_identity_clusters(docs: DataFrame) -> DataFrame:
    """(vendor_name, cluster, cluster_size) for every distinct non-NULL payee name.

    ``cluster`` is the smallest name (binary order) of the name's component;
    a name without links is a cluster of one.
    """
    named = docs.filter(F.col("vendor_name").isNotNull())
    nodes = named.select(F.col("vendor_name").alias("name")).distinct()
    by_voucher = (named.filter(F.col("voucher_number").isNotNull())
                       .select(F.col("voucher_number").alias("group"), F.col("vendor_name").alias("name"))
                       .distinct())
    by_fold = nodes.select(fold("name").alias("group"), "name")
    edges = _star_edges(by_voucher).unionByName(_star_edges(by_fold))
    components = connected_components(edges)
    labelled = (nodes.join(components, nodes["name"] == components["node"], "left")
                     .select(F.col("name").alias("vendor_name"),
                             F.coalesce(F.col("component"), F.col("name")).alias("cluster")))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster").select("vendor_name", "cluster", "cluster_size")


def payee_identity_review(docs: DataFrame) -> DataFrame:
    """Each spelling of a cluster with two or more spellings, with what it was paid.

    Per spelling: documents, total amount (NULL and NaN as 0), distinct
    departments and vouchers, so a reviewer can confirm a candidate identity
    or split it.  The per-name totals are partial aggregations, so the
    hottest payee is a single row before it is joined to its cluster.
    """
    clusters = payee_identity_clusters(docs).filter(F.col("cluster_size") > 1)
    per_name = (docs.filter(F.col("vendor_name").isNotNull()).groupBy("vendor_name")
                    .agg(F.count(F.lit(1)).alias("documents"),
                         F.sum(amount_or_zero("amount")).alias("total_amount"),
                         F.count_distinct("department").alias("departments"),
                         F.count_distinct("voucher_number").alias("vouchers")))
    out = clusters.join(per_name, "vendor_name").select(
        "cluster", "cluster_size", "vendor_name", "documents", "total_amount", "departments",
        "vouchers")
    return out.orderBy("cluster", F.desc("documents"), "vendor_name")


def match_payees_to_employees(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Every document with the employee it was paid to, as far as name and department tell.

    An employee is a folded name (outer white space and case ignored) with a department.
    ``match`` says how the document was matched:

    * ``department``: its payee and department are an employee;
    * ``name``: they are not, but only one employee has the payee's name;
    * ``ambiguous``: several employees have it;
    * ``none``: nobody has it, or the document names no payee.

    The roster is reduced to one row per folded name with the name's departments, of which a city
    has a few dozen.  Documents of common payees meet it by broadcast and are not shuffled.
    """
    employees = (roster.filter(F.col("name").isNotNull() & F.col("department").isNotNull())
                       .groupBy(fold("name").alias("__name"))
                       .agg(F.collect_set("department").alias("__departments")))
    paid = docs.select("_row_id", fold("vendor_name").alias("__payee"), F.col("department").alias("__paid_for"))
    met = join_common_keys(paid, employees, "__payee", "__name", "left")
    match = (F.when(F.array_contains("__departments", F.col("__paid_for")), "department")
              .when(F.size("__departments") == 1, "name")
              .when(F.size("__departments") > 1, "ambiguous")
              .otherwise("none"))
    department = (F.when(F.col("match") == "department", F.col("__paid_for"))
                   .when(F.col("match") == "name", F.col("__departments")[0]))
    return met.withColumn("match", match).select(
        "_row_id", "match", F.when(department.isNotNull(), F.col("__payee")).alias("employee"),
        department.alias("department"))
