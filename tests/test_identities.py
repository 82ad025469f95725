"""Payee identity clusters and the component search, checked against union-find."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from civicpay.operators.components import connected_components
from civicpay.plans import catalog, identities
from civicpay.sources.tables import DOCUMENTS_DDL
from tests.conftest import data_dir


def _union_find_clusters(rows):
    """Brute force: link names per voucher and per folded name, then union-find."""
    names = sorted({n for _, n in rows if n is not None})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups: dict = {}
    for voucher, name in rows:
        if name is not None and voucher is not None:
            groups.setdefault(("v", voucher), []).append(name)
    for name in names:
        groups.setdefault(("f", name.strip().lower()), []).append(name)
    for members in groups.values():
        for other in members[1:]:
            union(members[0], other)
    members: dict = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        label = min(group, key=lambda s: s.encode("utf-8"))
        for n in group:
            out[n] = (label, len(group))
    return out


def _docs(spark, pairs):
    rows = [(i, v, "1.0", "2023-01-01", n, "x", "D", None) for i, (v, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, DOCUMENTS_DDL)
    return df.withColumn("loaded_at", F.current_timestamp())


def test_clusters_of_built_rows(spark):
    # Made-up payee names: a chain through vouchers, spellings that differ in
    # case and white space (including a non-breaking space), NULL names and
    # vouchers, an unlinked name and a voucher naming many payees.
    pairs = [
        ("V1", "ALPHA"), ("V1", "alpha two"), ("V2", "alpha two"), ("V2", "Beta"),
        ("V3", "beta "), ("V4", "  BETA"), ("V5", "gamma"), ("V5", None), (None, "delta"),
        (None, "DELTA "), ("V6", "Ärger"), ("V7", "ärger"), ("V8", "solo"),
        ("V9", "Épée"), ("V9", "épée"), ("V10", "zeta"), (None, "eta"),
    ]
    pairs += [("HOT", f"payee {i:03d}") for i in range(150)] + [("V11", "payee 149"), ("V11", "omega")]
    got = {r[0]: (r[1], r[2]) for r in identities.payee_identity_clusters(_docs(spark, pairs)).collect()}
    assert got == _union_find_clusters(pairs)
    assert got["ALPHA"][1] == 5 and got["delta"][1] == 2 and got["solo"] == ("solo", 1)


def test_long_chain_converges(spark):
    # A path of 300 nodes given in random order: one component, smallest label.
    nodes = [f"n{i:04d}" for i in range(300)]
    edges = list(zip(nodes, nodes[1:]))
    random.Random(7).shuffle(edges)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == {n: "n0000" for n in nodes}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_of_tables(spark, folder):
    path = data_dir(folder)
    con = duckdb.connect()
    rows = con.execute("SELECT voucher_number, vendor_name FROM read_parquet(?)",
                       [os.path.join(path, "reimbursement_docs.parquet")]).fetchall()
    got = {r[0]: (r[1], r[2]) for r in catalog.payee_identity_clusters(spark, path).collect()}
    assert got == _union_find_clusters(rows)


def test_review_of_built_rows(spark):
    # Made-up payees: two spellings linked by a voucher, one by case only, one alone.
    rows = [(0, "V1", "10.0", "2023-01-01", "ANNA", "x", "A", None),
            (1, "V1", "5.5", "2023-01-02", "Anna K", "x", "B", None),
            (2, "V2", None, "2023-01-03", "Anna K", "x", "B", None),
            (3, "V3", "NaN", "2023-01-04", "bob", "x", None, None),
            (4, None, "2.0", "2023-01-05", "BOB ", "x", "C", None),
            (5, "V4", "7.0", "2023-01-06", "carl", "x", "C", None)]
    docs = spark.createDataFrame(rows, DOCUMENTS_DDL).withColumn("loaded_at", F.current_timestamp())
    got = [tuple(r) for r in identities.payee_identity_review(docs).collect()]
    assert got == [("ANNA", 2, "Anna K", 2, 5.5, 1, 2), ("ANNA", 2, "ANNA", 1, 10.0, 1, 1),
                   ("BOB ", 2, "BOB ", 1, 2.0, 1, 0), ("BOB ", 2, "bob", 1, 0.0, 0, 1)]
