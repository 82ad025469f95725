"""Conversations as a tree of common beginnings.

A node stands for a sequence of turns with which at least one conversation begins; the root is the
empty one.  The tree shows what a training run can share: the tokens of a node are needed once,
however many conversations pass through it.

Sums over subtrees are built in bands of a fixed number of levels.  Inside a band every node sends
its own values to each ancestor of the band at once.  Then, from the deepest band up, the completed
totals of a band's topmost nodes go to their ancestors in the band above.  So a tree of any depth
needs one round per band, and no node is repeated more often than a band has levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from civicpay.llm.common import join_counted, stored
from civicpay.session import fresh_dir

BAND = 64
SUMS = ("n_children", "n_leaves", "saved_tokens")
TOTALS = "node struct<a: long, b: long>, n_children long, n_leaves long, saved_tokens long"
WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids put into one text before digests are made.
IDS_JOINED = 4096


def _beginnings(turns: DataFrame, conversations: DataFrame, band: int) -> DataFrame:
    """Each conversation's beginnings, from none of its turns to all.

    ``node`` names a sequence of turns by 128 bits: two exclusive ors over hashes of each turn with
    its place.  ``path`` has the nodes of the last ``band`` shorter beginnings, the nearest last.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # Only numbers leave the scan, so turns of equal number are ordered by hash.
    told = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role).alias("h2"),
                        F.regexp_count(text, F.lit(WORD)).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    hashed = told.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", *(F.xxhash64("depth", h).alias(h) for h in ("h1", "h2")), "words")
    start = conversations.select("conv_id", *(F.lit(0).cast(t).alias(c) for c, t in (
        ("depth", "long"), ("h1", "long"), ("h2", "long"), ("words", "int")))).distinct()
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    named = hashed.unionByName(start).select("conv_id", "depth", "words", F.struct(
        F.bit_xor("h1").over(so_far).alias("a"), F.bit_xor("h2").over(so_far).alias("b")).alias("node"))
    return named.select(
        "*", F.collect_list("node").over(so_far.rowsBetween(-band, -1)).alias("path"),
        F.lead("depth").over(so_far).isNull().alias("is_end"))


def _sent(rows: DataFrame, ancestors: Column, sums: dict[str, Column]) -> DataFrame:
    """Values for ancestors, the nearest last in ``ancestors``; only it counts the sender as a child."""
    size = F.size("_to")
    return rows.withColumn("_to", ancestors).select("*", F.posexplode("_to").alias("_i", "_node")).select(
        F.col("_node").alias("node"), (F.col("_i") == size - 1).cast("long").alias("n_children"),
        *(sums[c].alias(c) for c in SUMS[1:]))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The nodes of the conversations in ``turns`` (conv_id, turn, role, text), and where each ends.

    A node has the smallest ``conv_id`` that begins with it and its ``depth``, which together name
    it, and likewise ``parent_conv_id`` of its parent (missing for the root); ``n_convs``, the
    conversations that begin with it; ``n_children``; and over its subtree, itself included,
    ``n_leaves`` and ``saved_tokens``, the words that need not be repeated.  The second table has
    ``conv_id`` and ``node`` of every conversation as a whole.

    Turns are ordered by number, missing ones first, equal ones in an order that follows from their
    role and text; repeated rows are turns of their own.  A missing role or text is empty.  ``conversations`` names those that count
    even without turns.  Other columns are not read.  Without conversations there are no nodes.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    begun = stored(_beginnings(turns.select("conv_id", "turn", "role", "text"), ids, band), "conversation_beginnings")
    # All conversations of a node share its path, so any one's will do.
    nodes = stored(begun.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("words").alias("words"),
        F.any_value("path").alias("path"), F.bool_and("is_end").alias("is_leaf")), "conversation_nodes")

    own = nodes.withColumns({"n_leaves": F.col("is_leaf").cast("long"), "n_children": F.lit(0).cast("long"),
                             "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    above_in_band = F.when(F.col("depth") % band > 0, F.slice("path", -(F.col("depth") % band).cast("int"), band)).otherwise(
        F.slice("path", 1, 0))
    sums = {c: F.col(c) for c in SUMS}
    deepest = nodes.agg(F.max("depth")).first()[0]
    spark, folder, carried = turns.sparkSession, fresh_dir(turns.sparkSession, "conversation_bands"), None
    for top in range((deepest or 0) // band * band, -1, -band):
        level = own.filter((F.col("depth") >= top) & (F.col("depth") < top + band))
        sent = level.select("node", *SUMS).unionByName(_sent(level, above_in_band, sums))
        if carried is not None:
            sent = sent.unionByName(carried)
        # Each band's totals are written once, into a part of one table.
        sent.groupBy("node").agg(*(F.sum(c).alias(c) for c in SUMS)).write.parquet(f"{folder}/band={top // band}")
        if top:
            done = spark.read.schema(TOTALS).parquet(f"{folder}/band={top // band}")
            heads = level.filter(F.col("depth") == top).select("node", "path").join(done, "node")
            carried = _sent(heads, F.col("path"), sums)
    totals = spark.read.schema(f"{TOTALS}, band int").parquet(folder).drop("band")
    whole = stored(nodes.select("node", "depth", "conv_id", "n_convs", F.try_element_at("path", F.lit(-1)).alias("parent"))
                        .join(totals, "node"), "conversation_totals")
    # A parent is met by as many rows as it has children, which may be most of all nodes.
    parents = whole.filter(F.col("n_children") > 0).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_counted(whole.filter("depth > 0").withColumnRenamed("n_children", "_children"), parents, "parent", "n_children")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", *SUMS]
    return (below.drop("n_children").withColumnRenamed("_children", "n_children").select(*columns).unionByName(
        whole.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)),
        begun.filter("is_end").select("conv_id", "node"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, which follow each other, joined by commas."""
    node, hashed = None, None
    done: list[tuple[dict, str]] = []
    for batch in batches:
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if hashed:
                    done.append((node, hashed.hexdigest()))
                node, hashed = key, hashlib.sha256(part.encode())
            else:
                hashed.update(f",{part}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], batch.column(0).type), pa.array([x for _, x in done])],
                                             names=["node", "ends_sha256"])
            done = []
    if hashed:
        yield pa.RecordBatch.from_arrays([pa.array([node], batch.column(0).type), pa.array([hashed.hexdigest()])],
                                         names=["node", "ends_sha256"])


def add_ending_digests(nodes: DataFrame, endings: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: the digest of the ids of conversations that end at each node, in ascending order.

    Ids are joined in ranges first, so that a node where very many conversations end is a short
    list of texts by the time that it is read, in order, by one task.
    """
    ranges = endings.groupBy("node", F.floor(F.col("conv_id") / IDS_JOINED).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = (ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
                     .mapInArrow(_digest, "node struct<a: long, b: long>, ends_sha256 string"))
    return nodes.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
