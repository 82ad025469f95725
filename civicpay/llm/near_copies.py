"""Near copies: documents whose SimHash fingerprints differ in a few bits.

Candidates come from covering locality-sensitive hashing (Pagh).  Every bit position gets a
vector of ``radius + 1`` bits; for each nonzero vector v, one table compares the positions whose
vector is not orthogonal to v.  Whatever ``radius`` positions differ, some v is orthogonal to all
their vectors, so the pair agrees on all that v's table compares: no pair within the radius is
missed.  Fingerprints that share a bucket are then compared bit by bit, and each is linked to the
smallest one it reaches, never to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from civicpay.llm.common import adding, join_counted, numbered, stored, whole_text, without_rows
from civicpay.operators.components import connected_components

RADIUS = 3
SHINGLE = 3
SEED = 42
# Buckets with more fingerprints are split by a second set of tables over the bits left.
CROWDED = 4096
LINKS = "fingerprint long, linked long, crowded int"


def covering_masks(radius: int, positions: np.ndarray) -> list[int]:
    """Bit masks over ``positions``: any ``radius`` of these lie outside at least one mask."""
    size = 1 << (radius + 1)
    vectors = np.arange(len(positions)) % size
    return [sum(1 << int(p) for p, x in zip(positions, vectors) if (int(x) & v).bit_count() % 2)
            for v in range(1, size)]


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are what ASCII white space separates.  A bit is set if more
    than half of the shingles' XXH64 hashes have it.  A text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, SEED) for x in map(b" ".join, shingles)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # whole texts, in blocks of bounded memory
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(shingle: int = SHINGLE) -> Column:
    """The SimHash of column ``text`` as a signed 64-bit integer; a missing text counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle) for x in texts], np.uint64).view(np.int64))

    return hashed(whole_text().cast("binary"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits.  NumPy counts the bits of a signed number's absolute value, so go unsigned."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _smallest_reached(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of a bucket's sorted fingerprints, the smallest one its links lead to."""
    reached = np.arange(len(prints))
    while True:
        before = reached.copy()
        for i in range(0, len(prints), 256):
            near = _distance(prints[i:i + 256, None], prints) <= radius
            reached[i:i + 256] = np.where(near, before, len(prints)).min(axis=1)
        reached = reached[reached]
        if (reached == before).all():
            return prints[reached]


def _link_buckets(batches: Iterator[pa.RecordBatch], radius: int, crowded: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by bucket.

    The fingerprints of a bucket of more than ``crowded`` are passed on with their table's number.
    """
    def out(prints, linked, tables):
        return pa.RecordBatch.from_arrays(
            [pa.array(prints, pa.int64()), pa.array(linked, pa.int64()), pa.array(tables, pa.int32())],
            names=["fingerprint", "linked", "crowded"])

    def link(table, prints, starts, stops):
        sizes = stops - starts
        pairs = starts[sizes == 2]
        pairs = pairs[_distance(prints[pairs], prints[pairs + 1]) <= radius]
        ends, smallest = [prints[pairs + 1]], [prints[pairs]]
        for i, j in zip(starts[sizes > 2].tolist(), stops[sizes > 2].tolist()):
            found = _smallest_reached(prints[i:j], radius)
            ends.append(prints[i:j][found != prints[i:j]])
            smallest.append(found[found != prints[i:j]])
        ends = np.concatenate(ends)
        return out(ends, np.concatenate(smallest), np.full(len(ends), -1))

    held, overflowing = None, None
    for batch in batches:
        table, part, prints = (np.asarray(batch.column(i)) for i in range(3))
        if held is not None:
            table, part, prints = (np.concatenate(x) for x in zip(held, (table, part, prints)))
        if not len(prints):
            continue
        new = np.flatnonzero((table[1:] != table[:-1]) | (part[1:] != part[:-1])) + 1
        starts = np.concatenate([[0], new])
        stops = np.concatenate([new, [len(prints)]])
        if overflowing == (table[0], part[0]):  # the rest of a bucket already passed on
            yield out(prints[:stops[0]], np.full(stops[0], None), table[:stops[0]])
            starts, stops = starts[1:], stops[1:]
        full = stops - starts > crowded
        for i, j in zip(starts[full].tolist(), stops[full].tolist()):
            yield out(prints[i:j], np.full(j - i, None), table[i:j])
            overflowing = (table[i], part[i])
        starts, stops = starts[~full], stops[~full]
        held = None
        if len(stops) and stops[-1] == len(prints):  # this bucket may go on in the next batch
            held = tuple(x[starts[-1]:] for x in (table, part, prints))
            starts, stops = starts[:-1], stops[:-1]
        yield link(table, prints, starts, stops)
    if held is not None:
        yield link(*held[::2], np.array([0]), np.array([len(held[2])]))


def _buckets(prints: DataFrame, masks: Column, radius: int, crowded: int) -> DataFrame:
    return (prints.select(F.posexplode(masks).alias("table", "mask"), "fingerprint")
                  .select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint")
                  .repartition("table", "part").sortWithinPartitions("table", "part", "fingerprint")
                  .mapInArrow(lambda batches: _link_buckets(batches, radius, crowded), LINKS))


def near_links(prints: DataFrame, radius: int = RADIUS, crowded: int = CROWDED) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    def signed(masks):
        return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))

    bits = np.arange(64)
    tables = covering_masks(radius, bits)
    found = stored(_buckets(prints, signed(tables), radius, crowded), "near_copies")
    # A crowded bucket's fingerprints agree on its table's bits.  Tables over the other bits
    # leave few bits free, so that no bucket can hold more than all their combinations.
    finer = F.array(*(signed([m | x for x in covering_masks(radius, bits[[not m >> int(b) & 1 for b in bits]])])
                      for m in tables))
    again = _buckets(found.filter("crowded >= 0"), F.get(finer, F.col("crowded")), radius, 1 << 62)
    return found.filter("crowded < 0").unionByName(again).select(
        F.col("fingerprint").alias("src"), F.col("linked").alias("dst")).distinct()


@adding("component_id", "kept", needs=("doc_id", "fingerprint"))
def link_near_copies(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add component_id and kept to ``docs`` (doc_id, fingerprint and any others).

    Fingerprints that differ in at most ``radius`` bits are linked, and so is whatever a chain of
    links connects.  component_id is the smallest doc_id of the connected documents; exactly one
    row with that id is kept.  A missing id ranks last.  An empty table gives an empty result.
    """
    rows = stored(numbered(docs, "_row"), "near_copies")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    prints = stored(rows.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("doc_id").alias("_first"), F.min(rank).alias("_rank"),
        F.min_by("_row", rank).alias("_keep_row")), "near_copies")
    reached = connected_components(near_links(prints.select("fingerprint"), radius))
    grouped = prints.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    groups = grouped.groupBy("component").agg(
        F.min("_first").alias("component_id"), F.min_by("_keep_row", "_rank").alias("_keep_row"))
    named = grouped.select("fingerprint", "_copies", "component").join(groups, "component")
    marked = join_counted(rows, stored(named, "near_copies"), "fingerprint", "_copies")
    return marked.select(*docs.columns, "component_id", (F.col("_row") == F.col("_keep_row")).alias("kept"))


@adding()
def drop_near_copies(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged."""
    rows = stored(numbered(docs, "_row").withColumn("fingerprint", fingerprint(shingle)), "near_copies")
    linked = link_near_copies(rows.select("doc_id", "fingerprint", "_row"), radius)
    return without_rows(rows, linked.filter("NOT kept")).select(*docs.columns)
