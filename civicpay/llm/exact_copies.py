"""Documents whose texts are exactly equal, found with counting quotient filters.

A counting quotient filter splits a fingerprint into a quotient, which says where in the filter
it belongs, and a remainder, which is stored there in sorted order with a count.  Each part of
the documents builds one; filters merge without loss by merging their sorted remainders and
adding the counts.  A fingerprint that the merged filter counts once belongs to a unique text.
Only the texts of the others are compared, byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civicpay.llm.common import adding, join_counted, numbered, stored, whole_text, without_rows

# Quotients of one block; blocks, which the first bits of the quotient choose, merge independently.
SLOT_BITS = 12
FILTER = "block int, runs binary, remainders binary, counts binary"


def _remainder_bits(block_bits: int) -> int:
    return 64 - SLOT_BITS - block_bits


def build_filter(prints: np.ndarray, block_bits: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """The filter of some fingerprints: (block, runs, remainders, counts) of blocks that hold any.

    Only remainders are stored, in the order of their quotients.  ``runs`` has a one bit for each
    of them and a zero bit after each quotient's, so a quotient is the number of zeros before.
    """
    bits = _remainder_bits(block_bits)
    prints, counts = np.unique(prints, return_counts=True)
    quotients = (prints >> np.uint64(bits)).astype(np.int64)
    remainders = (prints & np.uint64((1 << bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]
    # Fingerprints are sorted, so the blocks and the remainders in each of them are too.
    edges = np.searchsorted(quotients >> SLOT_BITS, np.arange((1 << block_bits) + 1))
    rows = []
    for block, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
        if i < j:
            runs = np.zeros(j - i + (1 << SLOT_BITS), np.uint8)
            runs[(quotients[i:j] & ((1 << SLOT_BITS) - 1)) + np.arange(j - i)] = 1
            rows.append((block, np.packbits(runs).tobytes(), remainders[i:j].tobytes(), counts[i:j].astype("<i8").tobytes()))
    return rows


def read_block(block: int, runs: bytes, remainders: bytes, block_bits: int) -> np.ndarray:
    """The fingerprints of one block, put together from quotients and remainders."""
    bits = _remainder_bits(block_bits)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
    quotients = (block << SLOT_BITS) + ones - np.arange(len(ones))
    low = np.zeros((len(ones), 8), np.uint8)
    low[:, :-(-bits // 8)] = np.frombuffer(remainders, np.uint8).reshape(len(ones), -1)
    return quotients.astype(np.uint64) << np.uint64(bits) | low.view("<u8").ravel()


def _filters(batches: Iterator[pa.RecordBatch], block_bits: int) -> Iterator[pa.RecordBatch]:
    """The filter of one part of the documents."""
    found = [np.asarray(batch.column(0)).view(np.uint64) for batch in batches]
    rows = build_filter(np.concatenate(found), block_bits) if found else []
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
            names=["block", "runs", "remainders", "counts"])


def _merge_block(filters: pa.Table, block_bits: int) -> pa.Table:
    """Merge one block of all filters; return the fingerprints counted more than once."""
    prints = np.concatenate([read_block(*row, block_bits) for row in zip(
        *(filters[c].to_pylist() for c in ("block", "runs", "remainders")))])
    counts = np.concatenate([np.frombuffer(x, "<i8") for x in filters["counts"].to_pylist()])
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    total = np.add.reduceat(counts, first)
    return pa.table({"fingerprint": prints[first][total > 1].view(np.int64), "copies": total[total > 1]})


def repeated_fingerprints(frame: DataFrame) -> DataFrame:
    """(fingerprint, copies) of the values in column ``fingerprint`` that occur more than once."""
    # As many filters as blocks, so that each block of a filter has about as many remainders as quotients.
    block_bits = max(3, math.ceil(math.log2(frame.count() + 1) / 2 - SLOT_BITS / 2))
    filters = frame.select("fingerprint").coalesce(1 << block_bits).mapInArrow(
        lambda batches: _filters(batches, block_bits), FILTER)
    return filters.groupBy("block").applyInArrow(
        lambda block: _merge_block(block, block_bits), "fingerprint long, copies long")


def _numbered_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with row numbers and digests, and the groups of equal texts with the row to keep."""
    rows = stored(numbered(docs, "_row").withColumns({
        "fingerprint": F.xxhash64(whole_text()), "text_sha256": F.sha2(whole_text(), 256)}), "exact_copies")
    repeated = stored(repeated_fingerprints(rows), "exact_copies")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    compared = rows.select("fingerprint", "text_sha256", "doc_id", rank.alias("_rank"), "_row", whole_text("text"))
    # Grouping by the text itself compares bytes, and each task first groups what it holds.
    classes = (join_counted(compared, repeated, "fingerprint", "copies")
               .groupBy("text_sha256", "text")
               .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"),
                    F.max_by("_row", "_rank").alias("_keep_row"))
               .filter("group_size > 1").drop("text"))
    return rows, stored(classes, "exact_copies")


@adding("keep_id", "group_size", "kept", "text_sha256")
def mark_copies(docs: DataFrame) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to ``docs`` (doc_id, text and any others).

    Texts are compared as they are; a missing one equals an empty one.  Of equal texts the row
    with the largest doc_id is kept, exactly one even if that id repeats; a missing id ranks
    lowest.  Every row is returned, and an empty table gives an empty result.
    """
    rows, classes = _numbered_classes(docs)
    marked = join_counted(rows, classes, "text_sha256", "group_size", "left")
    alone = F.col("group_size").isNull()
    return marked.select(
        *docs.columns, F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("_row") == F.col("_keep_row"))).alias("kept"), "text_sha256")


@adding()
def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the row for each text that :func:`mark_copies` keeps, columns unchanged."""
    rows, classes = _numbered_classes(docs)
    copies = join_counted(rows.select("_row", "text_sha256"), classes, "text_sha256", "group_size")
    return without_rows(rows, copies.filter("_row != _keep_row")).select(*docs.columns)
