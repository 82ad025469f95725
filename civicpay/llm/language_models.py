"""Cross-entropy difference: is a document more like a target text than like the corpus at large?

Two models of words and word pairs over one vocabulary, all words of the corpus, are counted
alike: one on target documents, one on all of them.  A document's score is the mean, over its
words, of the loss under the background model less the loss under the target model (Moore and Lewis).

The counts are a distributed table that grows with the corpus.  Documents are encoded in blocks
with a word list each.  A block sends every word and pair that it holds once, with its counts, to
the slice of the table where it belongs; the slice adds up what all blocks sent and returns the
totals.  So frequent words make no large group, and no task needs the whole table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from civicpay.llm.common import adding, join_counted, numbered, stored, whole_text
from civicpay.operators.joins import mark_possible_matches

# Scripts written without spaces count by character, and so do signs.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
WORD = rf"[a-z0-9]++(?!\w)|[\w--[{UNSPACED}]]+|\S"
# How many occurrences' worth single words count beside what follows a word, and the background
# beside the target's single words.
PAIR_SMOOTHING, WORD_SMOOTHING = 4.0, 1000.0
# Words at which a block is full.
BLOCK = 1 << 20
LEAST_SLICES = 32
# Stands before the first word of a text.
START = 0
BLOCKS = ("texts array<string>, targets array<boolean>, lengths array<int>, words array<long>, tokens binary, "
          "size long, target_size long")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, with all their first bytes together, then all second ones and so on.

    Most are small, so the later bytes are long runs of zeros.  The size comes first.
    """
    data = np.ascontiguousarray(numbers.view("u1").reshape(-1, numbers.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _encode(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents; their tokens are places in the block's list of different words."""
    schema = pa.schema([("texts", pa.list_(pa.string())), ("targets", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                        ("words", pa.list_(pa.int64())), ("tokens", pa.binary()), ("size", pa.int64()), ("target_size", pa.int64())])
    split = regex.compile(WORD, regex.V1)

    def block() -> pa.RecordBatch:
        # A word's id is a 64-bit digest, the same in every block.
        words = np.frombuffer(b"".join(blake2b(word.encode(), digest_size=8).digest() for word in places), "<i8")
        lengths = [len(x) for x in tokens]
        row = (texts, targets, lengths, words, _packed(np.concatenate(tokens)), sum(lengths),
               sum(n for n, is_target in zip(lengths, targets) if is_target))
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, schema.types)], schema=schema)

    def new() -> tuple[list, list, list, defaultdict]:
        places = defaultdict()
        places.default_factory = places.__len__
        return [], [], [], places

    (texts, targets, tokens, places), held = new(), 0
    for batch in batches:
        for digest, is_target, text in zip(*batch.columns):
            found = split.findall(text.as_py().lower())
            texts.append(digest.as_py())
            targets.append(is_target.as_py())
            tokens.append(np.fromiter(map(places.__getitem__, found), "<u4", len(found)))
            held += len(found)
            if held >= size:
                yield block()
                (texts, targets, tokens, places), held = new(), 0
    if texts:
        yield block()


class _Block:
    """The words and pairs of one block, ordered by slice, and where each token's pair is."""

    def __init__(self, block: dict[str, pa.Scalar], slices: int):
        words = np.append(np.asarray(block["words"].values), START).view(np.uint64)
        tokens = _unpacked(block["tokens"].as_py(), "<u4").astype(np.int64)
        self.lengths = np.asarray(block["lengths"].values).astype(np.int64)
        self.is_target = np.repeat(block["targets"].values.to_numpy(zero_copy_only=False).astype(bool), self.lengths)
        self.starts = (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]
        before = np.roll(tokens, 1)
        before[self.starts] = len(words) - 1
        pairs, self.pair = np.unique(before * len(words) + tokens, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(words))
        self.tokens, self.n_words = tokens, len(words)
        mixed = (words[self.context] * np.uint64(0x9E3779B97F4A7C15) + words[self.word]) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.keys = np.concatenate([words, mixed ^ mixed >> np.uint64(32)])
        # Slices are ranges of keys, so that keys are sent in order, as their small differences.
        self.order = np.argsort(self.keys, kind="stable")
        starts = np.array([(i << 64) // slices for i in range(slices)], np.uint64)
        self.edges = np.append(np.searchsorted(self.keys[self.order], starts), len(self.keys))

    def counts(self) -> np.ndarray:
        """Occurrences in all documents and in target documents of the block, key by key."""
        rows = []
        for chosen in (slice(None), self.is_target):
            words = np.bincount(self.tokens[chosen], minlength=self.n_words)
            words[-1] = len(self.starts) if isinstance(chosen, slice) else self.is_target[self.starts].sum()
            rows.append(np.concatenate([words, np.bincount(self.pair[chosen], minlength=len(self.word))]))
        return np.array(rows)


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i] for name in table.schema.names}


def _send(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    """Each block's keys and counts, one row for each slice that has some."""
    for batch in batches:
        for row in _rows(batch):
            block = _Block(row, slices)
            keys, counts = block.keys[block.order], block.counts()[:, block.order].astype("<u4")
            sent = [(s, row["block"].as_py(), _packed(np.diff(keys[i:j], prepend=np.uint64(0))), _packed(counts[:, i:j].ravel()))
                    for s, (i, j) in enumerate(zip(block.edges[:-1], block.edges[1:])) if i < j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*sent), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                names=["slice", "block", "keys", "counts"])


def _add(sent: pa.Table) -> pa.Table:
    """Add up one slice; every block gets the totals of the keys that it sent, in its order."""
    keys = [np.cumsum(_unpacked(x.as_py(), "<u8"), dtype=np.uint64) for x in sent["keys"]]
    counts = np.concatenate([_unpacked(x.as_py(), "<u4").reshape(2, -1) for x in sent["counts"]], axis=1)
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.array([np.bincount(place, x)[place] for x in counts]).astype("<i8")
    parts = np.split(totals, np.cumsum([len(x) for x in keys])[:-1], axis=1)
    return pa.table({"block": sent["block"], "slice": sent["slice"],
                     "totals": pa.array([_packed(x.ravel()) for x in parts], pa.binary())})


def _losses(blocks: pa.Table, totals: pa.Table, slices: int, size: int, target_size: int) -> pa.Table:
    """Mean losses of the documents of one block."""
    row = next(_rows(blocks))
    block = _Block(row, slices)
    counts = np.empty((2, len(block.keys)))
    counts[:, block.order] = np.concatenate(
        [_unpacked(x.as_py(), "<i8").reshape(2, -1) for x in totals.sort_by("slice")["totals"]], axis=1)
    usual = counts[0, :block.n_words] / max(size, 1)
    # The background counts are scaled to the size of the target, so that smoothing weighs alike.
    if target_size:
        counts[0] *= target_size / size
    means = []
    document = np.repeat(np.arange(len(block.lengths)), block.lengths)
    for found, n in zip(counts, (target_size or size, target_size)):
        words, pairs = found[:block.n_words], found[block.n_words:]
        alone = (words + WORD_SMOOTHING * usual) / (n + WORD_SMOOTHING)
        chance = (pairs + PAIR_SMOOTHING * alone[block.word]) / (words[block.context] + PAIR_SMOOTHING)
        means.append(np.bincount(document, -np.log(chance)[block.pair], len(block.lengths)) / np.maximum(block.lengths, 1))
    return pa.table({"_text": row["texts"].values, "n_tokens": block.lengths, "background_loss": means[0], "target_loss": means[1]})


def _mark_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add is_target; only texts that may belong to a target are sent through the join."""
    docs = mark_possible_matches(docs, targets, ["doc_id"], "possible")
    found = targets.select("doc_id", F.lit(True).alias("is_target")).distinct()
    return docs.filter("possible").drop("possible").join(found, "doc_id", "left").unionByName(
        docs.filter("not possible").drop("possible").withColumn("is_target", F.lit(None).cast("boolean")))


@adding("n_tokens", "target_loss", "background_loss", "score", needs=("doc_id", "text", "is_target"))
def score_likeness(docs: DataFrame, block: int = BLOCK, targets: DataFrame | None = None) -> DataFrame:
    """Add n_tokens, both models' loss per word, and their difference ``score`` to ``docs``.

    ``docs`` has text and is_target, which marks the target documents, or doc_id if ``targets``
    lists their ids in a column of that name and type.  Higher scores are closer to the target.  An empty or missing text scores 0, as does everything if
    there is no target.  Every row stays.  ``block`` is how many words are worked on at a time.
    """
    # Losses depend on the text alone, so its digest leads them back to the rows.
    digest = F.md5(whole_text().cast("binary")).alias("_text")
    # The join with the targets' ids is for counting only: the rows returned need no text from it.
    marked = docs if targets is None else _mark_targets(docs.select("doc_id", "text"), targets)
    blocks = stored(numbered(marked.select(digest, F.coalesce("is_target", F.lit(False)), whole_text())
                             .mapInArrow(lambda batches: _encode(batches, block), BLOCKS), "block"), "likeness")
    n_blocks, size, target_size = blocks.agg(F.count("*"), *(F.coalesce(F.sum(x), F.lit(0)) for x in ("size", "target_size"))).first()
    slices = max(LEAST_SLICES, n_blocks // 2)
    totals = (blocks.mapInArrow(lambda batches: _send(batches, slices), "slice int, block long, keys binary, counts binary")
                    .groupBy("slice").applyInArrow(_add, "block long, slice int, totals binary"))
    losses = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda part, found: _losses(part, found, slices, size, target_size),
        "_text string, n_tokens long, background_loss double, target_loss double")
    names = ("n_tokens", "background_loss", "target_loss")
    by_text = stored(losses.groupBy("_text").agg(F.count("*").alias("_copies"), *(F.first(x).alias(x) for x in names)), "likeness")
    difference = F.col("background_loss") - F.col("target_loss") if target_size else F.lit(0.0)
    return join_counted(docs.withColumn("_text", digest), by_text, "_text", "_copies").withColumn("score", difference)
