"""Packing documents into sequences of a fixed number of tokens, with few sequences.

The scheme follows Fernandez de la Vega and Lueker.  Lengths are whole numbers up to the
capacity, so however many documents there are, a table of at most ``capacity`` counts describes
them.  On that table the driver

1. rounds large lengths up within groups of equal cardinality,
2. finds how often to use which combination of the few rounded lengths (a linear programme
   solved by column generation),
3. substitutes the actual lengths for the rounded ones, and
4. puts what is left over and the small lengths where they fit best.

The outcome is a short list of runs: "pieces r to r+n of length l go to sequences s to s+n at
offset o".  Executors number the pieces of each length and look their place up.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from civicpay.llm.common import stored, whole_text
from civicpay.llm.word_ids import tokenizer_path, word_ids

CAPACITY = 2048
GROUPS = 128
TOLERANCE = 5e-4
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Combinations of sizes and how often to use each: the column-generation LP optimum.

    ``sizes`` descend; each combination is a vector of item counts that fits ``capacity``.
    """
    m = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    use = demand / basis.diagonal()
    # What is left of each total size (a column) once one item of a size (a row) is taken off.
    after = np.arange(capacity + 1) - sizes[:, None]
    fits, after = after >= 0, np.maximum(after, 0)
    for _ in range(50 * m):
        value = np.linalg.solve(basis.T, np.ones(m))
        # The most valuable combination, item by item: best[c] for a total size up to c.
        best, picks = np.zeros(capacity + 1), []
        while len(picks) < capacity // sizes[-1]:
            with_one = np.where(fits, best[after] + value[:, None], 0)
            pick = with_one.argmax(axis=0)
            better = with_one[pick, np.arange(capacity + 1)]
            pick[better <= best + 1e-12] = -1
            if (pick < 0).all():
                break
            picks.append(pick)
            best = np.maximum(best, better)
        # By duality the programme is now within this factor of its optimum.
        if best[capacity] <= 1 + TOLERANCE:
            break
        column, left = np.zeros(m), capacity
        for pick in reversed(picks):
            if pick[left] >= 0:
                column[pick[left]] += 1
                left -= sizes[pick[left]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        basis[:, out] = column
    return [(basis[:, i].astype(int), float(use[i])) for i in range(m)]


class _Plan:
    """Sequences being filled, kept as runs of equal ones, and the resulting placements."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.runs: list[tuple[int, int, int, int, int, int]] = []

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def combine(self, slots: list[deque], n: int) -> None:
        """Fill ``n`` new sequences with one item from each slot's queue of (length, rank, count)."""
        runs = [(self.open(n), n, 0)]
        for queue in slots:
            split = []
            for first, count, used in runs:
                while count:
                    length, rank, there = queue[0]
                    k = min(count, there)
                    self.runs.append((length, rank, k, first, 1, used))
                    split.append((first, k, used + length))
                    first, count = first + k, count - k
                    if k == there:
                        queue.popleft()
                    else:
                        queue[0] = (length, rank + k, there - k)
            runs = split
        for first, count, used in runs:
            self.room[self.capacity - used].append((first, count))

    def best_fit(self, length: int, rank: int, n: int) -> None:
        """Put ``n`` items of one length where the least room stays, then into new sequences."""
        while n:
            room = next((r for r in range(length, self.capacity) if self.room[r]), self.capacity)
            each = room // length
            if self.room[room]:
                first, there = self.room[room].pop()
            else:
                first, there = self.open(-(-n // each)), -(-n // each)
            full = min(there, n // each)
            part = n % each if full < there else 0
            placed = full * each + part
            self.runs.append((length, rank, placed, first, each, self.capacity - room))
            rest = ((full, room - each * length), (bool(part), room - part * length),
                    (there - full - bool(part), room))
            for count, left in rest:
                if count:
                    self.room[left].append((first, int(count)))
                    first += count
            rank, n = rank + placed, n - placed


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Where the items of each length go, from the number of items of each length.

    Returns runs (length, first rank, items, first sequence, items a sequence, offset) ordered by
    length and rank.  Items over an eighth of the capacity count as large.  Time and size depend
    on the number of different lengths, not on the number of items.
    """
    plan = _Plan(capacity)
    left = {x: deque([(x, 0, n)]) for x, n in counts.items() if n and 0 < x <= capacity}
    large = sorted((x for x in left if capacity // 8 < x < capacity), reverse=True)
    if capacity in left:
        plan.combine([left[capacity]], counts[capacity])
    if large:
        total = sum(counts[x] for x in large)
        # Items in descending order, dealt into groups of equal cardinality; a group's size is its largest.
        # With few lengths each is a group of its own, and nothing is rounded.
        bounds = ([total * i // groups for i in range(1, groups + 1)] if len(large) > groups
                  else np.cumsum([counts[x] for x in large]).tolist())
        dealt: list[deque] = [deque()]
        done = 0
        for x in large:
            rank, n = 0, counts[x]
            while n:
                if done >= bounds[len(dealt) - 1]:
                    dealt.append(deque())
                    continue
                k = min(n, bounds[len(dealt) - 1] - done)
                dealt[-1].append((x, rank, k))
                rank, n, done = rank + k, n - k, done + k
        by_size: dict[int, deque] = {}
        for group in filter(None, dealt):
            by_size.setdefault(group[0][0], deque()).extend(group)
        sizes = np.array(sorted(by_size, reverse=True))
        demand = np.array([sum(n for _, _, n in by_size[x]) for x in sizes], float)
        for combination, times in _combinations(sizes, demand, capacity):
            have = [sum(n for _, _, n in by_size[x]) // c for x, c in zip(sizes, combination) if c]
            times = min([int(times + 1e-6), *have])
            if times:
                plan.combine([by_size[x] for x, c in zip(sizes, combination) for _ in range(c)], times)
        for x in large:
            left[x] = deque()
        for group in by_size.values():
            for x, rank, n in group:
                left[x].append((x, rank, n))
    for x in sorted(left, reverse=True):
        for length, rank, n in left[x]:
            plan.best_fit(length, rank, n)
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 6)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number and each row's rank among its rows of the same length."""
    from pyspark import TaskContext

    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
        values, which = np.unique(lengths, return_inverse=True)
        order = np.argsort(which, kind="stable")
        counts = np.bincount(which, minlength=len(values))
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
        rank += np.array([seen.get(x, 0) for x in values.tolist()], np.int64)[which]
        seen.update((x, seen.get(x, 0) + n) for x, n in zip(values.tolist(), counts.tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(rank)],
            names=[*batch.schema.names, "_pack_part", "_pack_rank"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, each of a ``length`` from 1 to ``capacity``.

    Every row is placed, repeated rows too; the items of a sequence fill it from 0 without gaps.
    All columns stay.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = stored(pieces.mapInArrow(_number, f"{schema}, _pack_part int, _pack_rank long"), "packing")
    held = numbered.groupBy("_pack_part", "length").agg(F.count(F.lit(1)).alias("_pack_n"))
    # At most one row per possible length reaches the driver.
    counts = {int(r[0]): r[1] for r in held.groupBy("length").agg(F.sum("_pack_n")).collect()}
    runs = plan_sequences(counts, capacity)
    keys = runs[:, 0] << 48 | runs[:, 1]
    plan = spark.sparkContext.broadcast((runs, keys))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, keys = plan.value
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
            rank, length = column("_pack_rank") + column("_pack_base"), column("length").astype(np.int64)
            run = runs[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - run[:, 1]
            keep = [i for i, x in enumerate(batch.schema.names) if not x.startswith("_pack_")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), pa.array(run[:, 3] + nth // run[:, 4]),
                 pa.array(run[:, 5] + nth % run[:, 4] * length)],
                names=[*(batch.schema.names[i] for i in keep), "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_pack_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = held.select("_pack_part", "length", F.coalesce(F.sum("_pack_n").over(earlier), F.lit(0)).alias("_pack_base"))
    return (numbered.join(bases, ["_pack_part", "length"])
                    .select(*pieces.columns, "_pack_rank", "_pack_base")
                    .mapInArrow(place, f"{schema}, sequence_id long, offset long"))


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                  tokenizer_file: str | None = None) -> DataFrame:
    """The token pieces of each document: its ids and ``end_id``, cut only where over ``capacity``.

    All pieces of a cut document but the first are full.  A missing or empty text is one piece
    that holds the end id.  ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian
    unsigned 32-bit integers.  Columns other than doc_id and text are not read.
    """
    tokenizer_file = tokenizer_file or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(x.as_py() for x in batch.column(1))):
                ids += end
                stops = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start: 4 * stop])))
                    start = stop
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                   tokenizer_file: str | None = None) -> DataFrame:
    """All documents cut into pieces and packed: see :func:`cut_documents` and :func:`pack`."""
    return pack(cut_documents(docs, capacity, end_id, tokenizer_file), capacity)
