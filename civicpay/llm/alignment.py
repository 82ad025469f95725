"""Which tokens of two tokenizers stand for the same bytes, and which ids go together in a corpus.

Both tokenizers cut the same bytes, so their tokens are compared by where they end.  Offsets at
which a token of either ends cut a text into groups, such as one token against two.  Most groups
are one to one, so :func:`align` runs along the diagonal: at the current difference of the two
indices it compares ever longer stretches of both lists of ends, jumps over what is equal, and
looks token by token only where the lists part.

Neither tokenizer has a token that reaches over the start of a word (a blank and what follows), so
texts are handled in blocks, each different word of a block is encoded and aligned once, and a text
is a list of word numbers.  This also bounds memory for texts of any length.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from civicpay.llm.common import stored, whole_text
from civicpay.llm.pieces import BLANK, model_path
from civicpay.llm.word_ids import tokenizer_path

# Characters whose words are encoded and counted together.
BLOCK_CHARS = 16_000_000
# Words of a text that are held as strings at a time.
WORDS_AT_ONCE = 200_000
# Different words that are encoded and aligned at a time; their tokens take some kilobytes each.
WORDS_ALIGNED = 50_000
# Words sent to a tokenizer as one text.
WORDS_JOINED = 20

# A blank opens a word unless another one (or the mark that stands for one) is before it or white
# space follows; such blanks stay inside a word, which then is an odd one.
_WORD_START = re.compile(r"(?<=[^ ▁]) (?=\S)")
_ODD_TEXT = re.compile(r"(?:^| )(?:\s|$)|▁")
_ODD_WORD = re.compile(r"^(?:\s|$)|[ ▁]")

_ROWS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                   ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                   ("words", pa.binary()), ("pairs", pa.binary()), ("times", pa.binary()), ("links", pa.binary()),
                   ("link_ends", pa.binary())])
_ROWS_DDL = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "words binary, pairs binary, times binary, links binary, link_ends binary")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Group two lists of token ends: how many tokens of each are done at the end of every group.

    Ends ascend, and both lists end with the same one.
    """
    groups_a: list[int] = []
    groups_b: list[int] = []
    i = j = 0
    while i < len(a):
        start, step = i, 1
        while i < len(a) and a[i:i + step] == b[j:j + step]:  # as long as it goes well, twice as far
            i, j, step = i + step, j + step, step * 2
        while step > 1:  # the lists part within the last stretch: halve it
            step //= 2
            if i < len(a) and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        shift = j - i
        i = min(i, len(a))
        j = i + shift
        if i > start:
            groups_a.extend(range(start + 1, i + 1))
            groups_b.extend(range(start + shift + 1, j + 1))
        if i < len(a):  # an irregular group, after which the shift is another
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
            groups_a.append(i)
            groups_b.append(j)
    return groups_a, groups_b


def _byte_of_character() -> dict[str, int]:
    """How byte-level BPE writes bytes: printable ones as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}


class _Side:
    """One tokenizer: the bytes of its tokens and the ids of words.

    ``names`` has each id as text with what follows it: a comma, or ``end`` after a group's last.
    """

    def __init__(self, token_bytes: list[bytes], end: str):
        self.names = np.array([[f"{i}{mark}" for i in range(len(token_bytes))] for mark in (",", end)], object)
        self.bytes = token_bytes
        self.sizes = np.array([len(x) for x in token_bytes], np.int64)
        self.opens = np.array([x[:1] == b" " for x in token_bytes])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with a blank put in front."""
        raise NotImplementedError

    def encode(self, words: list[str], odd: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the words, the number of each word's ids, and whether they spell the word."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        if odd:
            found = self.ids(words)
            ids, counts = np.concatenate(found).astype(np.int64), np.array([len(x) for x in found])
        else:  # several words at a time; each begins at a token that begins with a blank
            ids = np.concatenate(self.ids([" ".join(words[i:i + WORDS_JOINED])
                                           for i in range(0, len(words), WORDS_JOINED)])).astype(np.int64)
            counts = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        right = np.ones(len(words), bool)
        if b"".join(map(self.bytes.__getitem__, ids.tolist())) != "".join([f" {w}" for w in words]).encode():
            stops = np.cumsum(counts)
            for i, (word, start, stop) in enumerate(zip(words, stops - counts, stops)):
                right[i] = b"".join(self.bytes[x] for x in ids[start:stop]) == f" {word}".encode()
        return ids, counts, right


class _ByteLevel(_Side):
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # strings of special tokens are plain text
        byte_of = _byte_of_character()
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        super().__init__([bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
                          for name in names], "|")

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([f" {x}" for x in texts], add_special_tokens=False)
        return [np.array(x.ids, np.int32) for x in found]


class _Pieces(_Side):
    """A SentencePiece model that puts a blank in front of every text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(model.id_to_piece, range(model.get_piece_size()))
        super().__init__([bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.encode().replace(BLANK, b" ")
                          for i, name in enumerate(names)], ";")

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int32) for x in self.model.encode(texts, num_threads=1)]


class Words:
    """The different words of a block, aligned: sizes, groups as text and linked ids of each."""

    def __init__(self, words: list[str], odd_words: set[str], a: _Side, b: _Side):
        odd = np.array([w in odd_words for w in words], bool)
        order = np.argsort(odd, kind="stable")  # odd words last, as they are encoded apart
        self.place = np.empty(len(words), np.int32)
        self.place[order] = np.arange(len(words), dtype=np.int32)
        stops = [*range(0, n_usual := len(words) - int(odd.sum()), WORDS_ALIGNED), *range(n_usual, len(words), WORDS_ALIGNED)] or [0]
        parts = [self._align([words[i] for i in order[start:stop]], start >= n_usual, a, b)
                 for start, stop in zip(stops, [*stops[1:], len(words)])]
        self.right, self.n_a, self.n_b, self.n_groups, links = map(np.concatenate, zip(*(part[:5] for part in parts)))
        self.groups = [groups for part in parts for groups in part[5]]
        self.pairs, self.links = np.unique(links, return_inverse=True)
        self.n_links = self.n_a + self.n_b - self.n_groups

    def _align(self, words: list[str], odd: bool, a: _Side, b: _Side) -> tuple:
        """Of some words: whether they are spelt right, sizes, all links in turn, and groups as text."""
        sides = [side.encode(words, odd) for side in (a, b)]
        right = sides[0][2] & sides[1][2]
        ids_a, ids_b = (ids[np.repeat(right, counts)] for ids, counts, _ in sides)
        n_a, n_b = (np.where(right, counts, 0) for _, counts, _ in sides)
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        groups_a, groups_b = (np.array(x, np.int64) for x in align(ends_a.tolist(), ends_b.tolist()))
        n_groups = np.diff(np.searchsorted(groups_a, np.cumsum(n_a), side="right"), prepend=0)
        # Between two neighbouring ends lies the overlap of one token of either side: a link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, append=-1) != 0]
        links = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        return right, n_a, n_b, n_groups, links, self._as_text(
            (ids_a, ids_b), (groups_a, groups_b), (a.names, b.names), n_a + n_b)

    @staticmethod
    def _as_text(ids, groups, names, sizes_of_words: np.ndarray) -> list[str]:
        """The groups of each word as ``a1,a2|b1;a3|b2,b3``.

        Ids of both sides are put in the order of that text, each with the mark that follows it.
        """
        text = np.empty(len(ids[0]) + len(ids[1]), object)
        before = np.concatenate([[0], groups[1]])[:-1], groups[0]  # ids of the other side before a group's own
        for side in (0, 1):
            sizes = np.diff(groups[side], prepend=0)
            last = np.zeros(len(ids[side]), np.int64)
            last[groups[side] - 1] = 1
            text[np.arange(len(ids[side])) + np.repeat(before[side], sizes)] = names[side][last, ids[side]]
        text, stops = text.tolist(), np.cumsum(sizes_of_words).tolist()
        return ["".join(text[x:y])[:-1] for x, y in zip([0, *stops], stops)]


@lru_cache(maxsize=2)
def _sides(byte_level_file: str, piece_file: str) -> tuple[_Side, _Side]:
    return _ByteLevel(byte_level_file), _Pieces(piece_file)


class _Block:
    """Documents as numbers of their words, which are shared by all documents of the block."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.docs: list[tuple[int | None, np.ndarray]] = []
        self.known: dict[str, int] = {}
        self.odd: set[str] = set()

    def _numbers(self, text: str) -> np.ndarray:
        if _ODD_TEXT.search(text):
            words = _WORD_START.split(text)
            self.odd.update(filter(_ODD_WORD.search, words))
        else:
            words = text.split(" ")
        new = set(words).difference(self.known)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def add(self, doc_id: int | None, text: str) -> None:
        parts, start = [], 0
        while start < len(text):  # a very long text is cut at a word some way on
            far = start + 10 * WORDS_AT_ONCE
            cut = _WORD_START.search(text, far) if far < len(text) else None
            parts.append(self._numbers(text[start:cut.start() if cut else None]))
            start = cut.end() if cut else len(text)
        self.docs.append((doc_id, np.concatenate(parts) if parts else np.empty(0, np.int32)))
        self.size += len(text)


def _align_block(block: _Block, sides: tuple[_Side, _Side], digest: bool) -> Iterator[pa.RecordBatch]:
    """One row for each document of a block, then one with the block's words and linked ids."""
    words = Words(list(block.known), block.odd, *sides)
    seen = np.zeros(len(block.known), np.int64)
    rows = []
    for doc_id, numbers in block.docs:
        numbers = words.place[numbers]
        if not words.right[numbers].all():
            numbers = numbers[:0]
        np.add.at(seen, numbers, 1)
        sums = (int(x[numbers].sum()) for x in (words.n_a, words.n_b, words.n_groups, words.n_links))
        parts = (";".join(map(words.groups.__getitem__, numbers[i:i + WORDS_AT_ONCE].tolist()))
                 for i in range(0, len(numbers), WORDS_AT_ONCE))
        if digest and len(numbers):
            hashed = hashlib.sha256(next(parts).encode())
            for part in parts:
                hashed.update(f";{part}".encode())
            groups = hashed.hexdigest()
        else:
            groups = ";".join(parts)
        rows.append((block.number, doc_id, *sums, groups, numbers.astype("<i4").tobytes() if digest else None, *[None] * 4))
        if len(rows) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _ROWS)], schema=_ROWS)
            rows = []
    if digest:
        times = np.zeros(len(words.pairs), np.int64)
        np.add.at(times, words.links, np.repeat(seen, words.n_links))
        rows.append((block.number, *[None] * 7, *(x.tobytes() for x in (
            words.pairs, times, words.links.astype("<i4"), np.cumsum(words.n_links)))))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _ROWS)], schema=_ROWS)


def _aligned(docs: DataFrame, byte_level_file: str | None, piece_file: str | None, digest: bool) -> DataFrame:
    files = byte_level_file or tokenizer_path(), piece_file or model_path()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sides, block = _sides(*files), _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if block.docs and block.size + len(text) > BLOCK_CHARS:
                    yield from _align_block(block, sides, digest)
                    block = _Block(block.number + 1)
                block.add(doc_id, text)
        if block.docs:
            yield from _align_block(block, sides, digest)

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(work, _ROWS_DDL)


def align_documents(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """The groups of tokens that stand for the same bytes of each document (doc_id, text).

    ``groups`` is a text such as ``a1,a2|b1;a3|b2,b3``: ids of the byte-level tokenizer before the
    bar, pieces after it.  Both tokenizers see the text with a blank in front.  A missing or empty
    text has no tokens, nor has one whose tokens do not spell it, such as one that holds U+2581,
    which pieces cannot tell from a blank.  Repeated rows all stay; other columns are not read.
    """
    return _aligned(docs, byte_level_file, piece_file, False).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked ids of blocks as rows."""
    for batch in batches:
        for block, pairs, times in zip(*(batch.column(i) for i in range(3))):
            pairs, times = (np.frombuffer(x.as_py(), np.int64) for x in (pairs, times))
            for i in range(0, len(pairs), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs[part]), block.as_py())), pa.array(pairs[part]), pa.array(times[part])],
                    names=["block", "pair", "times"])


def _score_block(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Add the corpus-wide counts up for each document of a block."""
    is_doc = pa.compute.is_null(rows["pairs"])
    words, docs = rows.filter(pa.compute.invert(is_doc)).to_pylist()[0], rows.filter(is_doc)
    order = np.argsort(answers["pair"].to_numpy())  # the block's pairs ascend too
    ends = np.frombuffer(words["link_ends"], np.int64)
    links = np.frombuffer(words["links"], "<i4")

    def per_word(column: str) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(answers[column].to_numpy()[order][links])]).astype(np.int64)
        return np.diff(sums[np.concatenate([[0], ends])])

    sums = [], []
    scores = per_word("best"), per_word("count")
    for numbers in docs["words"]:
        numbers = np.frombuffer(numbers.as_buffer(), "<i4")
        for column, score in zip(sums, scores):
            column.append(int(score[numbers].sum()))
    kept = [docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*kept, pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), docs["groups"]],
                    names=[x.split()[0] for x in SCORED.split(", ")])


def score_alignment(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How well each document's linked tokens agree with the links of the whole corpus.

    Two tokens are linked where their bytes overlap, and the count of a pair of ids is the number
    of such links in all documents.  ``n_best`` counts a document's links that are the commonest
    for their piece, ``count_sum`` adds up the counts of all its links, and ``groups_sha256`` is the
    digest of the groups that :func:`align_documents` gives (empty for a document without tokens).
    Odd documents are treated as there, and an empty table stays empty.

    Each block of documents sends its different pairs with their numbers out once and gets the
    corpus-wide counts back, so no row per link is ever shuffled and no table of counts has to fit
    into one place.
    """
    blocks = stored(_aligned(docs, byte_level_file, piece_file, True), "alignment")
    asked = blocks.filter(F.col("pairs").isNotNull()).select("block", "pairs", "times").mapInArrow(
        _unpack, "block long, pair long, times long")
    # A piece is linked with at most as many ids as the other vocabulary has, so this window is small.
    of_piece = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    counts = (asked.groupBy("pair").agg(F.sum("times").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(of_piece)).cast("int")))
    answers = asked.join(counts, "pair").select("block", "pair", "count", "best")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_block, SCORED)
