"""SentencePiece encoding that knows which bytes of the original text each piece stands for.

A model normalises text before it splits it: at every position the longest prefix found in the
model's compiled character map is replaced, a blank becomes the visible mark U+2581, and one such
mark is put in front.  Doing that step here records, for every normalised byte, where it came
from.  The lengths of the pieces then give each piece's place in the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civicpay.llm.common import whole_text

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁".encode()
ENCODED = "doc_id long, ids array<int>, bounds array<int>, decoded string"
# Characters encoded at a time, which bounds the memory that ids and bounds take.
BLOCK_CHARS = 2_000_000


def model_path(folder: str | None = None, name: str = MODEL_FILE) -> str:
    """The model file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Longest-prefix lookup in a compiled character map.

    The map is a double-array trie of 32-bit units followed by the replacement strings, each
    ended by a zero byte; the trie's values are offsets of these strings.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.strings = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text`` from ``at``."""
        def children(unit: int) -> int:
            return unit >> 10 << ((unit & 512) >> 6)

        node, found = children(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])]


class PieceEncoder:
    """A SentencePiece model with the normalisation that leads back to the original bytes."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            proto = file.read()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        normalizer = next((dict(_fields(value)) for number, value in _fields(proto) if number == 3), {})
        self.map = CharacterMap(normalizer.get(2, b""))
        self.dummy_prefix, self.strip, self.escape = (bool(normalizer.get(n, 1)) for n in (3, 4, 5))
        self.lengths = np.array([1 if self.model.is_byte(i) else 0 if self.model.is_control(i)
                                 else len(self.model.id_to_piece(i).encode())
                                 for i in range(self.model.get_piece_size())])

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Text after the character map, and the original position of each of its bytes."""
        if not self.map.units:
            return np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
        out, origin, at = bytearray(), [], 0
        while at < len(text):
            found = self.map.longest(text, at)
            if found is None:
                first = text[at]
                size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                found = size, text[at:at + size]
            out += found[1]
            origin += [at] * len(found[1])
            at += found[0]
        return np.frombuffer(bytes(out), np.uint8), np.array([*origin, len(text)])

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the original position of each of its bytes and of its end."""
        mapped, origin = self._mapped(text)
        blank = mapped == 32
        if self.strip:  # no blanks at either end, and one where several follow each other
            solid = np.flatnonzero(~blank)
            keep = ~(blank & np.concatenate([[True], blank[:-1]])) if len(mapped) else blank
            keep[solid[-1] + 1 if len(solid) else 0:] = False
            end = origin[solid[-1] + 1] if len(solid) else len(text)
            mapped, blank, origin = mapped[keep], blank[keep], np.append(origin[:-1][keep], end)
        if not len(mapped):
            return b"", np.array([len(text)])
        if self.dummy_prefix:
            mapped, blank = np.concatenate([[32], mapped]).astype(np.uint8), np.concatenate([[True], blank])
            origin = np.concatenate([origin[:1], origin])
        if self.escape:
            sizes = np.where(blank, len(BLANK), 1)
            return mapped.tobytes().replace(b" ", BLANK), np.append(np.repeat(origin[:-1], sizes), origin[-1])
        return mapped.tobytes(), origin

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids and their bounds: piece i stands for bytes bounds[i] to bounds[i + 1]."""
        result = []
        for text, ids in zip(texts, self.model.encode(texts, num_threads=1)):
            ids = np.array(ids, np.int32)
            sizes = self.lengths[ids]
            normal, origin = self.normalize(text.encode("utf-8", "replace"))
            if sizes.sum() != len(normal):  # unknown characters: take the lengths of what they stand for
                sizes = np.array([len(x.encode()) for x in self.model.encode(text, out_type=str)])
            result.append((ids, origin[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])].astype(np.int32)))
        return result


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each model file in a Python process."""
    return PieceEncoder(path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays))


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """The pieces of each document (doc_id, text) and the text decoded from them.

    ``ids`` has no begin or end marks; piece i stands for bytes ``bounds[i]`` to ``bounds[i + 1]``
    of the text in UTF-8.  A missing or empty text has no pieces.  Repeated rows all stay, other
    columns are not read, and an empty table stays empty.
    """
    model_file = model_file or model_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            block = np.cumsum([len(x) for x in texts]) // BLOCK_CHARS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block)) + 1):
                if not len(rows):
                    continue
                found = encoder.encode(texts[rows[0]:rows[-1] + 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows[0], len(rows)), _lists([ids for ids, _ in found]),
                     _lists([bounds for _, bounds in found]),
                     pa.array(encoder.model.decode([ids.tolist() for ids, _ in found]), pa.string())],
                    names=["doc_id", "ids", "bounds", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(encode, ENCODED)
