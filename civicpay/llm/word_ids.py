"""Token ids of whole texts by a byte-level BPE file of the ``tokenizers`` library.

The library encodes about 1.5 MB of text a second on one core.  Byte-level BPE first splits a
text into words and then merges bytes within each word only, so each distinct word needs to be
sent to the library once: the ids are the same, several times sooner.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

TOKENIZER_FILE = "byte_bpe_50k.json"
# Byte-level BPE takes as words the matches of
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
SHORT_FORMS = re.compile("'(?:[stmd]|re|ve|ll)")
# Words kept in memory before all that did not come again are dropped; some 200 bytes each.
MOST_WORDS = 200_000
# Longer words are rare and may be very large, so they are not kept.
LONGEST_WORD = 64
# Text that is split into words at a time; this takes some twenty times its memory.
CHARS_AT_ONCE = 1_000_000
# Longer texts are cut before white space behind a word, where a new word opens in any case.
WORD_END = re.compile(r"\w[ \t\n]")
# Words sent to the library as one text.
WORDS_JOINED = 100
# Kinds of characters: a word has one kind, and END stands between texts.
OTHER, LETTER, NUMBER, WHITE, END = range(5)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character by its code point, as the library sees it.

    Its Unicode version may differ from that of Python's modules.
    """
    from tokenizers import Regex, pre_tokenizers

    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    finders = [(kind, pre_tokenizers.Split(Regex(pattern), "removed", invert=True))
               for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+"))]
    for first in range(0, len(kinds), 1024):  # the library takes much time and memory for more at once
        if not 0xD800 <= first < 0xE000:  # surrogates are not characters
            characters = "".join(map(chr, range(first, first + 1024)))
            for kind, finder in finders:
                for _, (start, stop) in finder.pre_tokenize_str(characters):
                    kinds[first + start:first + stop] = kind
    return kinds


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in turn, and how many come before each text's end.

    At its end each text has one more word, a line feed that is not part of it.
    """
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds = _kinds()[codes]
    kinds[ends] = END
    solid = kinds < WHITE
    opens = np.ones(len(codes) + 1, bool)
    # A word opens where the kind changes, but a blank belongs to the word behind it.
    np.not_equal(kinds[1:], kinds[:-1], out=opens[1:-1])
    opens[1:-1] &= ~(solid[1:] & (codes[:-1] == ord(" ")))
    # The last white space before a word stands apart from that before it.
    opens[:-2] |= (kinds[:-1] == WHITE) & solid[1:]
    opens[ends] = opens[ends + 1] = True
    short = np.array([match.span() for match in SHORT_FORMS.finditer(joined)], int).reshape(-1, 2)
    short = short[opens[short[:, 0]]]
    opens[short[:, 0] + 1] = False
    opens[short[:, 1]] = True

    starts, data = np.flatnonzero(opens), joined.encode()
    before = np.searchsorted(starts, ends)
    if len(data) > len(joined):  # from characters to bytes
        places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        starts = np.append(places, len(data))[starts]
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype("<i4")), pa.py_buffer(data))
    return words, before


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Encodes texts to the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    As there, a string of an added token inside a text, such as an end mark, becomes that token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self._tokenizer.to_str())
        splitter, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
        self.largest = max(self._tokenizer.get_vocab_size(with_added_tokens=True) - 1, 0)
        # Byte-level BPE writes each byte as one character: itself if it is printable, else one from U+0100 on.
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        beyond = iter(sorted(x for x in alphabet if ord(x) > 255))
        letters = [chr(i) if chr(i) in alphabet else next(beyond) for i in range(256)]
        self._by_word = (parts["normalizer"] is None and not any(
            x[rule] for x in added for rule in ("single_word", "lstrip", "rstrip")) and splitter.get("type") == "ByteLevel"
                         and splitter.get("use_regex") and not splitter.get("add_prefix_space")
                         and model["type"] == "BPE" and alphabet <= model["vocab"].keys() and not any(
            model.get(rule) for rule in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")))
        # The library cuts texts at added tokens, the longest first, before it looks for words.
        marks = sorted((x["content"] for x in added), key=len, reverse=True)
        self._marks = regex.compile(f"({'|'.join(map(regex.escape, marks)) or '(?!)'})")
        self._added = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in added}
        if self._by_word:
            # Words are sent as they are in the vocabulary, with blanks between them; no UTF-8 text has the byte 255.
            self._letters = np.array([*map(ord, letters[:255]), ord(" ")], "<u2")
            self._sizes = np.zeros(self.largest + 1, int)
            for token, i in model["vocab"].items():
                self._sizes[i] = len(token)
            self._tokenizer = Tokenizer(self._tokenizer.model)
            self._tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.

        Many words are sent as one text.  As each token stands for as many bytes as it has
        characters, the bytes of the words tell which tokens are theirs.
        """
        data = np.frombuffer(b"\xff".join([*map(str.encode, words), b""]), np.uint8)
        stops = np.flatnonzero(data == 255)
        text = self._letters[data].tobytes().decode("utf-16-le")
        cuts = [0, *stops[WORDS_JOINED - 1:-1:WORDS_JOINED].tolist(), len(text)]
        ids = b"".join(self._encode([text[a:b] for a, b in zip(cuts, cuts[1:])]))
        read = np.cumsum(self._sizes[np.frombuffer(ids, "<u4")])
        ends = (4 * np.searchsorted(read, stops - np.arange(len(stops)), "right")).tolist()
        yield from zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends)))

    def _parts(self, texts: Iterable[str]) -> Iterator[tuple[str, bytes | None]]:
        """Parts of texts to encode apart, with the added token behind each, if any, or None at a text's end."""
        for text in texts:
            parts = self._marks.split(text)
            for part, mark in zip(parts[::2], [*parts[1::2], None]):
                start = 0
                while len(part) - start > CHARS_AT_ONCE and (end := WORD_END.search(part, start + CHARS_AT_ONCE - 1)):
                    yield part[start:end.end() - 1], b""
                    start = end.end() - 1
                yield part[start:], mark and self._added[mark]

    def _blocks(self, texts: Iterable[str]) -> Iterator[list[tuple[str, bytes | None]]]:
        """The same parts, in blocks to encode at once."""
        block, size = [], 0
        for part, mark in self._parts(texts):
            if block and size + len(part) > CHARS_AT_ONCE:
                yield block
                block, size = [], 0
            block.append((part, mark))
            size += len(part) + 1
        if block:
            yield block

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn, packed as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            yield from (self._encode([text])[0] for text in texts)
            return
        found = []
        for block in self._blocks(texts):
            for ids, (_, mark) in zip(self._encode_parts([part for part, _ in block]), block):
                found.append(ids)
                if mark is None:
                    yield b"".join(found)
                    found = []
                else:
                    found.append(mark)

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each of some texts without added tokens."""
        words, ends = split_words(parts)
        coded = words.dictionary_encode()
        found = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        places = coded.indices.to_numpy()
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), int, len(found)) // 4
        each = sizes[places]
        stops = np.append(0, np.cumsum(each))
        # The ids of each word are a run among those of the distinct words.
        data = ids[np.arange(stops[-1]) + np.repeat((np.cumsum(sizes) - sizes)[places] - stops[:-1], each)].tobytes()
        stops *= 4
        yield from map(data.__getitem__, map(slice, [0, *stops[ends + 1].tolist()], stops[ends].tolist()))

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; new ones go to the library together."""
        known, again = self._known, set(words)
        new = again.difference(known)
        self._again |= again - new
        if new:
            known.update(self._encode_words(list(new)))
        found = list(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                del known[word]
        if len(known) > MOST_WORDS:  # most words come once; those that came again are likely to do so once more
            self._known = {word: known[word] for word in self._again.intersection(known)}
            self._again = set()
        return found


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder for each tokenizer file in a Python process."""
    return WordIds(path)
