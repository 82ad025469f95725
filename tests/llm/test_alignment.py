"""Tokens of two tokenizers, aligned and counted, against a comparison of all offsets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from civicpay.llm import alignment
from civicpay.llm.pieces import model_path
from civicpay.llm.word_ids import tokenizer_path

# Made-up texts: blanks in all places, other scripts, marks that pieces cannot spell, special tokens.
ROWS = [(1, "The unbelievable internationalisation of tokenizers, it's 12 o'clock."), (2, None), (3, ""), (4, " "),
        (5, "  two  blanks \n and\n\nlines \t tab  "), (6, "日本語 🎉 naïve Ærøskøbing"), (7, "a▁b is not a b"), (8, "\n start"),
        (9, "<|endoftext|> <s> </s> <0x41>"), (9, "The the the"), (None, "The the the"), (10, "x" * 3000),
        (11, "many different words " * 90000 + " end"), (12, "a\x1cb \x1c c\xa0 \xa0d　e"), (13, "no ▁ such ▁▁ thing")]


def plain_tokens():
    a = Tokenizer.from_file(tokenizer_path())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=model_path())
    byte_of = alignment._byte_of_character()

    def tokens(text):
        """(id, start, end) of the tokens of both, by whole-text calls; nothing if they do not spell the text."""
        sides = []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        sides.append([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in ids])
        sides.append([(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                      for i in b.encode(text)])
        found = []
        for side in sides:
            if not text or b"".join(x for _, x in side) != (" " + text).encode():
                return [], []
            at, places = 0, []
            for i, data in side:
                places.append((i, at, at + len(data)))
                at += len(data)
            found.append(places)
        return found
    return tokens


def plain_groups(a, b):
    common = {end for _, _, end in a} & {end for _, _, end in b}
    sides = []
    for side in (a, b):
        groups, group = [], []
        for i, _, end in side:
            group.append(str(i))
            if end in common:
                groups.append(",".join(group))
                group = []
        sides.append(groups)
    return ";".join(map("|".join, zip(*sides)))


def plain_links(a, b):
    links, j = [], 0
    for i, s, e in a:
        while b[j][2] <= s:
            j += 1
        k = j
        while k < len(b) and b[k][1] < e:
            links.append((i, b[k][0]))
            k += 1
    return links


@pytest.mark.parametrize("parts", [1, 5])
def test_scores_against_whole_texts(documents, parts):
    tokens = plain_tokens()
    plain = [(i, *tokens(text or "")) for i, text in ROWS]
    links = [plain_links(a, b) for _, a, b in plain]
    counts = Counter(x for some in links for x in some)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = Counter()
    for (i, a, b), some in zip(plain, links):
        groups = plain_groups(a, b)
        expected[(i, len(a), len(b), groups.count(";") + 1 if groups else 0, len(some),
                  sum(counts[x] == best[x[1]] for x in some), sum(counts[x] for x in some),
                  hashlib.sha256(groups.encode()).hexdigest() if groups else "")] += 1
    found = alignment.score_alignment(documents(ROWS).repartition(parts)).collect()
    assert Counter(map(tuple, found)) == expected


def test_groups_are_the_text_of_whole_encodings(documents):
    tokens = plain_tokens()
    found = Counter((r.doc_id, r.groups) for r in alignment.align_documents(documents(ROWS)).collect())
    assert found == Counter((i, plain_groups(*tokens(text or ""))) for i, text in ROWS)
    assert alignment.align_documents(documents([])).count() == 0
    assert alignment.score_alignment(documents([])).count() == 0


def test_words_are_aligned_in_parts(monkeypatch):
    sides = alignment._sides(tokenizer_path(), model_path())
    words, odd = ["theand", "", "ofertiatti", "a b", "zuschökeit", "▁x", "1234567", "漢字", "end"], {"", "a b", "▁x"}
    whole = alignment.Words(words, odd, *sides)
    sizes = []
    for side in sides:
        monkeypatch.setattr(side, "encode", lambda part, odd, plain=side.encode: sizes.append(len(part)) or plain(part, odd))
    monkeypatch.setattr(alignment, "WORDS_ALIGNED", 2)
    parts = alignment.Words(words, odd, *sides)
    assert max(sizes) == 2 and parts.groups == whole.groups
    for name in ("place", "right", "n_a", "n_b", "n_groups", "n_links", "pairs", "links"):
        assert getattr(parts, name).tolist() == getattr(whole, name).tolist(), name
    assert alignment.Words([], set(), *sides).groups == []


def test_aligned_ends_are_the_common_ones():
    draw = random.Random(6)
    for size in [1, 2, 3, 17, 64, 65, 400] * 20:
        last = size * 3
        keep = draw.choice([0.3, 0.9, 0.999, 1])
        a = sorted({*draw.sample(range(1, last), size), last})
        b = sorted({x for x in a if draw.random() < keep} | set(draw.sample(range(1, last), draw.choice([0, 0, 1, size]))) | {last})
        groups_a, groups_b = alignment.align(a, b)
        common = sorted(set(a) & set(b))
        assert [a[i - 1] for i in groups_a] == common == [b[j - 1] for j in groups_b]
