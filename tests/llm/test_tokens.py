"""Piece encoding, packing and token files: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from civicpay.llm import packing, pieces, token_files
from civicpay.llm.word_ids import WordIds, tokenizer_path, word_ids

ROWS = [(5, "A first text.\n\n  Two  blanks."), (1, None), (2, ""), (3, "日本語 🎉 naïve\t<|endoftext|> it's 12"),
        (9, "word " * 7000), (9, "word " * 7000), (None, "no id"), (-4, "x" * 3000)]


def reference_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_whole_text_ids():
    texts = [text or "" for _, text in ROWS]
    texts += ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "end.<|endoftext|>'s  <|endoftext|>  \n x", "<|endoftext|"]
    texts.append("many words <|endoftext|>  " * 50_000)
    for text, ids in zip(texts, word_ids(tokenizer_path()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference_ids(text)


def test_new_words_are_sent_together_and_a_full_cache_changes_nothing(monkeypatch):
    # Made-up words, some with signs, numbers or characters beyond 16 bits.
    texts = [" ".join(f"{a}{b}{c}" for b in "aeiouäñ" for c in ("nd", "st", "çê", "9", "'s", "-x")) for a in "bcdfghklm😀𝒜"]
    sent = []
    encoder = WordIds(tokenizer_path())
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: sent.extend(parts) or plain(parts))
    first = list(encoder.encode(texts))
    assert len(sent) < len(encoder._known) / 2
    monkeypatch.setattr("civicpay.llm.word_ids.MOST_WORDS", 20)
    monkeypatch.setattr("civicpay.llm.word_ids.CHARS_AT_ONCE", 400)
    assert first == list(encoder.encode(texts)) == [np.array(reference_ids(text), "<u4").tobytes() for text in texts]
    assert len(encoder._known) < 200


def test_new_words_without_a_blank_are_sent_together_too(monkeypatch):
    encoder, sent = WordIds(tokenizer_path()), []
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: sent.extend(parts) or plain(parts))
    # Made-up words at the start of lines, in signs and in a script without blanks.
    text = "\n".join(a + b + c for a in "BCDFGÄ漢字(" for b in "aeiou仮" for c in ("nd", "st;", "名", "\u3000x"))
    assert next(encoder.encode([text])) == np.array(reference_ids(text), "<u4").tobytes()
    assert 0 < len(sent) < len(encoder._known) / 20


def test_words_are_split_as_the_library_does(monkeypatch):
    draw = np.random.default_rng(7)
    # Made-up texts of characters that are easily taken for another kind.
    signs = [*" \n\t'-1a", "  ", "\u3000", "\x1c", "\x85", "\0", "'s", "'ll", "'v", "ve", "Word", "é", "e\u0301", "日本", "½", "🎉", "𝒜",
             "\U000328f6", "\U000323b0", "\uffff", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choice(signs, n)) for n in draw.integers(0, 14, 5000)]
    texts.append("".join(draw.choice(signs, 3000)))
    expected = [np.array(reference_ids(text), "<u4").tobytes() for text in texts[-300:]]
    assert list(word_ids(tokenizer_path()).encode(texts))[-300:] == expected
    monkeypatch.setattr("civicpay.llm.word_ids.CHARS_AT_ONCE", 50)  # the long text is cut
    assert list(word_ids(tokenizer_path()).encode(texts[-300:])) == expected


def test_a_full_cache_keeps_the_words_that_came_again(monkeypatch):
    monkeypatch.setattr("civicpay.llm.word_ids.MOST_WORDS", 20)
    encoder, sent = WordIds(tokenizer_path()), []
    plain = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: sent.extend(words) or plain(words))
    rare = " ".join(a + b for a in "bcdfg" for b in ("and", "est", "ing", "oro", "umi"))
    texts = ["a garden", "a garden", rare, "a garden"]
    found = [next(encoder.encode([text])) for text in texts]
    assert found == [np.array(reference_ids(text), "<u4").tobytes() for text in texts]
    assert sent.count(" garden") == 1 and len(encoder._known) <= 20


def test_pieces_lead_back_to_the_text(documents):
    encoder = pieces.piece_encoder(pieces.model_path())
    found = pieces.encode_pieces(documents(ROWS)).collect()
    assert len(found) == len(ROWS)
    texts = {}
    for i, text in ROWS:
        texts.setdefault(i, text or "")
    for row in found:
        data = texts[row.doc_id].encode()
        assert row.ids == encoder.model.encode(texts[row.doc_id])
        assert row.decoded == encoder.model.decode(row.ids) == texts[row.doc_id]
        assert b"".join(data[a:b] for a, b in zip(row.bounds, row.bounds[1:])) == data
        for piece, a, b in zip(row.ids, row.bounds, row.bounds[1:]):
            if not encoder.model.is_byte(piece):
                assert data[a:b].decode().strip(" ") == encoder.model.id_to_piece(piece).strip("▁")
    assert pieces.encode_pieces(documents([])).count() == 0


def test_character_map_normalises_like_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    fields = dict(pieces._fields(dict(pieces._fields(library.serialized_model_proto()))[3]))
    encoder = object.__new__(pieces.PieceEncoder)
    encoder.map = pieces.CharacterMap(fields[2])
    encoder.dummy_prefix, encoder.strip, encoder.escape = (bool(fields.get(n, 1)) for n in (3, 4, 5))
    for text in ("ﬁne  Ａ①  ™ é ｶﾞ　x  ", " a ", "", "   ", "plain"):
        normal, origin = encoder.normalize(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()


def test_packed_pieces_fill_sequences_without_gaps(documents):
    found = packing.pack_documents(documents(ROWS), end_id=0).collect()
    by_document, by_sequence = {}, {}
    for row in found:
        by_document.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in dict(ROWS).items():
        ids = np.array([*reference_ids(text), 0], "<u4")
        copies = [i for i, _ in ROWS].count(doc_id)
        expected = []
        first = (len(ids) - 1) % 2048 + 1
        for piece, stop in enumerate(range(first, len(ids) + 1, 2048)):
            start = 0 if piece == 0 else stop - 2048
            expected += [(piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()))] * copies
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_document[doc_id]) == expected
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(documents([])).count() == 0


def test_plans_use_few_sequences():
    draw = np.random.default_rng(5)
    for lengths in (draw.integers(1, 2049, 3000), draw.integers(600, 800, 900), [2048] * 5, [1] * 5000, []):
        values, counts = np.unique(np.array(lengths, int), return_counts=True)
        runs = packing.plan_sequences(dict(zip(values.tolist(), counts.tolist())), groups=24)
        assert sum(run[2] for run in runs) == len(lengths)
        used = max((int(first + (n - 1) // each) + 1 for _, _, n, first, each, _ in runs), default=0)
        alone = sum(n for x, n in zip(values, counts) if x > 1024)
        pairs = len(lengths) / 2 if len(lengths) and min(lengths) > 2048 // 4 else 0
        least = max(-(-int(np.sum(lengths)) // 2048), alone, pairs * 2 / 3)
        assert used <= 1.1 * least + 3


def test_token_files_hold_every_document(documents, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    manifest = token_files.write_token_files(documents(ROWS).repartition(3), folder)
    found = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    start = 0
    for row in found:
        ids = np.array([*reference_ids(dict(ROWS)[row.doc_id]), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert manifest.agg(F.sum("tokens")).first()[0] == start
    assert sum(os.path.getsize(os.path.join(folder, x)) for x in os.listdir(folder) if x.endswith(".tokens")) == 2 * start
    assert token_files.read_token_files(token_files.write_token_files(documents([]))).count() == 0
