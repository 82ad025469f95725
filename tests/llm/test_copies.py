"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from civicpay.llm import exact_copies, near_copies

# Made-up texts: copies, near copies, missing, empty and blank ones.
ROWS = [(1, "a b c"), (2, "a b c"), (3, None), (4, ""), (5, " "), (6, "A b c"), (7, "a b c "),
        (2, "a b c"), (None, "only here"), (None, "a b c"), (9, "x" * 100_000), (10, "x" * 100_000)]


def test_exact_copies_keep_the_largest_id(documents):
    found = exact_copies.mark_copies(documents(ROWS)).collect()
    assert len(found) == len(ROWS)
    for row in found:
        same = [i for i, text in ROWS if (text or "") == (row.text or "")]
        assert row.group_size == len(same)
        assert row.keep_id == max((i for i in same if i is not None), default=None)
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    kept = [row for row in found if row.kept]
    assert len(kept) == len({text or "" for _, text in ROWS})
    assert all(row.doc_id == row.keep_id for row in kept)


def test_dropping_copies_leaves_columns_alone(documents):
    docs = documents(ROWS)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert {row.kept for row in left.collect()} == {"k"}
    assert exact_copies.drop_copies(documents([])).count() == 0


@pytest.mark.parametrize("block_bits", [0, 3, 12])
def test_filters_hold_remainders_only_and_lose_nothing(block_bits):
    values = np.random.default_rng(2).integers(0, 2**64, 3000, np.uint64, endpoint=False)
    # Many fingerprints that share a quotient, and both ends of the range.
    crowded = np.arange(5000, dtype=np.uint64) + np.uint64(7 << 50)
    values = np.concatenate([values, values[:500], crowded, np.array([0, 2**64 - 1, 2**64 - 1], np.uint64)])
    rows = exact_copies.build_filter(values, block_bits)
    back = np.concatenate([exact_copies.read_block(*row[:3], block_bits) for row in rows])
    counts = np.concatenate([np.frombuffer(row[3], "<i8") for row in rows])
    assert all(np.array_equal(a, b) for a, b in zip((back, counts), np.unique(values, return_counts=True)))
    assert sum(len(row[2]) for row in rows) == len(back) * -(-(52 - block_bits) // 8)


def test_merged_filters_count_like_one_table(spark):
    values = [random.Random(1).randrange(-2**63, 2**63) for _ in range(500)]
    values += values[:100] + values[:30] + [0, -1, -1, 2**63 - 1, 2**63 - 1]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(7)
    found = {row.fingerprint: row.copies for row in exact_copies.repeated_fingerprints(frame).collect()}
    assert found == {v: values.count(v) for v in values if values.count(v) > 1}


def test_every_pair_within_the_radius_shares_a_table():
    masks = near_copies.covering_masks(3, np.arange(64))
    draw = random.Random(2)
    for _ in range(2000):
        change = sum(1 << i for i in draw.sample(range(64), 3))
        assert any(not mask & change for mask in masks)


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_whole_texts():
    for text in ("", " \t\n", "one", "One two", "a b c d e", "Ärger im Büro  heute\x0bso", "w " * 70_000 + "end of it"):
        assert near_copies.simhash(text.encode()) == plain_simhash(text)


def brute_components(prints, ids):
    names = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def linked(spark, prints):
    frame = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    return {row.doc_id: row.component_id for row in near_copies.link_near_copies(frame).collect()}


def test_near_copies_against_all_pairs(spark):
    draw = random.Random(3)
    prints = [0, -1, 7, 0]
    for _ in range(25):
        base = draw.randrange(-2**63, 2**63)
        prints += [base]
        for _ in range(draw.randrange(4)):  # chains of changes
            for bit in draw.sample(range(63), draw.randrange(1, 5)):
                base ^= 1 << bit
            prints.append(base)
    assert linked(spark, prints) == brute_components(prints, range(len(prints)))


def test_crowded_buckets_are_split_without_losing_links(spark):
    draw = random.Random(4)
    prints = sorted({sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) - 2**63 for _ in range(150)})
    prints = [p if p < 2**63 else p - 2**64 for p in prints]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {(r.src, r.dst) for r in near_copies.near_links(frame, crowded=5).collect()}
    groups = {p: {p} for p in prints}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for p in groups[b]:
                groups[p] = groups[a]
    expected = brute_components(prints, prints)
    assert all((expected[p] == expected[q]) == (groups[p] is groups[q]) for p in prints for q in prints)


def test_one_document_of_each_near_copy_stays(documents):
    rows = [(1, None), (2, ""), (3, "some words that are only here"), (3, "some words that are only here"), (None, "other")]
    left = near_copies.drop_near_copies(documents(rows))
    assert left.columns == documents([]).columns
    assert sorted((row.doc_id or 0, row.text) for row in left.collect()) == [
        (0, "other"), (1, None), (3, "some words that are only here")]
    assert near_copies.drop_near_copies(documents([])).count() == 0
