"""The tree of common beginnings against plain Python over all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicpay.llm import trie

DDL = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(rows, extra=()):
    talks = {c: [] for c in extra}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    own = {p: (len(m) - 1) * len((p[-1][1] if p else "").encode().split()) for p, m in members.items()}
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    found = set()
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p))
        found.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
                   sum(not children[q] for q in below), sum(own[q] for q in below), hashlib.sha256(ends.encode()).hexdigest()))
    assert len(found) == len(members)
    return found


def found_trie(spark, rows, extra=(), band=8):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], DDL)
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long")
    nodes = trie.add_ending_digests(*trie.build_trie(turns, ids, band)).drop("node").collect()
    assert len(nodes) == len(set(nodes))
    return set(map(tuple, nodes))


@pytest.mark.parametrize("band", [1, 2, 3, 8])
def test_nodes_against_all_beginnings(spark, band):
    # Made-up chats: few different turns, so that many beginnings are common; some are long or equal.
    draw = random.Random(band)
    rows = []
    for c in range(60):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            text = draw.choice(["yes", "yes", "no thanks  at\tall", None, ""])
            rows.append((c * 4096 // 7, None if turn == 0 else turn, draw.choice(["user", None]), text))
    assert found_trie(spark, rows, (5, 7), band) == plain_trie(rows, (5, 7))


def test_role_and_text_do_not_run_together_and_turns_keep_their_order(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 5, "u", "x"), (3, 9, "u", "y"), (4, 1, "u", "y"), (4, 2, "u", "x"),
            (5, 1, "u", "x"), (5, 2, "u", "x")]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_without_turns_or_conversations(spark):
    assert found_trie(spark, [], [3, 4]) == plain_trie([], [3, 4])
    assert found_trie(spark, []) == set()
