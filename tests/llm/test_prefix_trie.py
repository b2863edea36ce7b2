"""The trie of conversation openings against one built turn by turn.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from amity.llm.prefix_trie import prefix_trie


def _plain(turns, silent=()):
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    for conv in silent:
        talks[conv]
    members = defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in subtree) for n in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(11)
    turns = []
    for conv in range(60):
        # Few different turns, so many openings are shared; lengths around powers of two.
        for turn in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17])):
            turns.append((conv, turn, rng.choice(["user"] * 5 + [None]), rng.choice(["a b", "a b", "a b", "c", None])))
    turns += [(100 + c, t, "user", "x y z") for c in range(12) for t in range(33)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(7)
    silent = spark.createDataFrame([(3,), (999,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(rows, silent).collect()} == _plain(turns, [999])


def test_null_turns_come_first_and_repeated_rows_stay(spark):
    schema = "conv_id long, turn int, role string, text string, depth string, name string"
    turns = [(5, 1, "user", "b"), (5, None, "user", "a"), (6, 1, "user", "a"), (6, 1, "user", "a")]
    rows = spark.createDataFrame([(*t, "x", "y") for t in [*turns, (None, 1, "user", "z")]], schema)
    assert {tuple(r) for r in prefix_trie(rows).collect()} == _plain(turns)


def test_no_conversation(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()
    alone = prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), spark.createDataFrame([(4,)], "conv_id long"))
    assert [tuple(r)[:7] for r in alone.collect()] == [(4, 0, None, 1, 0, 1, 0)]
