"""The trie of conversation openings against a version built with dictionaries, on made-up turns."""

from __future__ import annotations

import hashlib
import random

from orderloom.llm.conversation_trie import prefix_trie
from orderloom.llm.queries import shared_openings


def slow_trie(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` as the query returns them."""
    members, out = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node, of in sorted(members.items(), key=lambda item: -len(item[0])):
        below = [row for other, row in out.items() if len(other) == len(node) + 1 and other[:-1] == node]
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        saved = (len(of) - 1) * len(node[-1][1]) if node else 0
        out[node] = (min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(below),
                     sum(r[5] for r in below) or 1, saved + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def invented(seed, n):
    draw = random.Random(seed)
    return {c: [(draw.choice(["user", ""]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(6))] for c in draw.sample(range(1000), n)}


def as_rows(spark, conversations):
    rows = [(c, turn, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"), ids


def test_trie_equals_brute_force(spark):
    conversations = invented(3, 150)
    found = shared_openings(*as_rows(spark, conversations)).collect()
    assert sorted((tuple(r) for r in found), key=str) == slow_trie(conversations)


def test_small_shards_give_the_same_totals(spark):
    conversations = invented(4, 120)
    nodes, ends = prefix_trie(*as_rows(spark, conversations), capacity=3)
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == sorted((r[:7] for r in slow_trie(conversations)), key=str)
    assert ends.count() == len(conversations)


def test_odd_turns(spark):
    # Made-up turns without a number, repeated ones and one very long text.
    rows = [(1, None, "user", "x"), (1, 0, "user", "y"), (2, None, "user", "x"), (2, None, "user", "x"), (3, 5, None, "z" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = {1: [("user", "x"), ("user", "y")], 2: [("user", "x"), ("user", "x")], 3: [("", "z" * 100_000)]}
    assert sorted((tuple(r) for r in shared_openings(turns).collect()), key=str) == slow_trie(said)
    assert shared_openings(turns.limit(0)).count() == 0
