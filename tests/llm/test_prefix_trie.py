"""The prefix trie against one built from Python dictionaries."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from uptake.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, node long"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes, leaves, saved = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = collections.Counter(k[:-1] for k in nodes if k)
    for k, members in nodes.items():
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(members) - 1) * len(k[-1][1].split()) if k else 0
    ends = {k: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k)) for k, m in nodes.items()}
    return sorted((min(m), len(k), min(nodes[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends[k].encode()).hexdigest()) for k, m in nodes.items())


def found(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("turns_per_shard, ids_per_piece", [(250_000, 8_192), (15, 2)])
def test_nodes_equal_brute_force(spark, monkeypatch, turns_per_shard, ids_per_piece):
    """Made-up conversations of few different turns: many copies, shared beginnings, one very long, some without turns."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", ids_per_piece)
    rng = random.Random(4)
    talk = lambda n: [(rng.choice(["user", ""]), rng.choice(["", "a b", "hello there you", "é"])) for _ in range(n)]
    conversations = {i: talk(rng.choice([0, 1, 2, 2, 3, 4])) for i in range(120)}
    conversations |= {i: [("user", "hi"), ("", "a b")] for i in range(200, 240)} | {-5: talk(300), 500: talk(300)}
    conversations[501] = conversations[500] + [("user", "more words")]
    rows = [(c, None if not i else i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)], TURNS), every)
    assert found(got) == by_hand(conversations)


def test_odd_rows(spark):
    """Turns with equal numbers are in a fixed order, whatever the order of the rows; repeated rows are turns of their own."""
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "b", "", 0), (2, 0, "user", "b", "", 0), (2, 0, "user", "a", "", 0), (3, 0, "user", "a", "", 0), (3, 0, "user", "a", "", 0)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert got.where("depth = 2").agg(F.sum("n_convs"), F.count("conv_id")).first() == (3, 2)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_is_balanced():
    tree = prefix_trie.TernaryTree()
    for i in prefix_trie.middle_first(1000):
        tree.path([i])
    depth = {0: 0}
    for v in range(1, 1001):
        for child in (tree.less[v], tree.more[v]):
            if child:
                depth[child] = depth.get(v, 0) + 1
    assert sorted(tree.code[1:]) == list(range(1000)) and max(depth.values()) <= 10
