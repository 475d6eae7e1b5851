"""The trie of conversations against sets of all their beginnings, whatever the shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm.parentheses import Tree
from triplake.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """All columns of every node, from conversations as {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = sum(not any(o[:-1] == m for o in members if o) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(0, 1), max_size=700), st.integers(0, 3))
def test_subtrees(steps, deep):
    depth = [0]
    for s in steps:  # a random walk in preorder, deeper or flatter
        depth.append(1 + int(s ** (1 / (1 + 3 * deep)) * (depth[-1] + 0.999)))
    tree, values = Tree(np.array(depth)), np.random.RandomState(len(depth)).permutation(len(depth))
    for k, d in enumerate(depth):
        end = next((j for j in range(k + 1, len(depth)) if depth[j] <= d), len(depth))
        assert tree.ends[k] == end
        assert tree.parents[k] == max((j for j in range(k) if depth[j] == d - 1), default=-1)
    assert tree.minima(values).tolist() == [min(values[k:e]) for k, e in enumerate(tree.ends)]
    assert tree.sums(values).tolist() == [sum(values[k:e]) for k, e in enumerate(tree.ends)]
    childless = [e == k + 1 for k, e in enumerate(tree.ends)]
    assert tree.leaves().tolist() == [sum(childless[k:e]) for k, e in enumerate(tree.ends)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_conversations_in_any_number_of_shards(spark, shards):
    # Made-up turns: a common first one, many copies, one very long conversation, and ids far apart.
    rng = random.Random(shards)
    conversations = {k * k * 999 + k: [("user", "hi")] + [(rng.choice(["user", "", "bot"]), rng.choice(["a", "bé", "", "ccc"])) for _ in range(rng.randrange(5))]
                     for k in range(120)}
    conversations |= {10**12 + k: [("user", "hi"), ("bot", "hello")] for k in range(60)} | {7: [], 8: [], 9: [("bot", "x")] * 150}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *more) for c, t, *more in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    every = spark.createDataFrame([(c,) for c in conversations for _ in range(2)], "conv_id long")
    keep = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = sorted(str(tuple(r)) for r in prefix_trie(turns, every).collect())
    finally:
        for name, value in keep.items():
            spark.conf.set(name, value)
    assert got == plain_trie(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    alone = prefix_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
