"""The trie of conversations against one built plainly, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from apportion.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, shard string"


def plain_trie(conversations):
    """All nodes from a dictionary of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(ids) - 1) * (len(path[-1][1]) if path else 0)
    found = []
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        found.append((min(ids), len(path), parent, len(ids), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def order(rows):
    return sorted(map(tuple, rows), key=str)


def made_up(draw, count, words, longest):
    texts = ["", "a", "bé", "🙂🙂", "long " * 50][:words]
    return {c: [(draw.choice(["user", ""]), draw.choice(texts)) for _ in range(draw.randint(0, longest))] for c in draw.sample(range(10_000), count)}


@pytest.mark.parametrize("shards", [1, 2, 9, None])
def test_nodes_equal_a_plain_trie(spark, shards):
    draw = random.Random(shards)
    conversations = made_up(draw, 300, 3, 5)
    same = [("user", "hello"), ("assistant", "hello")]
    conversations |= {20_000 + i: same for i in range(200)}  # copies that fill several shards
    conversations |= {30_000 + i: same + [("user", str(i % 7))] * (i + 20) for i in range(30)}  # wider than a matrix
    rows = [(c, i, r or None, t or None, 0, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), ids, shards)
    assert order(nodes.collect()) == order(plain_trie(conversations))


def test_null_and_repeated_turns_and_missing_ids(spark):
    rows = [(1, 1, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 0, "user", "a", 0, ""), (2, 5, "user", "b", 0, ""), (2, 5, "user", "b", 0, ""), (None, 0, "user", "a", 0, "")]
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    a, b = ("user", "a"), ("user", "b")
    assert order(nodes) == order(plain_trie({1: [a, b], 2: [a, b, b]}))


def test_empty_tables_have_no_nodes_and_conversations_without_turns_a_root(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id bigint")).collect()
    assert order(only) == order(plain_trie({7: [], 3: []}))
