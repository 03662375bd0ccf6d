"""The conversation prefix tree against one built from plain tuples."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from feedyard.llm import conversation_trie
from feedyard.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conversation, turns in sorted(said.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    def ends(node):
        return hashlib.sha256(",".join(str(c) for c in members[node] if len(said[c]) == len(node)).encode()).hexdigest()
    return {(inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), children[node], leaves[node], saved[node], ends(node))
            for node, inside in members.items()}


def rows_of(said):
    return [(c, i, role, text, "other") for c, turns in said.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard", [3, 4096])
def test_tree_equals_the_plain_one(spark, monkeypatch, shard):
    """Few different turns, so that beginnings repeat; small shards make nodes meet again."""
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    rng = random.Random(shard)
    said = {c: [("ua"[i % 2], rng.choice(["", "é", "yes", "no more"])) for i in range(rng.randrange(6))] for c in rng.sample(range(-50, 500), 120)}
    said[501] = said[502] = [("u", "long")] * 300
    turns = spark.createDataFrame(rows_of(said), SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in said], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, everyone).collect()} == plain_tree(said)


def test_nulls_repeated_rows_and_order(spark):
    rows = [(1, 2, "u", "c", ""), (1, None, None, "a", ""), (1, 1, "u", None, ""), (1, 1, "u", None, ""), (None, 0, "u", "x", "")]
    expected = plain_tree({1: [("", "a"), ("u", ""), ("u", ""), ("u", "c")]})
    assert {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 0, "a", "bc", ""), (2, 0, "ab", "c", "")]
    assert prefix_tree(spark.createDataFrame(rows, SCHEMA)).where("depth = 1").count() == 2


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
