"""The trie of conversation beginnings against a plain dictionary of them."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from enrollkit.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def by_hand(conversations: dict) -> set:
    """All nodes, each found by cutting every conversation at every length."""
    members, rows = {}, set()
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)

    def name(node):
        return min((c for c in members[node] if c is not None), default=None)

    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[:len(leaf)] == leaf for o in below)]
        ends = sorted((c for c in convs if len(conversations[c]) == len(node)), key=lambda c: (c is not None, c))
        digest = hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        rows.add((name(node), len(node), name(node[:-1]) if node else None, len(convs), len(children), len(leaves), saved, digest))
    return rows


def found(spark, conversations: dict, named=None) -> set:
    rows = [(conv, at, role, text) for conv, said in conversations.items() for at, (role, text) in enumerate(said)]
    result = prefix_trie(spark.createDataFrame(rows, SCHEMA), named).collect()
    assert len(set(result)) == len(result)
    return {tuple(row) for row in result}


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_dictionary_of_beginnings(spark, seed):
    draw = random.Random(seed)
    conversations = {conv: [(draw.choice("ua"), draw.choice(["", "hé", "yes"])) for _ in range(draw.randint(1, 5))] for conv in range(60)}
    conversations[7] = conversations[3] + [("u", str(i)) for i in range(80)]  # long, and alone from some turn on
    conversations[8] = list(conversations[7])
    assert found(spark, conversations) == by_hand(conversations)


def test_odd_conversations(spark):
    # Made-up turns: a conversation without identifier, and texts that differ only in where the role ends.
    conversations = {None: [("u", "x")], 5: [("u", "x")], 6: [("ux", "")], 70: [("u", "x"), ("", "y" * 100_000)], 9: []}
    named = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    assert found(spark, conversations, named) == by_hand(conversations)


def test_nulls_ties_and_clashing_columns(spark):
    turns = spark.createDataFrame([(1, None, None, None, "a"), (1, 0, "u", "x", "b"), (2, 3, "", "", "c"), (2, 4, "u", "x", "d"),
                                   (3, 1, "u", "p", "e"), (3, 1, "u", "q", "f"), (4, 1, "u", "q", "g"), (4, 1, "u", "p", "h")],
                                  SCHEMA + ", node string").withColumn("path", F.lit(0))
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(turns).collect()}
    assert got == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
