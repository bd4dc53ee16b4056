"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from profitscope.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    found = set()
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [a for a in subtree if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in subtree)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other)
        ends = ",".join(str(k) for k in sorted(ids) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations: dict[int, tuple]) -> list[tuple]:
    return [(k, n or None, role, text, "clash") for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations() -> dict[int, tuple]:
    """Turns made up for the test: shared openings, copies, and one long conversation that occurs twice."""
    rng = random.Random(1)
    said = [("user", "hi"), ("assistant", "hé!"), ("user", ""), ("", "hi"), ("us", "erhi")]
    found = {3 * k + 1: tuple(rng.choice(said) for _ in range(rng.randrange(1, 7))) for k in range(150)}
    found |= {1000 - k: (said[0], said[1], ("user", f"only {k}"), said[0], said[1]) for k in range(40)}
    long = tuple(("user", str(n)) for n in range(300))
    return found | {5000: long, 4000: long, 4001: long[:299], 6000: ("x", "y") and (("x", "y"),)}


@pytest.mark.parametrize("cells", [1 << 20, 64])
def test_trie_equals_plain_one(spark, conversations, cells):
    """Also with a sketch so small that it proves nothing."""
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    turnless = spark.createDataFrame([(0,), (7000,), (0,), (None,)], "id long")
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns, turnless, cells=cells).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations | {0: (), 7000: ()})


def test_null_cells_and_rows_without_an_id(spark):
    rows = [(1, None, None, "a", None), (1, 0, "user", None, None), (None, 0, "user", "lost", None), (2, 5, "", "a", None)]
    got = {tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), cells=1 << 16).collect()}
    assert got == plain_trie({1: (("", "a"), ("user", "")), 2: (("", "a"),)})


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(nothing, cells=1 << 16).count() == 0
    only_root = conversation_trie.prefix_trie(nothing, spark.createDataFrame([(9,), (10,)], "id long"), cells=1 << 16)
    assert {tuple(r) for r in only_root.collect()} == plain_trie({9: (), 10: ()})
