"""The trie of conversation prefixes against a plain version, on made-up conversations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from roadlens.llm import prefix_trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node straight from its definition."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        rows.append(
            (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
             sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Short ones that begin alike, one of them very often, some empty, and one long."""
    random = np.random.default_rng(2)
    said = [("user", "hello there"), ("user", ""), ("", "hello  there you"), ("bot", "a\tb\nc"), ("bot", "yes")]
    found = {i: [said[k] for k in random.integers(0, 5, random.integers(0, 5))] for i in range(0, 300, 2)}
    found |= {i: [said[0], said[4]] for i in range(1001, 1100)}
    return found | {-5: [said[0]] * 60, 10**12: [said[0]] * 61}


@pytest.mark.parametrize("block_turns", [7, 90, 10**6])
def test_every_node(spark, conversations, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    rows = [
        (i, None if place == 0 else place, role or None if place % 2 else role, text or None, -1)
        for i, turns in conversations.items()
        for place, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "of no conversation", -1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*conversations, *conversations]], "conv_id long")
    got = prefix_trie.conversation_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=repr) == _plain(conversations)


def test_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(turns).count() == 0
    only = prefix_trie.conversation_trie(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert list(map(tuple, only)) == [(0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())]


def test_extents_equal_a_scan():
    random = np.random.default_rng(1)
    lcp = np.append(-1, random.integers(0, 4, 99))
    at, depth = np.repeat(np.arange(100), 5), np.tile(np.arange(5), 100)
    left, right = prefix_trie.extents(prefix_trie.minima(lcp), at, depth)
    for i, d, first, last in zip(at, depth, left, right):
        assert first == max(k for k in range(i + 1) if k == 0 or lcp[k] < d and k <= i)
        assert last == min(k for k in range(i, 100) if k == 99 or lcp[k + 1] < d)
