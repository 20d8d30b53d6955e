"""Prefix trees of made-up conversations against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from keyflow.llm.prefix_tree import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, shard string"


def slow_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves, saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up(seed: int, n: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["", "yes", "no  I\tdo not", "é ü", "a b c d e f"]
    found = {i * 3: [(rng.choice(["user", "assistant"]), rng.choice(texts[:3] if rng.random() < 0.8 else texts))
                     for _ in range(rng.choice([0, 1, 2, 3, 5, longest]))] for i in range(n)}
    common = [("user", "yes"), ("assistant", "no  I\tdo not")]
    return found | {i * 3 + 1: common for i in range(n)} | {2: [("user", "yes")] * longest, 5: [("user", "yes")] * (longest - 1)}


@pytest.mark.parametrize("n, longest, shards", [(60, 4, 1), (60, 40, 9), (300, 18, 5), (1, 3, 4)])
def test_nodes_of_all_prefixes(spark, n, longest, shards):
    conversations = made_up(n + longest, n, longest)
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids, shards=shards).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == {(c, d, *rest) for c, d, *rest in slow_nodes(conversations)}


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 0, "user", "b", 0, ""), (1, None, None, None, 0, ""), (2, 1, "", "", 0, ""), (2, 2, "user", "b", 0, ""), (None, 1, "user", "c", 0, "")]
    got = {(r.depth, r.n_convs) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(0, 2), (1, 2), (2, 2)}


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
