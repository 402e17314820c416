"""The trie of branched conversations against one built from written-out branches."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from basketlake.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _turns() -> list[tuple]:
    """Made-up chat turns that often repeat, with missing values, repeats and a long conversation."""
    rng = random.Random(12)
    rows = []
    for conv in [*range(45), *range(60, 90), 10_000, 10_007, 123_456_789]:
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["hello there", "yes", "no thanks  then", "", None])
            rows.append((conv, turn, rng.choice(["user", "user", None]), text))
    rows += [(5, None, "user", "no number"), (5, None, "user", "another"), (6, 0, "user", "same"), (6, 0, "user", "same")]
    rows += [(40, t, "user", f"turn {t // 2}") for t in range(10, 700)]
    rows += [(41, t, "user", f"turn {t // 2}") for t in range(10, 700)]
    rows += [(87, t, "user", "word " * 3_000) for t in range(9, 12)]
    return rows


def _expected(rows: list[tuple]) -> list[tuple]:
    own: dict = {}
    for conv, turn, role, text in rows:
        place = (turn is not None, turn or 0)
        own.setdefault(conv, []).append((place, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    branches = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        branches[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    members: dict = {}
    for c, turns in branches.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], children.get(node, [])
        words = len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(convs) - 1) * words + sum(saved[n] for n in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(branches[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(below), leaves[node], saved[node], digest))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def turns():
    return _turns()


@pytest.fixture(scope="module")
def table(spark, turns):
    missing = (None, 1, "user", "belongs nowhere")
    return spark.createDataFrame([(*row, 1, "w") for row in [*turns, missing]], SCHEMA).repartition(4)


def test_every_node(table, turns):
    found = trie.conversation_trie(table).collect()
    assert sorted(map(tuple, found), key=str) == _expected(turns)


def test_equal_products_of_different_turns_are_noticed(table, turns, monkeypatch):
    """With the first seed all turns of a depth look alike; the result must not change."""
    factors, seeds = trie._factors, []

    def weak(seed):
        seeds.append(seed)
        return [F.xxhash64("depth")] * 2 if seed == 0 else factors(seed)

    monkeypatch.setattr(trie, "_factors", weak)
    found = trie.conversation_trie(table).collect()
    assert seeds == [0, 1]
    assert sorted(map(tuple, found), key=str) == _expected(turns)


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
