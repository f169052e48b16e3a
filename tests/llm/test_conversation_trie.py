"""The conversation trie against all prefixes in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if len(m) == len(n) + 1)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("together", [2000, 3])
def test_trie_equals_all_prefixes(spark, monkeypatch, together):
    monkeypatch.setattr(conversation_trie, "TOGETHER", together)
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 7)
    rng = random.Random(12)
    # Made-up turns of few different texts, so that conversations share openings.
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hé", "a longer text"]))
    made_up = {c: [turn() for _ in range(rng.randrange(7))] for c in range(120)}
    made_up |= {c: made_up[3] for c in range(200, 260)} | {500: [("user", "x")] * 60, 501: [("user", "x")] * 59 + [("user", "y")]}
    found = conversation_trie.conversation_trie(spark.createDataFrame(list(made_up.items()), SCHEMA)).collect()
    assert len(found) == len(expected(made_up)) and {tuple(r) for r in found} == expected(made_up)


def test_gathered_turns_are_in_order_and_without_nulls(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (None, 1, "user", "lost"), (1, 2, "user", "c"), (1, 2, "user", "b")]
    found = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in found] == [(1, [("", "a"), ("user", ""), ("user", "b"), ("user", "c"), ("user", "c")])]


def test_odd_conversations(spark):
    found = lambda rows: {tuple(r) for r in conversation_trie.conversation_trie(
        spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("extra") for c in ("keys", "n", "ends", "top", "key", "depth")})).collect()}
    assert found([]) == set()
    assert found([(None, [("user", "x")])]) == set()
    assert found([(4, None)]) == expected({4: []})
    assert found([(4, []), (5, [(None, None)]), (6, [("", "x" * 100_000)])]) == expected({4: [], 5: [("", "")], 6: [("", "x" * 100_000)]})
