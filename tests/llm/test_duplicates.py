"""Near duplicates and repeated passages against brute force, also with large groups dealt out in parts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import near_duplicates, repeated_passages
from forgetrail.llm.components import connected_components


def families(rng: random.Random, n: int) -> list[str]:
    """Texts with edited copies of each other, short ones and copies in other letter case."""
    out = ["", "one two", "One TWO", "three"]
    for _ in range(n):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(1, 9)):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(5000)}"
            out.append(" ".join(edited))
    return out


def groups_by_all_pairs(texts: list[str], similarity: float) -> list[int]:
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = families(random.Random(3), 40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, similarity=0.8).collect()}
    assert [found[i] for i in range(len(texts))] == groups_by_all_pairs(texts, 0.8)


def test_a_chain_of_copies_of_copies_is_one_group(spark, monkeypatch):
    """Each text is like the next one only, so no centre is like all of its band, and blocks must meet each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 60)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, similarity=0.85).collect()}
    assert set(found.values()) == {0} and len(found) == 40


def test_most_of_a_hot_group_meets_its_centres_only(spark):
    """2,000 copies that each differ in one word: what is dealt out grows with the group, and its later steps are empty."""
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join([*words[:i % 200], f"x{i}", *words[i % 200 + 1:]]) for i in range(2000)]
    members = spark.createDataFrame([(i, 7, i) for i in range(2000)], "key long, band long, component long")
    assert near_duplicates._around_centres(members, 0).count() == 1999 + 4
    assert near_duplicates._unfinished(members.withColumn("component", F.lit(0))).count() == 0
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs, similarity=0.85).collect()} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 160)}


def covered(texts: list[str], length: int, keep_first: bool) -> list[set[int]]:
    """Bytes under every string that also starts elsewhere (earlier, with ``keep_first``)."""
    places: dict[bytes, list[tuple[int, int]]] = {}
    for d, t in enumerate(texts):
        b = t.encode()
        for i in range(len(b) - length + 1):
            places.setdefault(b[i:i + length], []).append((d, i))
    out = [set() for _ in texts]
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else []:
            out[d].update(range(i, i + length))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("together", [2000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, keep_first, together):
    monkeypatch.setattr(repeated_passages, "MAX_TOGETHER", together)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [noise(rng.randrange(40, 300)) for _ in range(6)]
    texts = ["".join(rng.choice([noise(rng.randrange(90)), rng.choice(shared)]) for _ in range(5)) for _ in range(60)]
    texts += ["ab" * 200, "abc" * 90, "", noise(30), texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.repeated_spans(docs, length=60, keep_first=keep_first).collect()
    spans = {r["doc_id"]: {k for a, b in repeated_passages.merged(r["spans"]) for k in range(a, b)} for r in found}
    assert [spans[d] for d in range(len(texts))] == covered(texts, 60, keep_first)


def test_remaining_text_drops_cut_characters(spark):
    docs = spark.createDataFrame([("aéb", [(2 << 32) + 3]), (None, None), ("x", None)], "text string, spans array<long>")
    rest = docs.select(repeated_passages.remaining_text(F.col("text"), F.col("spans")).alias("t")).collect()
    assert [r["t"] for r in rest] == ["ab", None, "x"]
