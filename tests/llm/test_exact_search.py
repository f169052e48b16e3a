"""Top vectors against scores of all pairs in plain Python integers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>"


def expected(queries: dict[int, list[float]], vectors: list[tuple], k: int) -> set[tuple]:
    whole = lambda v: [math.floor(1024 * x) if abs(x) < 2**53 else 1024 * int(x) for x in v]
    rows = set()
    for q, query in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(whole(query), whole(v))), i) for i, v in vectors if i != q)
        rows |= {(q, rank, i, max(-2**63, min(2**63 - 1, -s))) for rank, (s, i) in enumerate(scores[:k], 1)}
    return rows


@pytest.mark.parametrize("values", [16_000_000, 500])
@pytest.mark.parametrize("spread", ["dense", "sparse"])
def test_top_vectors_equal_all_pairs(spark, monkeypatch, values, spread):
    for name, value in (("SHARD_VALUES", values), ("QUERY_VALUES", values // 5), ("TILE", 50)):
        monkeypatch.setattr(exact_search, name, value)
    rng = random.Random(13)
    component = lambda: rng.gauss(0, 0.2) if spread == "dense" or rng.random() < 0.15 else 0.0
    vectors = [(i, [component() for _ in range(12)]) for i in range(700)]
    vectors += [(i, vectors[5][1]) for i in range(700, 760)]
    table = spark.createDataFrame(vectors, SCHEMA)
    found = exact_search.highest_products(table.filter("vec_id % 20 = 0"), table, k=7).collect()
    assert {tuple(r) for r in found} == expected({i: v for i, v in vectors if i % 20 == 0}, vectors, 7)


def test_odd_vectors(spark):
    good = [(0, [1.0, 2.0]), (1, [0.5]), (2, [-1.0, 0.0]), (3, []), (4, [1e300, 1.0]), (5, [0.5]), (5, [0.5])]
    bad = [(6, None), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(good + bad, SCHEMA).withColumns({c: F.lit("extra") for c in ("id", "vector", "score", "shard", "block", "rank")})
    found = sorted(tuple(r) for r in exact_search.highest_products(table, table, k=100).collect())
    assert found == sorted(row for i, v in dict(good).items() for row in expected_with_repeats(i, v, good))
    assert exact_search.highest_products(table.limit(0), table).collect() == exact_search.highest_products(table, table.limit(0)).collect() == []


def expected_with_repeats(i: int, query: list[float], vectors: list[tuple]) -> list[tuple]:
    return sorted(expected({i: query}, vectors, 100))
