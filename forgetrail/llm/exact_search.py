"""Exact search for the vectors with the highest inner products, by MaxScore.

A component of a query is a term, and the vectors' values in that component are
its postings. The largest value in a shard bounds what a term can add to any
score there. Terms are split by these bounds: the *essential* ones are the
fewest without which no vector can reach the query's current k-th score. Their
postings are traversed; the other terms are probed in turn, and only for
vectors that can still compete. What shards find is merged.

Vectors are dealt out in shards and queries in blocks, both of bounded size,
and every shard meets every block in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VALUES = 16_000_000
QUERY_VALUES = 4_000_000
TILE = 4096
PROBED = 8

EXACT = 2**53
LONG = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def extent(vectors: pa.ChunkedArray) -> tuple[int, float]:
    """The greatest length of a vector and the greatest size of a component."""
    lengths = (chunk.value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for chunk in vectors.chunks)
    sizes = (np.abs(chunk.flatten().to_numpy()).max(initial=0) for chunk in vectors.chunks)
    return max(lengths, default=0), max(sizes, default=0.0)


def whole(vectors: np.ndarray, scale: int, exact: bool) -> np.ndarray:
    """Each component times ``scale``, rounded down; as Python's unbounded integers where doubles aren't exact."""
    if exact:
        return np.floor(vectors * scale)
    return np.frompyfunc(lambda x: math.floor(x * scale) if abs(x) < EXACT else int(x) * scale, 1, 1)(vectors)


class Tile:
    """Postings of some vectors: one row per term, with the least and the largest value in it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.least, self.most = vectors.min(axis=0), vectors.max(axis=0)

    def improve(self, query: np.ndarray, own: int, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first, at most ``k``) after a look at the vectors of this tile."""
        bounds = np.maximum(query * self.least, query * self.most)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # the most that the terms from each on can add
        needed = best[0][-1] if len(best[0]) == k else None
        if needed is None:
            essential, at, scores = len(terms), np.arange(len(self.ids)), query @ self.postings
        elif rest[0] < needed:
            return best
        else:
            essential = int(np.argmax(rest < needed)) if (rest < needed).any() else len(terms)
            scores = query[terms[:essential]] @ self.postings[terms[:essential]]
            at = np.flatnonzero(scores + rest[essential] >= needed)
            scores = scores[at]
        for start in range(essential, len(terms), PROBED):
            probed = terms[start:start + PROBED]
            scores = scores + query[probed] @ self.postings[np.ix_(probed, at)]
            alive = scores + rest[min(start + PROBED, len(terms))] >= needed
            at, scores = at[alive], scores[alive]
        others = self.ids[at] != own
        if not others.any():
            return best
        scores, ids = np.concatenate([best[0], scores[others]]), np.concatenate([best[1], self.ids[at[others]]])
        if len(scores) > k:  # all that tie with the k-th stay for the comparison of ids
            good = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, ids = scores[good], ids[good]
        order = np.lexsort((ids, -scores))[:k]
        return scores[order], ids[order]


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the highest inner products, ties to the smaller id.

    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers and exact; those beyond a long are given as its limits. Vectors that
    are null or hold null or non-finite components take no part, and neither do
    rows without an id. Shorter vectors count as ending in zeros. A query doesn't
    find rows with its own id. Rows that repeat an id are found each; as a query,
    a repeated id is asked once, with its least vector. Other columns are ignored.
    """
    columns = F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    complete = lambda df: df.select(*columns).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    asked, stock = complete(queries).groupBy("id").agg(F.min("vector").alias("vector")), complete(vectors)

    # Every shard meets every query, so their number grows with the root of the table until shards reach their full size.
    n, width = stock.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(1, math.ceil(math.sqrt(n) / 32), math.ceil(n * width / SHARD_VALUES))
    blocks = max(1, math.ceil(queries.count() * width / QUERY_VALUES))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stock = stock.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def search(stock: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(stock) and len(asked):
            (width, most), (query_width, query_most) = extent(stock["vector"]), extent(asked["vector"])
            width = max(width, query_width)
            exact = width * (most * scale + 1) * (query_most * scale + 1) < EXACT
            parts = (stock.slice(i, TILE) for i in range(0, len(stock), TILE))
            tiles = [Tile(part["id"].to_numpy(), whole(matrix(part["vector"], width), scale, exact)) for part in parts]
            for own, query in zip(asked["id"].to_pylist(), whole(matrix(asked["vector"], width), scale, exact)):
                best = query[:0], tiles[0].ids[:0]
                for tile in tiles:
                    best = tile.improve(query, own, k, best)
                found["query_id"] += [own] * len(best[0])
                found["vec_id"] += best[1].tolist()
                found["score"] += [max(-LONG - 1, min(LONG, int(s))) for s in best[0]]
        return pa.table(found, schema=pa.schema([(c, pa.int64()) for c in found]))

    cells = stock.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
