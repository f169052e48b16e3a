"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.sinks.intermediate import stored


def _towards_minimum(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (all, or those smaller than it) to the smallest of them instead.

    The minimum is aggregated before the shuffle and joined back, so Spark can
    split a node that has very many neighbours.
    """
    if not only_smaller:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = edges.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges`` (columns ``a`` and ``b``) that isn't the smallest of its component.

    Alternates two steps that link neighbours to minima until every node is
    linked to the smallest node it can reach; the number of turns grows with
    the logarithm of the graph's extent. Every turn is stored, so a lost
    executor costs one turn at most. Edges with a null end count for nothing.
    """
    greater, less = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.dropna().select(greater, less).filter("a > b").distinct())
    digest = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    before, state = None, now.select(digest).first()[0]
    while state != before:
        now = stored(_towards_minimum(_towards_minimum(now, only_smaller=False), only_smaller=True))
        before, state = state, now.select(digest).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
