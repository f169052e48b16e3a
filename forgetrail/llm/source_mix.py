"""Mixing sources to target weights by Pareto order sampling.

A source's target is its share of the whole by weight, held to ``max_copies``
times its own size; what it can't take is shared among the others. With a
target of m times its size, each of its documents is taken floor(m) times for
certain. The rest is a sample without replacement: a document's *inclusion
odds* follow from its inclusion probability, every document draws *random
odds*, and the documents with the smallest ratio of the two are taken until
the target is reached.

Longer documents get a higher inclusion probability: it is proportional to
``ln(1 + size)``, scaled so that the words expected equal the words wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetrail.llm.small import broadcast_if_small

BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """``target`` for each row of ``(source, source_size)``, one row per source.

    Sources in code point order, null last, get the weights in turn. Filling
    sources in order of cap per weight, the level at which the rest share what
    is left rises while a source is capped and falls afterwards: its maximum is
    the common level. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    cap = F.col("source_size") * float(max_copies)
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy())
    left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    return (
        weighted.withColumn("level", (total - capped) / left)
        .withColumn("target", F.least(cap, level * F.col("weight")))
        .drop("weight", "level")
    )


def random_odds(key: Sequence[Column], seed: int) -> Column:
    """u / (1 - u) for a number u between 0 and 1 that depends on the key and the seed alone."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return u / (1 - u)


def ranked_by_bucket(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                     weights: Sequence[int] = (5, 2, 1), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """Every document with its source's plan and its rank there, which falls into one of about equally full buckets."""
    sized = docs.drop("source_size", "target", "copies", "taken").withColumn("size", size.cast("long"))
    favour = F.log1p(F.col("size").cast("double"))
    sources = sized.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"), F.sum(F.col("size") * favour).alias("favoured")
    )
    share = F.try_divide("target", "source_size")
    plan = source_targets(sources, weights, max_copies).select(
        F.col("source").alias("__source"), "source_size", "target",
        F.coalesce(F.floor(share), F.lit(0)).alias("__certain"),
        F.coalesce(share - F.floor(share), F.lit(0.0)).alias("__part"),
        F.coalesce(F.try_divide("favoured", "source_size"), F.lit(1.0)).alias("__favour"),
    )
    plan = broadcast_if_small(plan)

    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("__part") * favour / F.col("__favour")))
    # The odds of the source's part as a whole, so that ranks spread over all buckets also if nearly nothing is taken.
    odds = F.greatest(F.lit(1e-9), F.col("__part")) / (1 - F.col("__part"))
    ratio = random_odds([F.col(key), F.col("size")], seed) * (1 - chance) / chance * odds
    return (
        sized.join(plan, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("__rank", ratio / (1 + ratio))
        .withColumn("__bucket", F.floor(F.col("__rank") * BUCKETS).cast("int"))
    )


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: Sequence[int] = (5, 2, 1), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """Every document with how often the mix takes it.

    Adds ``size``, ``source_size``, ``target`` (of the source), ``copies`` (0 to
    ``max_copies``) and ``taken`` (``copies * size``); columns of these names
    are replaced. Null sources form a source. Documents without words have size
    0 and never count. Rows with the same key and size draw alike, so reruns
    agree. An empty table gives an empty one.

    A source may hold any share of all rows: the cut-off is found from sums per
    bucket of the ranking, so rows are only ordered within their bucket.
    """
    ranked = ranked_by_bucket(docs, size, source, key, weights, max_copies, seed)
    buckets = ranked.groupBy("__source", "__bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(
        F.col("__source").alias("__s"), F.col("__bucket").alias("__b"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__before"),
    )
    inside = Window.partitionBy("__source", "__bucket").orderBy("__rank", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.col("__part") * F.col("source_size")
    reached = F.col("__before") + F.sum("size").over(inside) - F.col("size") / 2
    out = (
        ranked.join(broadcast_if_small(before), F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b")))
        .withColumn("copies", (F.col("__certain") + (reached <= wanted).cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return out.drop("__source", "__certain", "__part", "__favour", "__rank", "__bucket", "__s", "__b", "__before")
