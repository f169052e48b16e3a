"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. A document is the set of its 5-word shingles. Documents with equal sets are
   represented by the one with the smallest key.
2. A MinHash signature estimates the similarity of two sets; representatives
   that agree in a whole band of it are candidates.
3. Candidates are compared batch by batch of their signatures. A pair is dropped
   as soon as the posterior probability that it is similar enough falls under
   the chosen miss probability; the others are compared on their full sets,
   unless they are connected already. Only links that connect something leave
   the task.

Pairs are not listed. First every document meets one centre of each of its
bands, a few times with other centres, which connects most groups at a cost that
grows with their size. Bands whose documents are connected by then are done. The
documents of the others meet all that share a band with them, except within the
largest connected part. Both steps deal documents out in blocks of bounded size,
so no task holds a whole large group, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.components import connected_components
from forgetrail.llm.small import broadcast_if_small
from forgetrail.sinks.intermediate import stored

SHINGLE = 5
BANDS, ROWS = 24, 6
BATCH = 24
BLOCK = 512
CENTRE_TURNS = 2
MISS = 1e-4

MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_FACTORS = _random.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles, A-Z in lower case; of all words if there are fewer than five."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(tokens, object), categorize=False)
    size = min(SHINGLE, len(h))
    s = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        s = s * MIX + h[k:len(h) - size + 1 + k]
    return np.unique(mixed(s))


def signature(s: np.ndarray) -> np.ndarray:
    """The least 32-bit hash of the set under each hash function."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(s), 2048):
        least = np.minimum(least, (s[i:i + 2048, None] * FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest agreeing hashes with which a pair stays.

    With m of n hashes agreeing, the similarity has a Beta(m + 1, n - m + 1)
    distribution; the pair goes if its part above ``similarity`` is under ``miss``.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, len(FACTORS) + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= similarity].sum() >= miss * density.sum():
                break
        out.append(m)
    return tuple(out)


def links_between(
    keys: list, components: list, sets: list[np.ndarray], signatures: np.ndarray, left: int, similarity: float
) -> Iterator[tuple]:
    """Links that connect documents of different components.

    Each document before ``left`` meets the later ones, or all meet each other if ``left`` is all.
    """
    first: dict = {}
    parent = [first.setdefault(c, i) for i, c in enumerate(components)]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    sizes = np.array([len(s) for s in sets])
    for i in range(left):
        others = np.arange(i + 1 if left == len(keys) else left, len(keys))
        others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]) - 1e-9]
        agree = np.zeros(len(others), np.int64)
        for n, least in enumerate(least_matches(similarity, MISS)):
            part = slice(n * BATCH, (n + 1) * BATCH)
            agree += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, agree = others[agree >= least], agree[agree >= least]
        for j in others[np.argsort(-agree, kind="stable")].tolist():
            if root(i) == root(j):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                parent[root(j)] = root(i)
                yield keys[i], keys[j]


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"], batch["text"]):
            s = shingles(text)
            bands = (signature(s).astype(np.uint64).reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * MIX
            same = f"{len(s)}-{int(s.sum()):x}-{int(mixed(s).sum()):x}" if len(s) else None
            rows.append((key, len(s), same, mixed(bands).astype(np.int64) if len(s) else []))
        yield pd.DataFrame(rows, columns=["key", "n_shingles", "same", "bands"])


def _unfinished(members: DataFrame) -> DataFrame:
    """Rows of the bands whose documents aren't all connected yet."""
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(bands.filter("low < high").select("band"), "band", "left_semi")


def _around_centres(members: DataFrame, turn: int) -> DataFrame:
    """Deal out each band's documents to be compared with one of them, another one each turn.

    Block 0 of a group is the centre, which goes along with every block of the others.
    """
    order = F.xxhash64("key", F.lit(turn))
    centres = members.groupBy("band").agg(F.min_by(F.struct("key", "component"), F.struct(order, "key")).alias("centre"))
    met = stored(
        members.join(centres, "band").filter("component != centre.component")
        .select("key", "component", F.col("centre.key").alias("cluster"), F.col("centre.component").alias("of_centre")).distinct()
    )
    sizes = met.groupBy("cluster", "of_centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    others = met.join(sizes.drop("of_centre"), "cluster").withColumn("block", 1 + F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    others = others.select("key", "component", "cluster", "block", F.lit(0).alias("i"), F.col("block").alias("j"))
    return others.union(sizes.select(
        F.col("cluster").alias("key"), F.col("of_centre").alias("component"), "cluster", F.lit(0).alias("block"),
        F.lit(0).alias("i"), F.explode(F.sequence(F.lit(1), "blocks")).alias("j"),
    ))


def _all_pairs(members: DataFrame) -> DataFrame:
    """Deal out all documents that are joined by bands in pairs of blocks, but none within a cluster's largest component.

    That component's blocks come last and only meet the blocks before them.
    """
    centres = members.groupBy("band").agg(F.min("key").alias("centre"))
    clusters = connected_components(members.join(centres, "band").select(F.col("key").alias("a"), F.col("centre").alias("b")))
    keys = members.select("key", "component").distinct().join(clusters.toDF("key", "cluster"), "key", "left")
    keys = stored(keys.withColumn("cluster", F.coalesce("cluster", "key")))

    sizes = keys.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest"))
    large, blocks = F.col("all") > BLOCK, lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select(
        "cluster", F.when(large, F.col("largest.component")).alias("apart"),
        F.when(large, blocks(F.col("all") - F.col("largest.n"))).otherwise(1).alias("before"),
        F.when(large, blocks(F.col("largest.n"))).otherwise(0).alias("behind"),
    )
    place, is_apart = F.xxhash64("key"), F.col("component").eqNullSafe(F.col("apart"))
    block = F.when(is_apart, F.col("before") + F.pmod(place, F.greatest("behind", F.lit(1)))).otherwise(F.pmod(place, "before"))
    met = F.sequence(F.lit(0), F.when(is_apart, F.col("before")).otherwise(F.col("before") + F.col("behind")) - 1)
    dealt = keys.join(sizes, "cluster").select("key", "component", "cluster", block.cast("int").alias("block"), F.explode(met).alias("other"))
    return dealt.select("key", "component", "cluster", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` per document: the smallest key it is linked to, directly or through others.

    Documents are linked if their sets have a Jaccard similarity of at least
    ``similarity``. Null texts and texts without words have no shingles and no
    links. Keys should be unique whole numbers; rows with equal keys count as
    linked, and a row with a null key has a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = stored(texts.mapInPandas(_sketches, "key long, n_shingles long, same string, bands array<long>"))
    copies = sketches.filter("same is not null and key is not null").groupBy("same").agg(F.min("key").alias("first"), F.min_by("bands", "key").alias("bands"))
    copies = stored(copies)

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "key"])
        sets = [shingles(text) for text in group["text"]]
        left = int((group["block"] == group["i"]).sum())
        signatures = np.array([signature(s) for s in sets])
        found = links_between(group["key"].tolist(), group["component"].tolist(), sets, signatures, left, similarity)
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    banded = copies.select(F.col("first").alias("key"), F.explode("bands").alias("band"), F.col("first").alias("component"))
    members, links = stored(_unfinished(banded)), None
    for turn in range(CENTRE_TURNS + 1):
        dealt = _around_centres(members, turn) if turn < CENTRE_TURNS else _all_pairs(members)
        found = texts.join(broadcast_if_small(dealt), "key").groupBy("cluster", "i", "j").applyInPandas(verify, "a long, b long")
        links = stored(found if links is None else links.union(found))
        linked = connected_components(links)
        if turn < CENTRE_TURNS:
            now = members.drop("component").join(linked.toDF("key", "component"), "key", "left")
            members = stored(_unfinished(now.withColumn("component", F.coalesce("component", "key"))))
    first = copies.select("same", "first").join(linked, F.col("first") == F.col("node"), "left")
    first = first.select("same", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(first, "same", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")
    )
