"""Removing passages that occur elsewhere, by suffix order and previous factors.

A position repeats if its next ``length`` bytes also start at another position.
In suffix order, positions with equal beginnings are neighbours: the nearest
smaller position before or after one gives its earlier match (its longest
previous factor, here cut at ``length`` bytes). Removing what such matches
cover drops later copies and keeps the first.

The order is only needed where something repeats. Each position is assigned to
the string of ``length / 4`` bytes with the smallest hash within its next ``length``
bytes; equal passages choose equal strings. Neighbouring positions that choose
alike form a *run*. So:

1. Runs whose string occurs once in the corpus hold no repeated position.
2. Runs with equal text throughout repeat from end to end.
3. The others, where a repeated passage begins or ends, are brought together by
   their string, one copy of each text, and put in suffix order.

A string with very many different surroundings (a passage quoted everywhere)
would bring an unbounded group together. Its positions are counted one by one
by a hash of their next ``length`` bytes instead, which Spark aggregates before
it shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.sinks.intermediate import stored

LENGTH = 400
MAX_TOGETHER = 2000
CHUNK_BYTES = 1_000_000

_random = np.random.default_rng(400)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: bytes, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; equal strings of equal length have equal hashes."""
    room = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * _powers(BASE, room)[:len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _powers(INVERSE, room)[starts]
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def string_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position that has as many."""
    n = max(0, len(data) - length + 1)
    return range_hashes(data, slice(n), slice(length, length + n))


def sliding_minimum(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(x) // size) * size, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - size + 1
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, whole, first, last)`` of each run: hashes of its string and of its text, and its positions."""
    anchor_length = max(1, length // 4)
    strings = string_hashes(data, anchor_length)
    width = length - anchor_length + 1
    if len(strings) < width:
        return (np.empty(0, np.int64),) * 4
    chosen = sliding_minimum(strings, width)
    # A run ends where its string leaves the window, even if an equal one follows: text that repeats itself meets itself.
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (strings[:len(chosen) - 1] == chosen[:-1])]))
    last = np.append(first[1:], len(chosen)) - 1
    whole = range_hashes(data, first, last + length) + (last - first).astype(np.uint64)
    return chosen[first].astype(np.int64), whole.astype(np.int64), first, last


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each position by its next ``length`` bytes (zeros past the end); equal strings have equal ranks.

    Ranks of strings twice as long come from pairs of ranks, as in building a suffix array by doubling.
    """
    after = lambda r, k: np.concatenate([r[k:], np.zeros(min(k, len(r)), r.dtype)])
    rank, known = data.astype(np.int32) + 1, 1
    while known < length:
        step = min(known, length - known)
        pair = rank * np.int64(rank.max() + 1) + after(rank, step)
        rank, known = np.unique(pair, return_inverse=True)[1].astype(np.int32) + 1, known + step
    return rank


def repeated_positions(segments: list[bytes], order: np.ndarray, length: int, later_only: bool) -> list[np.ndarray]:
    """Positions of each segment whose next ``length`` bytes also start elsewhere; with ``later_only``, earlier in ``order``.

    ``order`` numbers the segments' places in the corpus: the position of their first byte.
    """
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    rank = suffix_ranks(np.frombuffer(b"".join(segments), np.uint8), length)
    segment = np.repeat(np.arange(len(segments)), sizes)
    at = np.arange(len(rank))
    whole = np.flatnonzero(at + length <= ends[segment])
    place = order[segment[whole]] + (at - (ends - sizes)[segment])[whole]
    by_suffix = np.lexsort((place, rank[whole]))
    r = rank[whole][by_suffix]
    # Equal beginnings lie side by side in order of place: the neighbour before is the previous smaller position.
    earlier = np.concatenate([[False], r[1:] == r[:-1]])[:len(r)]
    found = earlier if later_only else earlier | np.append(earlier[1:], False)[:len(r)]
    hits = np.sort(whole[by_suffix[found]])
    return [hits[np.searchsorted(hits, e - s):np.searchsorted(hits, e)] - (e - s) for s, e in zip(sizes, ends)]


def spans_of(positions: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by ``length`` bytes from each of the sorted positions; touching ones are one."""
    if not len(positions):
        return []
    cut = np.flatnonzero(np.diff(positions) > length)
    return list(zip(positions[np.append(0, cut + 1)].tolist(), (positions[np.append(cut, len(positions) - 1)] + length).tolist()))


def span(start: Column, end: Column) -> Column:
    """A byte range as one whole number, ordered by start: ``start * 2**32 + end``."""
    return F.shiftleft(start.cast("long"), 32) + end


def _rows(columns: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in columns.items()})


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text, spans)`` per document; ``spans`` is an array of byte ranges as ``span`` makes them, which may overlap.

    The ranges cover every ``length``-byte string that also starts elsewhere in
    the corpus: earlier, by key and position, with ``keep_first``; else anywhere.
    In a text that repeats itself with a short period, one period stays.
    Null and short texts have no spans. Keys should be unique whole numbers;
    rows with a null key are treated as one document.
    """
    no_key = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col(key).cast("long"), no_key).alias("key"), F.col(text).alias("text"))

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(as_bytes(whole), length) for whole in batch["text"]]
            if found:
                columns = dict(zip(("anchor", "whole", "first", "last"), map(list, zip(*found))))
                yield _rows({"key": [np.repeat(batch["key"].to_numpy(), [len(r[0]) for r in found])], **columns})

    found = stored(texts.mapInPandas(find_runs, "key long, anchor long, whole long, first int, last int"))
    several = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    live = stored(found.join(several, "anchor", "left_semi"))

    distinct = live.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at"))
    copied = live.join(distinct.filter("n > 1").select("anchor", "whole", "at"), ["anchor", "whole"])
    if keep_first:
        copied = copied.filter(F.struct("key", "first", "last") != F.col("at"))
    copied = copied.select("key", span(F.col("first"), F.col("last") + length).alias("span"))

    different = distinct.groupBy("anchor").agg(F.count("*").alias("texts")).filter("texts > 1")
    edges = distinct.join(different, "anchor").select("at.*", "anchor", (F.col("texts") > MAX_TOGETHER).alias("crowded"))
    names = ["anchor", "first", "last", "crowded"]
    edges = texts.join(edges.groupBy("key").agg(*[F.collect_list(c).alias(c) for c in names]), "key")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, whole, *of in zip(batch["key"], batch["text"], *(batch[c] for c in names)):
                data = as_bytes(whole)
                rows += [(k, anchor, first, data[first:last + length], crowded) for anchor, first, last, crowded in zip(*of)]
            yield pd.DataFrame(rows, columns=["key", "anchor", "first", "segment", "crowded"])

    segments = edges.mapInPandas(cut, "key long, anchor long, first int, segment binary, crowded boolean")

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solved(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["key", "first"])
            # Places far enough apart that positions of different documents never coincide.
            document = np.unique(group["key"], return_inverse=True)[1].astype(np.int64)
            hits = repeated_positions(group["segment"].tolist(), (document << 40) + group["first"].to_numpy(np.int64), length, keep_first)
            rows = [(k, ((f + a) << 32) + f + b) for k, f, h in zip(group["key"].tolist(), group["first"].tolist(), hits) for a, b in spans_of(h, length)]
            return pd.DataFrame(rows, columns=["key", "span"], dtype="int64")

        waiting, size = [], 0
        for batch in batches:
            waiting, size = [*waiting, batch], size + batch["segment"].map(len).sum()
            if size > CHUNK_BYTES:
                group = pd.concat(waiting, ignore_index=True)
                unfinished = group["anchor"] == group["anchor"].iloc[-1]
                if not unfinished.all():
                    yield solved(group[~unfinished])
                    group = group[unfinished]
                waiting, size = [group], group["segment"].map(len).sum()
        if waiting:
            yield solved(pd.concat(waiting, ignore_index=True))

    together = segments.filter("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    ordered = together.mapInPandas(order, "key long, span long")

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, first, segment in zip(batch["key"], batch["first"], batch["segment"]):
                h = string_hashes(segment, length).astype(np.int64)
                yield pd.DataFrame({"string": h, "key": k, "start": np.arange(first, first + len(h))})

    single = segments.filter("crowded").mapInPandas(positions, "string long, key long, start int")
    place = F.struct("key", "start")
    strings = single.groupBy("string").agg(F.min(place).alias("least"), F.max(place).alias("most")).filter("least != most")
    crowded = single.join(strings, "string")
    if keep_first:
        crowded = crowded.filter(place != F.col("least"))
    crowded = crowded.select("key", span(F.col("start"), F.col("start") + length).alias("span"))

    every = copied.union(ordered).union(crowded).groupBy("key").agg(F.collect_set("span").alias("spans"))
    return texts.join(every, "key", "left").select(F.nullif("key", no_key).alias(key), F.col("text").alias(text), "spans")


def merged(spans: np.ndarray | None) -> list[tuple[int, int]]:
    """``(start, end)`` of ranges made by ``span``, sorted, overlapping and touching ones joined; None has none."""
    if spans is None or not len(spans):
        return []
    ordered = np.sort(np.asarray(spans, np.int64))
    start, end = ordered >> 32, np.maximum.accumulate(ordered & 0xFFFFFFFF)
    cut = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.append(0, cut + 1)].tolist(), end[np.append(cut, len(end) - 1)].tolist()))


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside of the merged ranges."""
    ends = [0, *(e for _, e in spans)]
    return b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in spans), len(data)]))


def removal_report(text: Column, spans: Column) -> Column:
    """``(n_bytes, n_removed, n_spans, kept_sha256)`` of a text without its spans."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, found in zip(texts, all_spans):
            data, cuts = as_bytes(whole), merged(found)
            rows.append((len(data), sum(b - a for a, b in cuts), len(cuts), hashlib.sha256(without(data, cuts)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return report(text, spans)


def remaining_text(text: Column, spans: Column) -> Column:
    """A text without its spans; characters cut in two go as well, and null stays null."""
    @F.pandas_udf("string")
    def rest(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without(as_bytes(t), merged(s)).decode("utf-8", "ignore") for t, s in zip(texts, all_spans)], dtype=object)

    return rest(text, spans)
