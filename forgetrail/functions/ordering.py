"""Ordering helpers: first and last row per group, keep-first de-duplication, leaderboards and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """First and last row of each group in ``order``, as ``first`` and ``last`` structs.

    ``min``/``max`` of a struct led by the order columns: an aggregate with a
    map-side phase, so a large group never gathers in one task.
    """
    s = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.min(s).alias("first"), F.max(s).alias("last"), F.count(F.lit(1)).alias("rows"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order`` (nulls last)."""
    cols = df.columns
    s = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order], F.struct(*[F.col(c) for c in cols]).alias("row"))
    return df.groupBy(*keys).agg(F.min(s).alias("m")).select("m.row.*")


def leaderboard(counts: DataFrame, count: str, login: str = "login", k: int | None = None) -> DataFrame:
    """Sorted by ``count`` descending, ties by ``login``; the top ``k`` when given (a per-partition top-k)."""
    out = counts.orderBy(F.desc(count), F.asc(login))
    return out.limit(k) if k else out


def ordered_slice(df: DataFrame, order: Sequence, offset: int, n: int) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` in ``order`` with their 1-based ``rank``."""
    page = df.orderBy(*order).offset(offset).limit(n)
    # A page holds at most n rows: numbering it in one partition is cheap.
    return page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long"))
