"""Shared inputs of the jobs: stored tables and the canonical events derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.operators.canonical import CANONICAL_COLUMNS, CARRIED_COLUMNS, canonical_events, resolve_events
from forgetrail.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _of_types(events: DataFrame, types: Sequence[str]) -> DataFrame:
    return events.filter(F.col("type").isin(*types)) if types else events


def events(spark: SparkSession, root: str, *types: str, columns: Sequence[str] = (*CANONICAL_COLUMNS, *CARRIED_COLUMNS)) -> DataFrame:
    """Distinct canonical events of the stored archive, optionally of some types only.

    Name the ``columns`` a job reads: removing copies then shuffles only those.
    """
    return _of_types(canonical_events(table(spark, root, "archive_events"), columns), types)


def events_with_copies(spark: SparkSession, root: str, *types: str) -> DataFrame:
    """Canonical events with repeated rows left in, for jobs that take minima, maxima or distinct values; needs no shuffle."""
    return _of_types(resolve_events(table(spark, root, "archive_events")), types)
