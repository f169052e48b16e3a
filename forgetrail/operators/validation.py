"""Data checks over the archive: counts of missing, empty, conflicting and out-of-order keys per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.operators.canonical import CANONICAL_COLUMNS, resolve_events
from forgetrail.operators.contributors import CONTRIBUTION_TYPES, repo_registry
from forgetrail.sources.archive import parse_files

REPORT_COLUMNS = ["type", "events", "no_time", "no_actor", "no_repository", "conflicting", "before_creation", "repeated_rows"]


def validate_events(rows: DataFrame) -> DataFrame:
    """One row per event type with counts of each data problem; counts are 0, never null.

    ``rows`` are canonical events with copies left in. They are read twice: to
    count copies while they are removed, and for the creation times of repositories.
    """
    events = rows.groupBy("type", "event_id", "created_at", "actor", "repository", "conflicts").agg(F.count("*").alias("stored_rows"))
    created = repo_registry(rows).select(F.col("repository").alias("place"), F.col("created_at").alias("repo_created_at"))
    # Events without a repository are spread by their id.
    events = events.withColumn("place", F.coalesce("repository", "event_id")).join(created, "place", "left")
    early = F.col("type").isin(*CONTRIBUTION_TYPES) & F.col("repository").isNotNull() & (F.col("repo_created_at") > F.col("created_at"))
    return events.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("created_at").isNull()).alias("no_time"),
        F.count_if(F.col("actor").isNull() | (F.trim("actor") == "")).alias("no_actor"),
        F.count_if(F.col("repository").isNull() & (F.col("type") != "FollowEvent")).alias("no_repository"),
        F.count_if(F.size("conflicts") > 0).alias("conflicting"),
        F.count_if(early).alias("before_creation"),
        (F.sum("stored_rows") - F.count("*")).alias("repeated_rows"),
    )


def compare_load(files: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Per raw archive file, how its documents and the stored events differ.

    Corrupt pieces take part in the join as well, so the files are decoded once.
    ``stored_events`` are distinct canonical events with their ``file_name``.
    """
    fields = F.struct(*CANONICAL_COLUMNS)
    raw = resolve_events(parse_files(files), "is_object").select("event_id", "file_name", "is_object", fields.alias("raw"))
    kept = stored_events.select("event_id", F.col("file_name").alias("stored_file"), fields.alias("stored"))
    document, stored = F.coalesce("is_object", F.lit(False)), F.col("stored").isNotNull()
    counts = raw.join(kept, "event_id", "full").groupBy(F.coalesce("file_name", "stored_file").alias("file_name")).agg(
        F.count_if(document).alias("decoded"),
        F.count_if(~F.col("is_object")).alias("corrupt"),
        F.count_if(document & ~stored).alias("missing"),
        F.count_if(stored & ~document).alias("extra"),
        F.count_if(document & stored & ~F.col("raw").eqNullSafe(F.col("stored"))).alias("differing"),
    )
    return files.select("file_name").join(counts, "file_name", "left").fillna(0)
