"""Archive ingest jobs: decode raw hourly files, quarantine corrupt pieces, write the canonical table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.operators.canonical import CANONICAL_COLUMNS, resolve_events
from forgetrail.operators.validation import compare_load
from forgetrail.sinks.intermediate import stored
from forgetrail.sinks.writers import write_table
from forgetrail.sources import archive
from forgetrail.plans.common import events, events_with_copies, table


def archive_load(spark: SparkSession, root: str) -> DataFrame:
    """Canonical events decoded from the stored raw archive files."""
    return archive.archive_events_from_files(table(spark, root, "archive_files")).select(*CANONICAL_COLUMNS)


def run_archive_load(spark: SparkSession, root: str, out: str) -> None:
    """The full ingest job: events by type and month, the quarantine, and corrupt counts per file.

    The files are decoded once, into an intermediate table that both results are read from.
    """
    raw, quarantine = archive.split_parsed(stored(archive.parse_files(table(spark, root, "archive_files"))))
    archive.write_canonical(resolve_events(raw).withColumn("file_hour", archive.file_hour(F.col("file_name"))), f"{out}/events")
    write_table(quarantine, f"{out}/quarantine")
    write_table(archive.corrupt_counts(spark.read.parquet(f"{out}/quarantine")), f"{out}/corrupt_counts")


def archive_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check of a finished load: per raw file, events that the stored table lacks, holds differently or holds without a document."""
    return compare_load(table(spark, root, "archive_files"), events(spark, root, columns=[*CANONICAL_COLUMNS, "file_name"]))


def write_missing_events(spark: SparkSession, root: str, out: str) -> None:
    """The decoded events that the stored table lacks, for loading them again."""
    loaded = events_with_copies(spark, root).select("event_id")
    write_table(archive_load(spark, root).join(loaded, "event_id", "left_anti").select(*CANONICAL_COLUMNS), out)
