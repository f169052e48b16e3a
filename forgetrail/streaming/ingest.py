"""Streaming ingest: decode archive files as they arrive, and keep first contributions current.

Both jobs are Structured Streaming queries over a file source. Progress lives
in the query's checkpoint, so a restarted job resumes after the last
committed batch. Archive ingest writes through Spark's Parquet file sink,
whose metadata log makes each batch visible exactly once: files of a batch
that failed before its commit are never read, so a replay neither loses nor
doubles rows and nothing has to be deleted. First contributions are merged into
a table in buckets, of which a batch replaces those that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgetrail.operators.canonical import resolve_events, with_partition_columns
from forgetrail.operators.contributors import first_contributions
from forgetrail.sinks.parts import PartTable
from forgetrail.sources.archive import decode_archive_files, file_hour


def archive_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving archive files as ``(file_name, content)``; one file is one row.

    The file name comes from a ``file_name=`` folder when files land that way,
    else from the file itself.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing)
    name = F.col("file_name") if "file_name" in stream.columns else F.col("_metadata.file_name")
    return stream.select(name.alias("file_name"), F.col("value").alias("content"))


RECORD_EVENT = "event"
RECORD_QUARANTINE = "quarantine"


def decoded_records(files: DataFrame) -> DataFrame:
    """Decoded events and quarantined pieces of arriving files, as one stream of records.

    ``record`` tells them apart; event columns are null on quarantine rows and
    ``position``/``text`` are null on event rows. Every file is decoded on its
    own, so no state is kept between batches.
    """
    raw, bad = decode_archive_files(files)
    events = with_partition_columns(resolve_events(raw).withColumn("file_hour", file_hour(F.col("file_name"))))
    events = events.select(
        F.lit(RECORD_EVENT).alias("record"), *[c for c in events.columns],
        F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("text"),
    )
    quarantine = bad.select(
        F.lit(RECORD_QUARANTINE).alias("record"), "file_name", "position", "text",
    )
    return events.unionByName(quarantine, allowMissingColumns=True)


def start_archive_ingest(files: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query into the Parquet file sink at ``out``, partitioned by record kind, type and month."""
    writer = (
        decoded_records(files).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .partitionBy("record", "type", "month").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_events(spark: SparkSession, out: str) -> DataFrame:
    """The canonical events committed so far by the ingest query (one row per event id)."""
    rows = spark.read.parquet(out).filter(F.col("record") == RECORD_EVENT)
    return rows.drop("record", "position", "text")


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).filter(F.col("record") == RECORD_QUARANTINE).select("file_name", "position", "text")


def archive_event_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored archive rows arriving as Parquet files, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


CONTRIBUTION_STATE = "repository string, actor string, first_at timestamp"
STATE_BUCKETS = 64


def upsert_contributions(batch: DataFrame, batch_id: int, state: str, buckets: int = STATE_BUCKETS) -> None:
    """Merge the first contributions of one batch into the state table, once per batch.

    The state lies in buckets by repository and actor. Only buckets that the
    batch touches are read and written again. ``min`` is commutative and
    idempotent, so repeated and late rows can't change what is merged.
    ``buckets`` must stay the same for the life of a state.
    """
    table = PartTable(batch.sparkSession, state, CONTRIBUTION_STATE)
    if batch_id in table.versions():
        return
    bucket = F.pmod(F.xxhash64("repository", "actor"), F.lit(buckets)).cast("int").alias("part")
    found = first_contributions(resolve_events(batch)).persist()
    touched = [r["part"] for r in found.select(bucket).distinct().collect()]
    merged = table.read(touched).unionByName(found).groupBy("repository", "actor").agg(F.min("first_at").alias("first_at"))
    table.replace(merged.select("*", bucket).repartition("part"), batch_id)
    found.unpersist()


def start_incremental_first_contributions(events: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that merges each batch's first contributions into the table at ``state``."""
    writer = events.writeStream.foreachBatch(lambda df, bid: upsert_contributions(df, bid, state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_contributions_state(spark: SparkSession, state: str) -> DataFrame:
    """First contributions over all batches so far: one row per repository and actor."""
    return PartTable(spark, state, CONTRIBUTION_STATE).read()
