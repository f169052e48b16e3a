"""Readers for delimited and keyed-JSON files, with explicit schemas (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.functions.columns import parse_time
from forgetrail.sources.tables import use_utc

TRACKED_SCHEMA = "repository_owner string, repository_url string, repository_name string"
EXTRACT_COLUMNS = (
    "extract", "created_at", "actor", "actor_login", "actor_attributes_login", "repository_url", "repo_url",
    "payload_repository_url", "head_repo_url", "payload_actor", "payload_member", "payload_member_login", "payload_object",
    "payload_ref_type", "target_login", "target_followers", "target_repos", "payload_target_login",
    "payload_target_followers", "payload_target_repos",
)


def read_tracked_repos(spark: SparkSession, path: str) -> DataFrame:
    """Tracked-repository lists: ``;`` CSV, columns by position, the header row skipped."""
    return spark.read.csv(path, sep=";", header=True, schema=TRACKED_SCHEMA, enforceSchema=True)


def read_extract(spark: SparkSession, path: str, kind: str, parse_dates: bool = False) -> DataFrame:
    """A flat ``,`` extract of one event kind: every column a string, empty as null, malformed rows dropped.

    With ``parse_dates`` ``created_at`` is a timestamp, null where it is no date.

    Column names written with dots (``actor.login``) are renamed with underscores,
    and columns the file lacks are added as null, so every kind has the same layout.
    """
    df = spark.read.option("columnPruning", "false").csv(path, header=True, escape='"', mode="DROPMALFORMED", inferSchema=False)
    df = df.toDF(*[c.replace(".", "_") for c in df.columns])
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in EXTRACT_COLUMNS if c != "extract"]
    rows = df.select(F.lit(kind).alias("extract"), *cols)
    return rows.withColumn("created_at", parse_time("created_at")) if parse_dates else rows


def read_export(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Read an exported CSV back with its schema; the text ``None`` is null."""
    use_utc(spark)
    return spark.read.csv(path, sep=sep, header=True, schema=schema, nullValue="None", quote='"', escape="\\")


def read_keyed_json(spark: SparkSession, path: str, value_schema: str, whole_file: bool = False) -> DataFrame:
    """``{key: value}`` JSON objects, one per line, as ``(key, value)`` rows; empty values skipped.

    With ``whole_file`` each file is one object, which may span lines.
    """
    docs = spark.read.text(path, wholetext=whole_file)
    m = F.from_json(F.col("value"), f"map<string, {value_schema}>")
    return docs.select(F.explode(m).alias("key", "value")).filter(F.col("value").isNotNull())
