"""Session settings the jobs are designed for.

The jobs never hand-schedule joins or partitions; they rely on adaptive
query execution to size shuffles, split skewed join partitions and turn joins
with a measured-small side into broadcasts. ``session_conf`` returns those
settings, with the shuffle width sized from the input volume so each shuffle
partition stays near ``target_partition_bytes``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle width: enough partitions for the input at the target size, and at least two per core."""
    return max(2 * cores, -(-input_bytes // target_partition_bytes))


def session_conf(input_bytes: int, cores: int) -> dict[str, str]:
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.csv.parser.columnPruning.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str, input_bytes: int, cores: int, master: str | None = None) -> SparkSession:
    """A session with ``session_conf`` applied; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in session_conf(input_bytes, cores).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
