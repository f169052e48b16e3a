"""Readers for the stored tables the jobs start from.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Parquet
carries its own schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "archive_events", "archive_files", "tracked_repos", "issue_labels", "issue_pages", "api_responses",
    "csv_extracts", "projects", "repo_sample", "project_stars", "dev_averages",
)


def use_utc(spark: SparkSession) -> None:
    """Jobs report instants and calendar months in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table under ``root``; filters and projections reach the Parquet reader."""
    use_utc(spark)
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        raise FileNotFoundError(f"table {name!r} not found under {root}") from err


def read_source(spark: SparkSession, source: str, required: bool = True, jdbc: dict | None = None) -> DataFrame | None:
    """Scan a catalog table, a JDBC table or a Parquet path, checking first that it exists.

    ``source`` is a catalog table name, or with ``jdbc`` (``url`` plus driver
    properties) a table in that database, or else a path. A missing source
    raises when ``required``, and gives ``None`` otherwise.
    """
    use_utc(spark)
    if jdbc is not None:
        props = {k: v for k, v in jdbc.items() if k != "url"}
        return spark.read.jdbc(jdbc["url"], source, properties=props)
    if "/" not in source:
        if spark.catalog.tableExists(source):
            return spark.table(source)
        if required:
            raise LookupError(f"table {source!r} does not exist")
        return None
    try:
        return spark.read.parquet(source)
    except AnalysisException as err:
        if required:
            raise FileNotFoundError(source) from err
        return None
