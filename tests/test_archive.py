"""Archive decoding: document splitting, quarantine, and agreement with the stored events."""

from __future__ import annotations

from pyspark.sql import functions as F
from forgetrail.plans import activity, archive


def test_write_canonical_partitions(spark, sf001, tmp_path):
    out = str(tmp_path / "events")
    archive.run_archive_load(spark, sf001, out)
    written = spark.read.parquet(f"{out}/events")
    assert {"type", "month", "missing", "file_hour"} <= set(written.columns)
    assert written.count() == archive.archive_load(spark, sf001).count()
    q = spark.read.parquet(f"{out}/quarantine")
    counts = spark.read.parquet(f"{out}/corrupt_counts")
    assert q.count() == counts.agg(F.sum("corrupt_pieces")).collect()[0][0]


def test_audit_adds_up_to_the_stored_events(spark, odd_root, tmp_path):
    report = archive.archive_load_audit(spark, odd_root)
    stored = activity.canonical_events(spark, odd_root).groupBy(F.substring_index("event_id", "#", 1).alias("file_name")).count()
    both = report.join(stored, "file_name", "left").fillna(0)
    assert both.count() == spark.read.parquet(f"{odd_root}/archive_files.parquet").count()
    assert both.filter("decoded - missing + extra != count").count() == 0
    archive.write_missing_events(spark, odd_root, str(tmp_path / "missing"))
    assert spark.read.parquet(str(tmp_path / "missing")).count() == report.agg(F.sum("missing")).first()[0]
