"""Readers for delimited and keyed-JSON files, and the ordering helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgetrail.functions import ordering
from forgetrail.sources import files


def test_tracked_repos_csv(spark, tmp_path):
    p = tmp_path / "tracked.csv"
    p.write_text("owner;url;name\nann;https://codehub.example/ann/x;x\nbob ;http://codehub.example/bob/y/;y\n")
    rows = [tuple(r) for r in files.read_tracked_repos(spark, str(p)).collect()]
    assert rows == [("ann", "https://codehub.example/ann/x", "x"), ("bob ", "http://codehub.example/bob/y/", "y")]


def test_extract_csv(spark, tmp_path):
    p = tmp_path / "pushes.csv"
    p.write_text('created_at,actor.login,repo.url\n2013-01-01T00:00:00Z,ann,https://codehub.example/o/n\n"2013-01-02T00:00:00Z",,"o/n"\n')
    df = files.read_extract(spark, str(p), "pushes")
    assert df.columns[0] == "extract" and "actor_login" in df.columns and "payload_member" in df.columns
    rows = df.select("extract", "actor_login", "repo_url").collect()
    assert [tuple(r) for r in rows] == [("pushes", "ann", "https://codehub.example/o/n"), ("pushes", None, "o/n")]


def test_export_and_keyed_json(spark, tmp_path):
    p = tmp_path / "export.csv"
    p.write_text('"issue";"status";"opened_by"\n"1";"closed";"None"\n')
    r = files.read_export(spark, str(p), "issue long, status string, opened_by string").collect()[0]
    assert tuple(r) == (1, "closed", None)
    j = tmp_path / "hours.json"
    j.write_text('{"ann": {"peak": 3}, "bob": null}')
    rows = files.read_keyed_json(spark, str(j), "struct<peak:int>").collect()
    assert [(x["key"], x["value"]["peak"]) for x in rows] == [("ann", 3)]


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 2, "w")], "k string, t int, v string")
    fl = {r["k"]: (r["first"]["v"], r["last"]["v"]) for r in ordering.first_last(df, ["k"], ["t"], ["v"]).collect()}
    assert fl == {"a": ("y", "x"), "b": ("z", "w")}
    kf = {r["k"]: r["v"] for r in ordering.keep_first(df, ["k"], ["t"]).collect()}
    assert kf == {"a": "y", "b": "w"}
    counts = spark.createDataFrame([("bob", 2), ("ann", 2), ("cat", 5)], "login string, n long")
    assert [r["login"] for r in ordering.leaderboard(counts, "n", k=2).collect()] == ["cat", "ann"]
    page = ordering.ordered_slice(df, [F.col("v")], 1, 2).collect()
    assert [(r["rank"], r["v"]) for r in page] == [(2, "x"), (3, "y")]


def test_read_source(spark, tmp_path):
    import pytest

    from forgetrail.sources.tables import read_source

    spark.createDataFrame([(1,)], "id long").createOrReplaceTempView("sample_ids")
    assert read_source(spark, "sample_ids").count() == 1
    assert read_source(spark, "no_such_table", required=False) is None
    with pytest.raises(LookupError):
        read_source(spark, "no_such_table")
    assert read_source(spark, str(tmp_path / "missing"), required=False) is None
