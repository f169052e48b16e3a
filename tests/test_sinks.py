"""Round trips through the sinks: CSV exports, per-user JSON and GEXF documents."""

from __future__ import annotations

import datetime as dt
import glob
import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from forgetrail.sinks import writers


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a;b", 1, None), ('q"uote', None, dt.datetime(2013, 1, 1, 5))], "s string, n long, t timestamp")
    out = str(tmp_path / "csv")
    writers.write_csv(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert text.splitlines()[0] == '"s";"n";"t"'
    back = spark.read.csv(out, sep=";", header=True, nullValue="None", quote='"', escape="\\").orderBy("s")
    assert [tuple(r) for r in back.collect()] == [("a;b", "1", None), ('q"uote', None, "2013-01-01 05:00:00")]


def test_keyed_json(spark, tmp_path):
    df = spark.createDataFrame([("ann", "py", 2), ("ann", "js", 1), ("bob", "", 3)], "actor string, extension string, files long")
    out = str(tmp_path / "json")
    writers.write_keyed_json(writers.keyed_json(df, "actor", "extension", "files"), out)
    rows = [json.loads(line) for p in glob.glob(f"{out}/part-*") for line in open(p)]
    assert {r["actor"]: r["value"] for r in rows} == {"ann": {"js": 1, "py": 2}, "bob": {"": 3}}


def test_gexf_document(spark, tmp_path):
    edges = spark.createDataFrame([("u:a&b", "r:o/<n>", dt.datetime(2013, 1, 1)), ("u:c", "r:o/<n>", None)],
                                  "src string, dst string, start timestamp")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct().withColumn(
        "kind", F.when(F.col("id").startswith("u:"), "user").otherwise("repository"))
    out = str(tmp_path / "gexf")
    writers.write_gexf(nodes, edges, out, directed=False, node_kind="kind")
    doc = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    root = ET.fromstring(doc)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    assert root.find("g:graph", ns).get("defaultedgetype") == "undirected"
    assert {n.get("id") for n in root.iter("{http://www.gexf.net/1.2draft}node")} == {"u:a&b", "u:c", "r:o/<n>"}
    assert len(list(root.iter("{http://www.gexf.net/1.2draft}edge"))) == 2


def test_csv_per_key_writes_one_file_per_key(spark, tmp_path):
    df = spark.range(0, 300).select((F.col("id") % 3).cast("string").alias("repository"), F.col("id").alias("issue")).repartition(7)
    out = str(tmp_path / "per_key")
    writers.write_csv_per_key(df, out, ["repository"])
    dirs = sorted(glob.glob(f"{out}/repository=*"))
    assert [d.rsplit("=", 1)[1] for d in dirs] == ["0", "1", "2"]
    for d in dirs:
        parts = glob.glob(f"{d}/part-*")
        assert len(parts) == 1
        lines = open(parts[0], encoding="utf-8").read().splitlines()
        assert lines[0] == '"issue"' and len(lines) == 101
