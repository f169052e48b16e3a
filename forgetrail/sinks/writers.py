"""Sinks: partitioned tables, CSV exports, per-user JSON maps and GEXF graph files.

Every writer is a distributed write. None of them gathers a result on the
driver or forces it into one task: a "single" document such as a GEXF graph
is written as ordered part files that concatenate into the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet, optionally partitioned (for later partition pruning)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _text_columns(df: DataFrame) -> DataFrame:
    """Arrays become ``[a, b]`` text, timestamps ISO text, everything else its string form."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f"`{f.name}`")
        if t.startswith("array") or t.startswith("struct") or t.startswith("map"):
            c = F.to_json(c)
        elif t == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def _csv_writer(df: DataFrame, sep: str, quote_all: bool, null_value: str, header: bool, line_sep: str, mode: str):
    # With an empty null marker, empty strings are written quoted so the two stay distinguishable.
    return (
        _text_columns(df).write.mode(mode)
        .option("sep", sep).option("header", header).option("quoteAll", quote_all)
        .option("nullValue", null_value).option("emptyValue", "" if null_value else '""')
        .option("lineSep", line_sep).option("encoding", "UTF-8")
    )


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    quote_all: bool = True,
    null_value: str = "None",
    header: bool = True,
    line_sep: str = "\r\n",
    mode: str = "errorifexists",
) -> None:
    """Delimited text export, UTF-8, every field quoted by default, with a correct header."""
    _csv_writer(df, sep, quote_all, null_value, header, line_sep, mode).csv(path)


def write_plain_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated export with minimal quoting and empty nulls."""
    write_csv(df, path, sep=",", quote_all=False, null_value="", line_sep="\n", mode=mode)


def write_csv_per_key(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    sep: str = ";",
    quote_all: bool = True,
    null_value: str = "None",
    line_sep: str = "\r\n",
    mode: str = "errorifexists",
) -> None:
    """A folder of CSV files per key value (``key=value``, with header).

    Rows of a key are brought together first, so most keys get one file; Spark
    splits a key that is too large for one task.
    """
    key = list(key)
    _csv_writer(df.hint("rebalance", *key), sep, quote_all, null_value, True, line_sep, mode).partitionBy(*key).csv(path)


def keyed_json(df: DataFrame, key: str, map_key: str, map_value: str) -> DataFrame:
    """One row per ``key`` holding a ``{map_key: map_value}`` object, ready for one JSON object per line."""
    return df.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(map_key).cast("string"), F.col(map_value))))).alias("value")
    )


def write_keyed_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line (per user)."""
    df.write.mode(mode).json(path)


def xml_escape(c: Column) -> Column:
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def _attr(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f' {name}="'), xml_escape(value.cast("string")), F.lit('"'))).otherwise(F.lit(""))


def gexf_lines(nodes: DataFrame, edges: DataFrame, directed: bool, node_kind: str | None = None, documents: DataFrame | None = None) -> DataFrame:
    """GEXF 1.2 document lines ``(section, sort_key, line)`` for a dynamic graph, or for one graph per row of ``documents``.

    ``nodes`` has ``id`` (and optionally ``start`` and a kind column); ``edges``
    has ``src``, ``dst`` and ``start``. Times are written as ISO text. The column
    of ``documents`` tells which one a node, an edge and a line belong to.
    """
    of = documents.columns if documents is not None else []
    kind = "directed" if directed else "undirected"
    header = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
        f'<graph mode="dynamic" defaultedgetype="{kind}" timeformat="dateTime">',
    ]
    if node_kind:
        header += ['<attributes class="node">', '<attribute id="kind" title="kind" type="string"/>', '</attributes>']
    header.append("<nodes>")
    middle = ["</nodes>", "<edges>"]
    footer = ["</edges>", "</graph>", "</gexf>"]
    start = F.col("start") if "start" in nodes.columns else F.lit(None).cast("timestamp")
    body = F.lit("/>")
    if node_kind:
        body = F.concat(F.lit('><attvalues><attvalue for="kind" value="'), xml_escape(F.col(node_kind)), F.lit('"/></attvalues></node>'))
    node_lines = nodes.select(
        *of, F.lit(1).alias("section"), F.col("id").alias("sort_key"),
        F.concat(F.lit("<node"), _attr("id", F.col("id")), _attr("label", F.col("id")), _attr("start", _iso(start)), body).alias("line"),
    )
    edge_lines = edges.select(
        *of, F.lit(3).alias("section"), F.concat_ws("\u0001", "src", "dst", F.coalesce(_iso(F.col("start")), F.lit(""))).alias("sort_key"),
        F.concat(F.lit("<edge"), _attr("source", F.col("src")), _attr("target", F.col("dst")), _attr("start", _iso(F.col("start"))), F.lit("/>")).alias("line"),
    )
    frame = [F.struct(F.lit(section).alias("section"), F.lit(f"{i:04d}").alias("sort_key"), F.lit(line).alias("line"))
             for section, lines in ((0, header), (2, middle), (4, footer)) for i, line in enumerate(lines)]
    each = documents if documents is not None else edges.sparkSession.range(1).select()
    fixed = each.select(*of, F.inline(F.array(*frame)))
    return fixed.unionByName(node_lines).unionByName(edge_lines)


def write_gexf(nodes: DataFrame, edges: DataFrame, path: str, directed: bool, node_kind: str | None = None) -> None:
    """Write a GEXF document as globally ordered text parts; concatenated in name order they form one file."""
    lines = gexf_lines(nodes, edges, directed, node_kind)
    lines.orderBy("section", "sort_key").select("line").write.mode("errorifexists").text(path)


def ordered_documents(lines: DataFrame, document: str) -> DataFrame:
    """Lines of many documents in order: written by ``document``, the parts of each folder concatenate in name order."""
    return lines.orderBy(document, "section", "sort_key").select(document, F.col("line").alias("value"))


def write_gexf_series(nodes: DataFrame, edges: DataFrame, documents: DataFrame, path: str, directed: bool, node_kind: str | None = None) -> None:
    """Write one complete GEXF document per row of ``documents``, all at once, each in its own folder under ``path``."""
    lines = gexf_lines(nodes, edges, directed, node_kind, documents)
    ordered_documents(lines, documents.columns[0]).write.mode("errorifexists").partitionBy(*documents.columns).text(path)
