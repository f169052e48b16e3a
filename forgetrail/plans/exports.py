"""Export jobs: run a query and write its result where and how its consumers read it.

Each function takes the folder of stored tables and an output folder. Writes
are distributed (one part file per task); "one file" documents such as GEXF
graphs are ordered part files that concatenate into the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.operators import graphs as graph_ops
from forgetrail.operators.canonical import CANONICAL_COLUMNS, CARRIED_COLUMNS
from forgetrail.operators.extracts import NORMALIZERS
from forgetrail.plans import activity, archive, enrichment, extracts, graphs, issues
from forgetrail.plans.common import events, table
from forgetrail.sinks import writers
from forgetrail.sources.archive import write_canonical
from forgetrail.sources.tables import read_source


def export_canonical_events(spark: SparkSession, root: str, out: str) -> None:
    """The canonical table, partitioned by type and month, rows with missing keys flagged in ``missing``.

    The carried columns (url, repository snapshot, page fields) are kept, so
    every operator on canonical events can read this table.
    """
    write_canonical(events(spark, root).select(*CANONICAL_COLUMNS, *CARRIED_COLUMNS), out)


def export_issue_lifecycles(spark: SparkSession, root: str, out: str) -> None:
    """One semicolon CSV (with header) per repository, written by the tasks that hold that repository."""
    df = issues.issue_lifecycle(spark, root).withColumn("repository", F.concat_ws("/", "repository_owner", "repository_name"))
    writers.write_csv_per_key(df, out, ["repository"])


def export_issue_lifecycles_enriched(spark: SparkSession, root: str, out: str) -> None:
    """The survival-analysis input: semicolon CSV, every field quoted, null as ``None``, with header."""
    writers.write_csv(issues.issue_lifecycle_enriched(spark, root), out)


def export_push_log(spark: SparkSession, root: str, out: str) -> None:
    writers.write_csv(activity.push_log(spark, root), out)


def export_stargazer_series(spark: SparkSession, root: str, out: str) -> None:
    writers.write_csv(activity.stargazer_series(spark, root), out)


def export_issue_label_rows(spark: SparkSession, root: str, out: str) -> None:
    writers.write_csv(enrichment.issue_label_rows(spark, root), out)


def export_tracked_collections(spark: SparkSession, root: str, out: str) -> None:
    """One table per collection (issues, pushes, stargazing)."""
    writers.write_table(activity.tracked_events_import(spark, root), out, partition_by=["collection"])


def export_contributor_growth(spark: SparkSession, root: str, out: str) -> None:
    writers.write_csv(activity.contributor_growth(spark, root), out)


def export_normalized_extracts(spark: SparkSession, root: str, out: str) -> None:
    """Every extract kind normalised and saved as comma CSV with minimal quoting, one folder per kind."""
    df = table(spark, root, "csv_extracts")
    for kind, normalize in NORMALIZERS.items():
        writers.write_plain_csv(normalize(df), f"{out}/{kind}")


def export_extract_creation_join(spark: SparkSession, root: str, out: str) -> None:
    """Joined rows saved as CSV, one folder per extract kind."""
    df = extracts.extract_creation_join(spark, root)
    writers.write_csv_per_key(df, out, ["extract"], sep=",", quote_all=False, null_value="", line_sep="\n")


def export_developer_attributes(spark: SparkSession, root: str, out: str) -> None:
    """The attribute table, hash-partitioned and sorted by login so lookups by login read one file."""
    df = activity.developer_attributes(spark, root)
    df.repartition("login").sortWithinPartitions("login").write.mode("errorifexists").parquet(out)


def export_developer_skills(spark: SparkSession, root: str, out: str) -> None:
    """One JSON object per user mapping file extension to files changed."""
    writers.write_keyed_json(writers.keyed_json(enrichment.developer_skills(spark, root), "actor", "extension", "files"), out)


def export_working_hours(spark: SparkSession, root: str, out: str) -> None:
    """One JSON object per user with peak hour and time zone, and the same rows as CSV."""
    df = enrichment.working_hours(spark, root)
    df.write.mode("errorifexists").json(f"{out}/json")
    writers.write_csv(df, f"{out}/csv")


def export_commit_hours(spark: SparkSession, root: str, out: str) -> None:
    enrichment.commit_hours(spark, root).write.mode("errorifexists").json(out)


def export_repo_languages(spark: SparkSession, root: str, out: str) -> None:
    """The language table and the ids whose lookups failed."""
    writers.write_table(enrichment.repo_languages(spark, root), f"{out}/languages")
    writers.write_table(enrichment.failed_lookups(spark, root), f"{out}/failed")


def export_code_quality(spark: SparkSession, root: str, out: str) -> None:
    writers.write_table(enrichment.code_quality_reports(spark, root), out)


def export_issue_enrichment(spark: SparkSession, root: str, out: str) -> None:
    """Merged issue events as a new table; the merge is a pure function of events and pages, so reruns agree."""
    writers.write_table(enrichment.issue_enrichment_merge(spark, root), out)


def extend_label_store(spark: SparkSession, root: str, store: str) -> None:
    """Start a label store from the stored records, or add a record for each issue that it lacks; a second run adds nothing."""
    known = read_source(spark, store, required=False)
    merged = enrichment.label_store_merge(spark, root, known)
    (merged if known is None else merged.filter("source != 'stored'")).write.mode("append").parquet(store)


def append_page_labels(spark: SparkSession, root: str, store: str) -> None:
    """Append label records scraped from pages to a label store, for issues that it lacks; a second run adds nothing."""
    known = read_source(spark, store, required=False)
    enrichment.issue_labels_from_pages(spark, root, known).write.mode("append").parquet(store)


def export_follow_graph(spark: SparkSession, root: str, out: str) -> None:
    """Node table and a directed dynamic GEXF document of the follow graph."""
    edges = graphs.follow_graph(spark, root)
    nodes = graph_ops.graph_nodes(edges)
    writers.write_table(nodes, f"{out}/nodes")
    writers.write_gexf(nodes, edges, f"{out}/gexf", directed=True)


def export_contribution_graph(spark: SparkSession, root: str, out: str) -> None:
    """Node table with kinds and an undirected dynamic GEXF document of the contribution graph."""
    edges = graphs.contribution_graph(spark, root)
    nodes = graph_ops.graph_nodes(edges, graph_ops.CONTRIBUTION_NODE_KINDS)
    starts = edges.select(F.col("src").alias("id"), "start").unionByName(edges.select(F.col("dst").alias("id"), "start"))
    nodes = nodes.join(starts.groupBy("id").agg(F.min("start").alias("start")), "id")
    writers.write_table(nodes, f"{out}/nodes")
    writers.write_gexf(nodes, edges, f"{out}/gexf", directed=False, node_kind="kind")


def _write_month_ends(edges: DataFrame, sizes: DataFrame, out: str, anchor: str, directed: bool, kinds: dict[str, str] | None = None) -> None:
    """The sizes of a graph at each month end, and a GEXF document of each under ``out/gexf/window_index=N``."""
    writers.write_table(sizes, f"{out}/sizes")
    months = sizes.sparkSession.read.parquet(f"{out}/sizes").select("window_index")
    dated = edges.filter(F.col("start") >= F.lit(anchor).cast("timestamp")).withColumn("window_index", graph_ops.month_index(F.col("start"), anchor))
    nodes, known = graph_ops.growing_graph(dated, months.agg(F.coalesce(F.max("window_index"), F.lit(-1))).first()[0], kinds)
    writers.write_gexf_series(nodes, known, months, f"{out}/gexf", directed, "kind" if kinds else None)


def export_monthly_contribution_snapshots(spark: SparkSession, root: str, out: str, anchor: str = graph_ops.DEFAULT_ANCHOR) -> None:
    """Sizes and a GEXF document of the contribution graph at each month end."""
    first = activity.first_contributions(spark, root)
    sizes = graph_ops.monthly_contribution_snapshots(first, anchor)
    _write_month_ends(graph_ops.contribution_graph(first), sizes, out, anchor, False, graph_ops.CONTRIBUTION_NODE_KINDS)


def export_monthly_follow_snapshots(spark: SparkSession, root: str, out: str, anchor: str = graph_ops.DEFAULT_ANCHOR) -> None:
    """Sizes and a directed GEXF document of the follow graph at each month end."""
    edges = graph_ops.follow_graph(events(spark, root, "FollowEvent"))
    _write_month_ends(edges, graph_ops.monthly_follow_snapshots(edges, anchor), out, anchor, True)


def extend_monthly_graphs(spark: SparkSession, root: str, out: str) -> None:
    """Go on with the contribution graph at ``out`` from its last finished month; run again when new months have arrived."""
    graphs.monthly_graph_runs(spark, root, out)


def export_archive_load_audit(spark: SparkSession, root: str, out: str) -> None:
    """The audit of a load and the events to load again."""
    writers.write_table(archive.archive_load_audit(spark, root), f"{out}/files")
    archive.write_missing_events(spark, root, f"{out}/missing")


EXPORTS = {
    "archive_load_audit": export_archive_load_audit,
    "canonical_events": export_canonical_events,
    "issue_lifecycle": export_issue_lifecycles,
    "issue_lifecycle_enriched": export_issue_lifecycles_enriched,
    "push_log": export_push_log,
    "stargazer_series": export_stargazer_series,
    "label_store_merge": extend_label_store,
    "issue_labels_from_pages": append_page_labels,
    "issue_label_rows": export_issue_label_rows,
    "tracked_events_import": export_tracked_collections,
    "contributor_growth": export_contributor_growth,
    "normalize_extracts": export_normalized_extracts,
    "extract_creation_join": export_extract_creation_join,
    "developer_attributes": export_developer_attributes,
    "developer_skills": export_developer_skills,
    "working_hours": export_working_hours,
    "commit_hours": export_commit_hours,
    "repo_languages": export_repo_languages,
    "code_quality_reports": export_code_quality,
    "issue_enrichment_merge": export_issue_enrichment,
    "follow_graph": export_follow_graph,
    "contribution_graph": export_contribution_graph,
    "monthly_contribution_snapshots": export_monthly_contribution_snapshots,
    "monthly_follow_snapshots": export_monthly_follow_snapshots,
    "monthly_graph_runs": extend_monthly_graphs,
}


def run_exports(spark: SparkSession, root: str, out: str, names=None) -> None:
    """Run the named exports (all by default), each into ``out/<name>``."""
    for name in names or EXPORTS:
        EXPORTS[name](spark, root, f"{out.rstrip('/')}/{name}")
