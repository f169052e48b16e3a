"""Issue labels: export rows, loaders from stored responses and pages, the label store and closer leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C
from forgetrail.functions.ordering import leaderboard
from forgetrail.operators.issues import first_issue_events

# Label names that mark an issue as a bug, and as feature work (exact, case-sensitive).
BUG_LABELS = ("bug", "defect")
FEATURE_LABELS = ("features", "enhancement", "suggestion", "improvement", "performance")

LABEL_COLUMNS = ["repository_owner", "repository_name", "repository_url", "number", "issue", "labels"]

LABELS_BODY_SCHEMA = "has_issues boolean, labels array<struct<name:string>>"


def issue_label_rows(labels: DataFrame) -> DataFrame:
    """One row per issue and label; an empty list gives none, ``[null]`` one null label."""
    return labels.select(
        "repository_owner", "repository_name", "repository_url", "number", "issue", F.explode("labels").alias("label")
    )


def issue_closers(events: DataFrame) -> DataFrame:
    """Per issue, the page-reported closer of its earliest event that has one."""
    ev = events.filter((F.col("type") == "IssuesEvent") & F.col("issue").isNotNull() & F.col("web_closed_author").isNotNull())
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("event_id"))
    return ev.groupBy("issue").agg(F.min_by("web_closed_author", order).alias("login"))


def issues_labelled(labels: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Issues any of whose label records carries a wanted label."""
    return labels.filter(C.has_any_label("labels", wanted)).select("issue").distinct()


def closed_label_counts(events: DataFrame, labels: DataFrame, wanted: Sequence[str], count_name: str) -> DataFrame:
    """Leaderboard of closers by closed issues carrying a wanted label; each issue counts once."""
    per_issue = issue_closers(events).join(issues_labelled(labels, wanted), "issue")
    return leaderboard(per_issue.groupBy("login").agg(F.count(F.lit(1)).alias(count_name)), count_name)


def closed_bug_counts(events: DataFrame, labels: DataFrame, wanted: Sequence[str] = BUG_LABELS) -> DataFrame:
    return closed_label_counts(events, labels, wanted, "closed_bugs")


def closed_feature_counts(events: DataFrame, labels: DataFrame, wanted: Sequence[str] = FEATURE_LABELS) -> DataFrame:
    return closed_label_counts(events, labels, wanted, "closed_features")


def closed_counts(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per closer, the closed issues with a bug label and those with a feature label, in one pass over both tables."""
    kinds = labels.groupBy("issue").agg(
        F.bool_or(C.has_any_label("labels", BUG_LABELS)).alias("bug"), F.bool_or(C.has_any_label("labels", FEATURE_LABELS)).alias("feature")
    )
    return issue_closers(events).join(kinds, "issue").groupBy("login").agg(
        F.count_if("bug").alias("closed_bugs"), F.count_if("feature").alias("closed_features")
    )


def latest_responses(responses: DataFrame, kind: str) -> DataFrame:
    """The most recent stored response per key of one kind: ``(key, status, body)``."""
    r = responses.filter(F.col("kind") == kind)
    return r.groupBy("key").agg(F.max_by(F.struct("status", "body"), "fetched_at").alias("r")).select(
        "key", F.col("r.status").alias("status"), F.col("r.body").alias("body")
    )


def issue_labels_from_api(responses: DataFrame) -> DataFrame:
    """Label records from the latest stored label response per issue.

    Enabled issues give their label names in order (none: no record); disabled,
    missing (404) or gone (410) issues give ``[null]``; other statuses give nothing.
    """
    latest = latest_responses(responses, "labels").withColumn("b", F.from_json("body", LABELS_BODY_SCHEMA))
    names = F.transform(F.col("b.labels"), lambda x: x["name"])
    null_list = F.array(F.lit(None).cast("string"))
    ok = F.col("status") == 200
    labels = (
        F.when(ok & (F.col("b.has_issues") == F.lit(True)) & (F.size(names) > 0), names)
        .when(ok & (F.col("b.has_issues") == F.lit(False)), null_list)
        .when(F.col("status").isin(404, 410), null_list)
    )
    return latest.select(F.col("key").try_cast("long").alias("issue"), labels.alias("labels")).filter(
        F.col("labels").isNotNull() & F.col("issue").isNotNull()
    )


def issue_labels_from_pages(unlabelled: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Label records scraped from the stored page of each unlabelled issue; an empty list is kept."""
    rows = unlabelled.join(page_labels, unlabelled["url"] == page_labels["key"])
    return rows.select(
        C.key_owner("repository").alias("repository_owner"),
        C.key_name("repository").alias("repository_name"),
        C.web_url("repository").alias("repository_url"),
        "number", "issue", "labels",
    )


def label_store_merge(events: DataFrame, stored: DataFrame, api_records: DataFrame, page_records: DataFrame) -> DataFrame:
    """Existing records unchanged, plus one new record for each issue that has none (API first, then page)."""
    have = stored.select("issue").distinct()
    firsts = first_issue_events(events)
    api = api_records.join(have, "issue", "left_anti").join(firsts, "issue", "left").select(
        C.key_owner("repository").alias("repository_owner"),
        C.key_name("repository").alias("repository_name"),
        C.web_url("repository").alias("repository_url"),
        "number", "issue", "labels", F.lit("api").alias("source"),
    )
    pages = page_records.join(have, "issue", "left_anti").join(api_records.select("issue"), "issue", "left_anti").select(
        *LABEL_COLUMNS, F.lit("page").alias("source")
    )
    return stored.select(*LABEL_COLUMNS, F.lit("stored").alias("source")).unionByName(api).unionByName(pages)
