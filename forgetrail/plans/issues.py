"""Issue jobs over the stored archive: lifecycles, work lists and their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.operators import issues as ops
from forgetrail.operators import survival
from forgetrail.plans.common import events, events_with_copies, table

WEB_COLUMNS = ["web_start_date", "web_opened_author", "web_closed_date", "web_closed_author", "web_fetched"]
LIFECYCLE_COLUMNS = ["created_at", "issue", "action", "repository", *WEB_COLUMNS]


def issue_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle of every issue of a tracked repository."""
    return ops.issue_lifecycle(events(spark, root, "IssuesEvent", columns=LIFECYCLE_COLUMNS), table(spark, root, "tracked_repos"))


def issue_lifecycle_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycles backfilled from page data, with opener and closer: the survival-analysis input."""
    return ops.issue_lifecycle_enriched(events(spark, root, "IssuesEvent", columns=LIFECYCLE_COLUMNS), table(spark, root, "tracked_repos"))


def pending_enrichment(spark: SparkSession, root: str, field: str = "closed") -> DataFrame:
    """Issue events whose page enrichment of ``field`` is still to do."""
    return ops.pending_enrichment(events(spark, root, "IssuesEvent", columns=["url", *WEB_COLUMNS]), field)


def unlabelled_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issues that no label load has covered yet."""
    return ops.unlabelled_issues(events_with_copies(spark, root, "IssuesEvent"), table(spark, root, "issue_labels"))


def issue_censoring(spark: SparkSession, root: str, cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """Known-time flags, censoring at the cutoff and days open of every tracked issue."""
    return survival.censor(issue_lifecycle_enriched(spark, root), cutoff)


def issue_survival_curve(spark: SparkSession, root: str, cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """Kaplan-Meier curve of how long tracked issues stay open."""
    return survival.kaplan_meier(issue_censoring(spark, root, cutoff))


def issue_survival_by_repository(spark: SparkSession, root: str, cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """Kaplan-Meier curve per repository."""
    enriched = issue_lifecycle_enriched(spark, root).withColumn(
        "repository", F.concat_ws("/", "repository_owner", "repository_name")
    )
    return survival.kaplan_meier(survival.censor(enriched, cutoff, keep=["repository"]), by=["repository"])


def issue_survival_at_times(spark: SparkSession, root: str, times=survival.DEFAULT_TIMES,
                            cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """The survival curve read at fixed days."""
    cens = issue_censoring(spark, root, cutoff)
    return survival.survival_at(cens, survival.kaplan_meier(cens), times)


def issue_time_summary(spark: SparkSession, root: str, cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """Six-number summary of open times, end times, observed close times and days open."""
    enriched = issue_lifecycle_enriched(spark, root)
    return survival.issue_time_summary(survival.censor(enriched, cutoff, keep=["opened_at", "closed_at"]))
