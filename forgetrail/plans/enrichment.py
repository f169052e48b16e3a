"""Jobs that combine the archive with stored pages and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgetrail.operators import contributors, developers, repositories
from forgetrail.operators import enrich as ops
from forgetrail.operators import issues as issue_ops
from forgetrail.operators import labels as label_ops
from forgetrail.operators import pages as page_ops
from forgetrail.operators import stars
from forgetrail.plans.common import events, events_with_copies, table
from forgetrail.plans.issues import WEB_COLUMNS


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "api_responses")


def _parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.parsed_pages(table(spark, root, "issue_pages"))


def issue_open_details(spark: SparkSession, root: str) -> DataFrame:
    """Open time and opener scraped from the latest successful stored page of each issue."""
    return page_ops.issue_open_details(_parsed_pages(spark, root))


def issue_close_details(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.issue_close_details(_parsed_pages(spark, root))


def issue_enrichment_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored issue events with their web fields filled from page details."""
    return page_ops.merge_page_details(events(spark, root, "IssuesEvent", columns=["url", *WEB_COLUMNS]), _parsed_pages(spark, root))


def issue_labels_from_api(spark: SparkSession, root: str) -> DataFrame:
    return label_ops.issue_labels_from_api(_responses(spark, root))


def issue_labels_from_pages(spark: SparkSession, root: str, store: DataFrame | None = None) -> DataFrame:
    """Label records from the pages of issues that have none, neither in the stored table nor in a further ``store``."""
    have = table(spark, root, "issue_labels").select("issue")
    have = have if store is None else have.union(store.select("issue"))
    unlabelled = issue_ops.unlabelled_issues(events_with_copies(spark, root, "IssuesEvent"), have)
    return label_ops.issue_labels_from_pages(unlabelled, page_ops.page_labels(_parsed_pages(spark, root)))


def issue_label_rows(spark: SparkSession, root: str) -> DataFrame:
    return label_ops.issue_label_rows(table(spark, root, "issue_labels"))


def label_store_merge(spark: SparkSession, root: str, store: DataFrame | None = None) -> DataFrame:
    """The records of a label store (the stored table by default), and new ones from responses and pages for issues without any."""
    ev = events_with_copies(spark, root, "IssuesEvent")
    stored = table(spark, root, "issue_labels") if store is None else store
    api = label_ops.issue_labels_from_api(_responses(spark, root))
    pages = label_ops.issue_labels_from_pages(issue_ops.unlabelled_issues(ev, stored), page_ops.page_labels(_parsed_pages(spark, root)))
    return label_ops.label_store_merge(ev, stored, api, pages)


def developer_skills(spark: SparkSession, root: str) -> DataFrame:
    return ops.developer_skills(events(spark, root, "PushEvent", columns=["actor", "url"]), _responses(spark, root))


def commits_per_skill(spark: SparkSession, root: str) -> DataFrame:
    """Commits per developer, repository and file extension, with the developer's total and the repository's share."""
    return ops.commits_per_skill(events(spark, root, "PushEvent", columns=["actor", "repository", "url", "push_size"]), _responses(spark, root))


def working_hours(spark: SparkSession, root: str) -> DataFrame:
    return ops.working_hours(events_with_copies(spark, root, "PushEvent"), _responses(spark, root))


def commit_hours(spark: SparkSession, root: str) -> DataFrame:
    return ops.commit_hours(events_with_copies(spark, root, "PushEvent"), _responses(spark, root))


def sample_projects(spark: SparkSession, root: str) -> DataFrame:
    return ops.sample_projects(table(spark, root, "repo_sample"), table(spark, root, "projects"))


def _renamed(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolve_renames(sample_projects(spark, root), _responses(spark, root))


def resolve_renames(spark: SparkSession, root: str) -> DataFrame:
    return _renamed(spark, root).select("id", "full_name", "current_name", "is_redirected")


def repo_languages(spark: SparkSession, root: str) -> DataFrame:
    return ops.repo_languages(_renamed(spark, root), _responses(spark, root))


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_lookups(_renamed(spark, root), _responses(spark, root))


def code_quality_reports(spark: SparkSession, root: str, language: str = "JavaScript") -> DataFrame:
    checkouts = contributors.language_push_checkouts(table(spark, root, "archive_events"), language)
    return ops.code_quality_reports(checkouts, _responses(spark, root))


def developer_code_quality(spark: SparkSession, root: str) -> DataFrame:
    return ops.developer_code_quality(events_with_copies(spark, root, "PushEvent"), code_quality_reports(spark, root))


def project_dataset(spark: SparkSession, root: str) -> DataFrame:
    return stars.project_dataset(table(spark, root, "project_stars"), table(spark, root, "dev_averages"))


def star_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines of stars against company share and against log average followers."""
    return stars.linear_trend(project_dataset(spark, root))


def star_smooth_trend(spark: SparkSession, root: str, points: int = 50, span: float = 0.75) -> DataFrame:
    """Locally weighted trend of stars against company share and log followers on an even grid."""
    return stars.smooth_trend(project_dataset(spark, root), points, span)


def repo_rename_map(spark: SparkSession, root: str) -> DataFrame:
    """Current owner/name of every repository key in the archive, so event tables can follow renames."""
    return ops.repo_rename_map(events_with_copies(spark, root), _responses(spark, root))


def renamed_repository_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per repository over all names it has had, so that a renamed project isn't split."""
    ev = events(spark, root, columns=["created_at", "actor", "repository", "push_size"])
    return repositories.renamed_repository_totals(ev, _responses(spark, root))


def developer_repository_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each developer within each repository: time spent, commits and their share, comments and code quality."""
    ev = events(spark, root, "PushEvent", *developers.COMMENT_TYPES, columns=["created_at", "actor", "repository", "push_size"])
    return developers.repository_attributes(ev, developer_code_quality(spark, root))
