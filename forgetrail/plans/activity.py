"""Jobs over the canonical archive: registry, contributions, totals, logs and developer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.operators import canonical
from forgetrail.operators import contributors as ops
from forgetrail.operators import developers as dev
from forgetrail.operators import graphs
from forgetrail.operators import issues as issue_ops
from forgetrail.operators import labels as label_ops
from forgetrail.operators import repositories
from forgetrail.operators.canonical import CANONICAL_COLUMNS
from forgetrail.plans.common import events, events_with_copies, table


def canonical_events(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event resolved to the canonical layout, once per event id."""
    return events(spark, root, columns=CANONICAL_COLUMNS).select(*CANONICAL_COLUMNS)


def repo_registry(spark: SparkSession, root: str) -> DataFrame:
    return ops.repo_registry(events_with_copies(spark, root, *ops.REGISTRY_TYPES))


def first_contributions(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_contributions(events_with_copies(spark, root, *ops.CONTRIBUTION_TYPES))


def contributor_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.contributor_growth(first_contributions(spark, root), repo_registry(spark, root))


def contributor_growth_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Contributors per repository who arrived within each age bound since creation; values never fall from one bound to the next."""
    return ops.contributor_growth(first_contributions(spark, root), repo_registry(spark, root), cumulative=True)


def repo_push_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.repo_push_totals(events(spark, root, "PushEvent", columns=["repository", "push_size"]))


def contribution_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.contribution_totals(events(spark, root, "PushEvent", columns=["actor", "repository", "push_size"]))


def developers_in_owned_repos(spark: SparkSession, root: str) -> DataFrame:
    return ops.developers_in_owned_repos(events_with_copies(spark, root, *ops.OWNED_REPO_TYPES))


def activity_counts(spark: SparkSession, root: str, by_actor: bool = False) -> DataFrame:
    return ops.activity_counts(events(spark, root, columns=["actor"]), by_actor)


def repo_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.repo_profile(events(spark, root, columns=["created_at", "actor", "repository", "push_size", "issue", "snapshot"]), table(spark, root, "issue_labels"))


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_progress(events(spark, root, columns=["created_at", "repository"]))


def pull_request_log(spark: SparkSession, root: str) -> DataFrame:
    return ops.pull_request_log(events(spark, root, "PullRequestEvent", columns=["created_at", "actor", "repository", "action", "number", "pr_commits"]))


def wiki_edit_log(spark: SparkSession, root: str) -> DataFrame:
    return ops.wiki_edit_log(events(spark, root, "GollumEvent", columns=["created_at", "actor", "repository", "snapshot"]))


def tracked_events_import(spark: SparkSession, root: str) -> DataFrame:
    """Issue, push and watch events of tracked repositories, labelled with their collection (issues, pushes, stargazing)."""
    ev = events(spark, root, *ops.COLLECTIONS, columns=["created_at", "actor", "repository"])
    return ops.tracked_collections(issue_ops.tracked_only(ev, table(spark, root, "tracked_repos")))


def push_log(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root, "PushEvent", columns=["created_at", "actor", "repository", "repository_owner", "repository_url", "repository_name", "url", "push_size", "head"])
    return ops.push_log(issue_ops.tracked_only(ev, table(spark, root, "tracked_repos")))


def stargazer_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.stargazer_series(table(spark, root, "archive_events"))


def language_push_checkouts(spark: SparkSession, root: str, language: str = "JavaScript") -> DataFrame:
    return ops.language_push_checkouts(table(spark, root, "archive_events"), language)


def collaborators_in_owned_repos(spark: SparkSession, root: str) -> DataFrame:
    return dev.collaborators_in_owned_repos(events_with_copies(spark, root, "MemberEvent"))


def foreign_collaborations(spark: SparkSession, root: str) -> DataFrame:
    return dev.foreign_collaborations(events_with_copies(spark, root, "MemberEvent"))


def foreign_contributions(spark: SparkSession, root: str) -> DataFrame:
    return dev.foreign_contributions(events_with_copies(spark, root, *ops.OWNED_REPO_TYPES))


def time_in_repo(spark: SparkSession, root: str) -> DataFrame:
    return dev.time_in_repo(events_with_copies(spark, root, "PushEvent"))


def commit_share(spark: SparkSession, root: str, by_language: bool = False) -> DataFrame:
    languages = dev.latest_languages(events_with_copies(spark, root)) if by_language else None
    return dev.commit_share(events(spark, root, "PushEvent", columns=["actor", "repository", "push_size"]), languages)


def discussion_counts(spark: SparkSession, root: str) -> DataFrame:
    return dev.discussion_counts(events(spark, root, *dev.COMMENT_TYPES, columns=["actor", "repository"]))


def commit_recency(spark: SparkSession, root: str, as_of: str = dev.DEFAULT_AS_OF) -> DataFrame:
    return dev.commit_recency(events_with_copies(spark, root, "PushEvent"), as_of)


def commit_gaps(spark: SparkSession, root: str) -> DataFrame:
    return dev.commit_gaps(events(spark, root, "PushEvent", columns=["created_at", "actor"]))


def usual_commit_hour(spark: SparkSession, root: str) -> DataFrame:
    return dev.usual_commit_hour(events(spark, root, "PushEvent", columns=["created_at", "actor"]))


def closed_bug_counts(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of closers by closed issues labelled bug or defect."""
    return label_ops.closed_bug_counts(events_with_copies(spark, root, "IssuesEvent"), table(spark, root, "issue_labels"))


def closed_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of closers by closed issues labelled as feature work."""
    return label_ops.closed_feature_counts(events_with_copies(spark, root, "IssuesEvent"), table(spark, root, "issue_labels"))


# Columns of the canonical events that the attribute table reads.
INVOLVEMENT_COLUMNS = ["actor", "repository", "member", "target", "push_size"]


def developer_attributes(spark: SparkSession, root: str, as_of: str = dev.DEFAULT_AS_OF) -> DataFrame:
    """The per-developer attribute table: who they follow and work with, what they contribute, and when they push."""
    return dev.developer_attributes(
        events(spark, root, columns=INVOLVEMENT_COLUMNS),
        events(spark, root, "PushEvent", columns=["actor", "created_at"]),
        label_ops.closed_counts(events_with_copies(spark, root, "IssuesEvent"), table(spark, root, "issue_labels")),
        as_of,
    )


def event_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Data problems per event type: missing, empty and conflicting keys, unparseable times, contributions before creation, repeated rows."""
    from forgetrail.operators.validation import validate_events

    return validate_events(events_with_copies(spark, root))


def ordered_event_page(spark: SparkSession, root: str, offset: int = 0, n: int = 100, event_type: str | None = None) -> DataFrame:
    return ops.ordered_event_page(events(spark, root, columns=["created_at", "actor", "repository"]), offset, n, event_type)


def commit_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Commits per user and repository language (of each repository's latest snapshot), with the user's share."""
    return commit_share(spark, root, by_language=True)


def activity_counts_by_actor(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per type and actor (a null actor is its own group)."""
    return activity_counts(spark, root, by_actor=True)


def developer_attribute_history(spark: SparkSession, root: str, anchor: str = graphs.DEFAULT_ANCHOR) -> DataFrame:
    """Cumulative per-developer counts at each month end from the anchor."""
    return dev.attribute_history(events(spark, root, columns=[*INVOLVEMENT_COLUMNS, "created_at"]), anchor)


def event_repositories(spark: SparkSession, root: str) -> DataFrame:
    """The repository of every event, from its page address where the record names none, so that imports don't lose it."""
    return canonical.event_repositories(events(spark, root, columns=["repository", "url"]))


def contributor_retention(spark: SparkSession, root: str, anchor: str = graphs.DEFAULT_ANCHOR) -> DataFrame:
    """Of those who first contributed in a month, the share active in each later month."""
    contributions = events_with_copies(spark, root, *ops.CONTRIBUTION_TYPES)
    return graphs.contributor_retention(contributions.filter("repository is not null"), anchor)


def repository_developer_averages(spark: SparkSession, root: str) -> DataFrame:
    """Average attributes of each repository's developers beside its stars: input of the star trends."""
    return dev.repository_developer_averages(events_with_copies(spark, root), events(spark, root, "PushEvent", columns=["actor", "repository", "push_size"]))


def developer_language_history(spark: SparkSession, root: str) -> DataFrame:
    """Commits per developer, month and language, by the language each repository had at the time of the push."""
    columns = ["type", "event_id", "created_at", "actor", "repository", "push_size"]
    return dev.language_history(events_with_copies(spark, root).select(*columns, F.col("snapshot.language").alias("language")).distinct())


def repository_core_developers(spark: SparkSession, root: str) -> DataFrame:
    """Whom each repository depends on: the fewest developers with half of its commits."""
    return repositories.repository_core_developers(events(spark, root, "PushEvent", columns=["actor", "repository", "push_size"]))


def issue_first_response(spark: SparkSession, root: str) -> DataFrame:
    """How long each issue waits until someone other than its opener reacts."""
    return issue_ops.first_responses(events(spark, root, "IssuesEvent", "IssueCommentEvent", columns=["url", "actor", "created_at", "repository", "action"]))
