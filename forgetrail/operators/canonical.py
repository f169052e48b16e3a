"""Canonical event table: every schema generation of an archive event resolved to one shape.

The archive changed shape several times: the login, repository and follow
target each live in one of several candidate fields depending on the year and
event type. ``resolve_events`` resolves them in one projection, and
``canonical_events`` also removes re-imported copies. All later operators read
the output of one or the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C

CANONICAL_COLUMNS = [
    "event_id", "type", "created_at", "actor", "repository", "repository_owner", "repository_name",
    "repository_url", "action", "issue", "number", "object", "member", "push_size", "head", "pr_commits",
    "target", "target_followers", "target_repos", "conflicts",
]

# Extra columns kept for the operators that need them; pruned by Catalyst when unused.
CARRIED_COLUMNS = [
    "url", "snapshot", "file_name", "created_at_text", "ref_type",
    "web_start_date", "web_opened_author", "web_closed_date", "web_closed_author", "web_fetched",
]


def _actor_candidates() -> list[Column]:
    return [C.unwrap_login(F.col("actor")), C.unwrap_login(F.col("payload.actor")), F.col("actor_attributes.login")]


def _repository_candidates() -> list[Column]:
    urls = [
        F.col("repo.url"), F.col("repository.url"), F.col("payload.repository.url"),
        F.col("head.repo.url"), F.col("payload.repo"),
        F.when(F.col("type") == "WatchEvent", F.col("url")),
    ]
    return [C.repo_key(u) for u in urls]


def _target_candidates() -> list[Column]:
    return [C.unwrap_login(F.col("payload.target.login")), C.unwrap_login(F.col("target.login"))]


def resolve_events(raw: DataFrame, *keep: str) -> DataFrame:
    """One canonical row per stored row (copies included), with further columns to ``keep``; a pure projection."""
    actor, actor_conflict = C.reconcile(_actor_candidates())
    repository, repo_conflict = C.reconcile(_repository_candidates())
    target, target_conflict = C.reconcile(_target_candidates())
    target_from_payload = F.col("payload.target").isNotNull()
    conflicts = F.array_compact(F.array(
        F.when(actor_conflict, F.lit("actor")),
        F.when(repo_conflict, F.lit("repository")),
        F.when(target_conflict, F.lit("target")),
    ))
    return (
        raw.select(
            C.event_id("file_name", "file_pos").alias("event_id"),
            "type",
            C.parse_time("created_at").alias("created_at"),
            actor.alias("actor"),
            repository.alias("repository"),
            F.col("payload.action").alias("action"),
            F.col("payload.issue").alias("issue"),
            F.col("payload.number").alias("number"),
            F.coalesce(F.col("payload.object"), F.col("payload.ref_type")).alias("object"),
            C.unwrap_login(F.col("payload.member")).alias("member"),
            F.col("payload.size").alias("push_size"),
            F.col("payload.head").alias("head"),
            F.col("payload.pull_request.commits").alias("pr_commits"),
            target.alias("target"),
            F.when(target_from_payload, F.col("payload.target.followers")).otherwise(F.col("target.followers")).alias("target_followers"),
            F.when(target_from_payload, F.col("payload.target.repos")).otherwise(F.col("target.repos")).alias("target_repos"),
            conflicts.alias("conflicts"),
            "url",
            F.col("repository").alias("snapshot"),
            "file_name",
            F.col("created_at").alias("created_at_text"),
            F.col("payload.ref_type").alias("ref_type"),
            "web_start_date", "web_opened_author", "web_closed_date", "web_closed_author", "web_fetched", *keep,
        )
        .withColumns({
            "repository_owner": C.key_owner("repository"),
            "repository_name": C.key_name("repository"),
            "repository_url": C.web_url("repository"),
        })
    )


def canonical_events(raw: DataFrame, columns: Sequence[str] = (*CANONICAL_COLUMNS, *CARRIED_COLUMNS)) -> DataFrame:
    """Distinct canonical events of a stored archive table, with ``columns`` and always ``type`` and ``event_id``.

    Repeated stored rows are exact copies, so distinct rows are distinct events.
    Only the columns asked for are compared and shuffled, in a hash aggregate;
    the event id among them spreads every repository and account. A later
    filter on the type reaches the Parquet scan.
    """
    return resolve_events(raw).select(*dict.fromkeys(["type", "event_id", *columns])).distinct()


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Keep events of the given types."""
    return events.filter(F.col("type").isin(*types))


def in_range(events: DataFrame, start, end, ts: str = "created_at") -> DataFrame:
    """Half-open time range ``[start, end)``."""
    return events.filter((F.col(ts) >= F.lit(start).cast("timestamp")) & (F.col(ts) < F.lit(end).cast("timestamp")))


def repo_creations(events: DataFrame, keep_untyped: bool = False) -> DataFrame:
    """Create events that created a repository, not a branch or tag.

    ``object`` already falls back to ``ref_type``; creates with neither are
    dropped unless ``keep_untyped`` is set.
    """
    creates = events.filter(F.col("type") == "CreateEvent")
    cond = F.col("object") == "repository"
    if keep_untyped:
        cond = cond | F.col("object").isNull()
    return creates.filter(cond)


PAGE_REPOSITORY_PATTERN = r"^https?://codehub\.example/([^/?#]+/[^/?#]+)"


def event_repositories(events: DataFrame) -> DataFrame:
    """The repository of every event but follows, taken from the event's page address where the record names none.

    ``recovered`` tells the ones found that way; events of neither kind keep a null.
    """
    page = F.nullif(F.regexp_extract("url", PAGE_REPOSITORY_PATTERN, 1), F.lit(""))
    return events.filter(F.col("type") != "FollowEvent").select(
        "event_id", "type", F.coalesce("repository", page).alias("repository"),
        (F.col("repository").isNull() & page.isNotNull()).alias("recovered"),
    )


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add the ``month`` partition column and the list of missing required keys."""
    missing = F.array_compact(F.array(
        F.when(F.col("actor").isNull(), F.lit("actor")),
        F.when(F.col("repository").isNull() & (F.col("type") != "FollowEvent"), F.lit("repository")),
        F.when(F.col("created_at").isNull(), F.lit("created_at")),
    ))
    return events.withColumns({"month": F.date_format(F.col("created_at"), "yyyy-MM"), "missing": missing})
