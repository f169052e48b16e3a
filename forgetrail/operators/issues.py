"""Issue lifecycles: open and close times of each issue, and the work lists around them.

An issue's lifecycle is read from its first and last event only. Both are
found with one ``groupBy('issue')`` taking ``min``/``max`` of an ordered
struct, which aggregates map-side before the shuffle, so an issue with many
events never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C

LIFECYCLE_COLUMNS = [
    "repository_owner", "repository_url", "repository_name", "issue", "status",
    "opened_at", "closed_at", "diff_in_minutes", "diff_in_hours", "diff_in_days",
]
ENRICHED_COLUMNS = [
    "repository_owner", "repository_url", "repository_name", "issue", "status", "opened_by", "closed_by",
    "opened_at", "closed_at", "diff_in_minutes", "diff_in_hours", "diff_in_days",
]
STARTING_ACTIONS = ("opened", "closed", "reopened")
ENDING_ACTIONS = ("closed", "reopened")


def tracked_keys(tracked: DataFrame) -> DataFrame:
    """Distinct ``owner/name`` keys of a tracked-repository list.

    Blanks are trimmed, the scheme and host are dropped, a trailing slash is
    ignored, and rows with fewer than two path segments (a stray header) vanish.
    """
    path = F.regexp_replace(F.trim(F.col("repository_url")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return tracked.select(C.repo_key(path).alias("tracked_key")).filter(F.col("tracked_key").isNotNull()).distinct()


def mark_tracked(events: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add ``is_tracked``. The tracked list is small; AQE broadcasts it once it has measured it."""
    keys = tracked_keys(tracked)
    return events.join(keys, events["repository"] == keys["tracked_key"], "left").withColumn(
        "is_tracked", F.col("tracked_key").isNotNull()
    ).drop("tracked_key")


def tracked_only(events: DataFrame, tracked: DataFrame) -> DataFrame:
    """Events whose repository is on the tracked list."""
    keys = tracked_keys(tracked)
    return events.join(keys, events["repository"] == keys["tracked_key"], "left_semi")


def _order_key(*extra: str) -> list[Column]:
    return [F.col("created_at"), F.col("event_id"), *[F.col(e) for e in extra]]


def _issue_ends(issue_events: DataFrame, tracked: DataFrame | None) -> DataFrame:
    """One row per qualifying issue with its event count, first and last event, and claiming repository."""
    ev = issue_events.filter((F.col("type") == "IssuesEvent") & F.col("issue").isNotNull() & F.col("created_at").isNotNull())
    if tracked is not None:
        ev = mark_tracked(ev, tracked)
    else:
        ev = ev.withColumn("is_tracked", F.lit(True))
    first = F.struct(*_order_key("action", "web_start_date", "web_opened_author", "web_closed_date", "web_closed_author"))
    last = F.struct(*_order_key("action"))
    claim_order = F.when(F.col("is_tracked"), F.struct("created_at", "event_id"))
    ends = ev.groupBy("issue").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.min_by(F.col("repository"), claim_order).alias("repository"),
        F.max(F.col("is_tracked").cast("int")).alias("any_tracked"),
    )
    return ends.filter(F.col("any_tracked") == 1)


def _durations(df: DataFrame) -> DataFrame:
    both = F.col("opened_at").isNotNull() & F.col("closed_at").isNotNull()
    return df.withColumns({
        f"diff_in_{u}": F.when(both, C.elapsed("opened_at", "closed_at", u)) for u in ("minutes", "hours", "days")
    })


def _lifecycle_core(ends: DataFrame) -> DataFrame:
    first_action = F.col("first.action")
    last_action = F.col("last.action")
    single = F.col("n_events") == 1
    valid = (single & first_action.isin(*STARTING_ACTIONS)) | (
        ~single & first_action.isin(*STARTING_ACTIONS) & last_action.isin(*ENDING_ACTIONS)
    )
    return ends.filter(valid).select(
        C.key_owner("repository").alias("repository_owner"),
        C.web_url("repository").alias("repository_url"),
        C.key_name("repository").alias("repository_name"),
        "issue",
        last_action.alias("status"),
        F.when(first_action == "opened", F.col("first.created_at")).alias("opened_at"),
        F.when(last_action == "closed", F.col("last.created_at")).alias("closed_at"),
        "first",
    )


def issue_lifecycle(events: DataFrame, tracked: DataFrame | None = None) -> DataFrame:
    """One row per issue: status, open and close time and time open, from its first and last event.

    With ``tracked``, an issue counts when any of its events is in a tracked
    repository; all its events then count and it belongs to the repository of
    its earliest tracked event.
    """
    return _durations(_lifecycle_core(_issue_ends(events, tracked))).select(*LIFECYCLE_COLUMNS)


def issue_lifecycle_enriched(events: DataFrame, tracked: DataFrame | None = None) -> DataFrame:
    """Lifecycles with missing times filled from the first event's page data, plus opener and closer."""
    core = _lifecycle_core(_issue_ends(events, tracked))
    web_closed = F.col("first.web_closed_date")
    filled = core.select(
        "repository_owner", "repository_url", "repository_name", "issue",
        F.when(F.col("closed_at").isNull() & web_closed.isNotNull(), F.lit("closed")).otherwise(F.col("status")).alias("status"),
        F.col("first.web_opened_author").alias("opened_by"),
        F.col("first.web_closed_author").alias("closed_by"),
        F.coalesce("opened_at", "first.web_start_date").alias("opened_at"),
        F.coalesce("closed_at", web_closed).alias("closed_at"),
    )
    return _durations(filled).select(*ENRICHED_COLUMNS)


def pending_enrichment(events: DataFrame, field: str = "closed") -> DataFrame:
    """Issue events still waiting for page enrichment of ``field``."""
    pending = {
        "start_date": F.col("web_start_date").isNull(),
        "opened_author": F.col("web_opened_author").isNull(),
        "closed": ~F.coalesce(F.col("web_fetched"), F.lit(False)),
    }[field]
    return events.filter((F.col("type") == "IssuesEvent") & F.col("url").isNotNull() & pending).select("event_id", "url")


def first_issue_events(events: DataFrame) -> DataFrame:
    """Per issue, the number, repository and url of its first event (time, nulls last, then event id)."""
    ev = events.filter((F.col("type") == "IssuesEvent") & F.col("issue").isNotNull())
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("event_id"))
    return ev.groupBy("issue").agg(
        F.min_by(F.struct("number", "repository", "url"), order).alias("f")
    ).select("issue", "f.number", "f.repository", "f.url")


def unlabelled_issues(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct issues with no label record yet: the work list of the label loaders."""
    have = labels.select("issue").filter(F.col("issue").isNotNull())
    return first_issue_events(events).join(have, "issue", "left_anti")


def first_responses(events: DataFrame) -> DataFrame:
    """Per opened issue, the first comment or change by someone other than its opener, and the hours until then.

    ``events`` are distinct issue and issue comment events. An issue is known by
    its page address, without the part that points at a comment.
    """
    ev = events.filter("url is not null and actor is not null and created_at is not null").withColumn("issue_url", F.substring_index("url", "#", 1))
    opens = (F.col("type") == "IssuesEvent") & F.coalesce(F.col("action") == "opened", F.lit(False))
    opened = ev.filter(opens).groupBy("issue_url").agg(F.min(F.struct("created_at", "event_id", "repository", "actor")).alias("o")).select(
        "issue_url", "o.repository", F.col("o.created_at").alias("opened_at"), F.col("o.actor").alias("opened_by")
    )
    reactions = ev.filter(~opens).select("issue_url", "created_at", "event_id", "actor", F.when(F.col("type") == "IssuesEvent", "change").otherwise("comment").alias("response"))
    by_others = reactions.join(opened.drop("repository"), "issue_url").filter("actor != opened_by and created_at >= opened_at")
    first = by_others.groupBy("issue_url").agg(F.min(F.struct("created_at", "event_id", "actor", "response")).alias("r"))
    hours = (C.epoch_micros("r.created_at") - C.epoch_micros("opened_at")) / F.lit(3600 * C.MICROS_PER_SECOND)
    return opened.join(first, "issue_url", "left").select(
        "issue_url", "repository", "opened_at", "opened_by", F.col("r.created_at").alias("responded_at"), F.col("r.actor").alias("responded_by"),
        "r.response", hours.alias("hours"),
    )
