"""Who contributed where, and when: repository registry, first contributions, growth and totals.

Every aggregate here is keyed by repository, owner or user and has a map-side
partial phase, so a repository or bot holding a large share of all events
reaches the shuffle as one partial row per task, not as its raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C

CONTRIBUTION_TYPES = ("PushEvent", "PullRequestEvent")
REGISTRY_TYPES = ("CreateEvent", "PushEvent", "PullRequestEvent")
OWNED_REPO_TYPES = ("PushEvent", "IssuesEvent", "PullRequestEvent", "GollumEvent")

# Growth buckets: (column, kind, bound). "days" buckets hold contributors whose
# whole elapsed days since creation are at most the bound; "months" buckets hold
# those who arrived before creation plus (bound + 1) calendar months.
GROWTH_BUCKETS = (
    ("dev_1_day", "days", 1),
    ("dev_2_day", "days", 2),
    ("dev_3_day", "days", 3),
    ("dev_1_week", "days", 7),
    ("dev_2_week", "days", 14),
    ("dev_1_month", "months", 1),
    ("dev_3_month", "months", 3),
    ("dev_6_month", "months", 6),
    ("dev_8_month", "months", 8),
    ("dev_12_month", "months", 12),
)


def repo_registry(events: DataFrame) -> DataFrame:
    """One row per repository seen in a create, push or pull request, with its latest creation time."""
    ev = events.filter(F.col("type").isin(*REGISTRY_TYPES) & F.col("repository").isNotNull())
    is_creation = (F.col("type") == "CreateEvent") & (F.col("object") == "repository")
    return ev.groupBy("repository").agg(F.max(F.when(is_creation, F.col("created_at"))).alias("created_at")).select(
        "repository", C.key_owner("repository").alias("owner"), C.key_name("repository").alias("name"), "created_at"
    )


def first_contributions(events: DataFrame, types: Sequence[str] = CONTRIBUTION_TYPES, by: Sequence[str] = ()) -> DataFrame:
    """Earliest time each user contributed to each repository, overall or for each value of the columns ``by``."""
    ev = events.filter(
        F.col("type").isin(*types) & F.col("repository").isNotNull() & F.col("actor").isNotNull() & F.col("created_at").isNotNull()
    )
    return ev.groupBy("repository", "actor", *by).agg(F.min("created_at").alias("first_at"))


def _growth_bucket(first_at, created_at):
    days = F.floor((C.epoch_micros(first_at) - C.epoch_micros(created_at)) / F.lit(86_400 * C.MICROS_PER_SECOND))
    out = None
    for name, kind, bound in GROWTH_BUCKETS:
        cond = days <= bound if kind == "days" else first_at < F.timestamp_add("MONTH", F.lit(bound + 1), created_at)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(first_at >= created_at, out)


def contributor_growth(first: DataFrame, registry: DataFrame, cumulative: bool = False) -> DataFrame:
    """New contributors per repository in ten exclusive buckets by how soon after creation they arrived.

    Contributions dated before the creation are left out (``event_validation_report``
    counts them). With ``cumulative`` each bucket also counts all earlier ones.
    The contributions meet the registry in an inner join, which adaptive
    execution can split when one repository has a huge number of contributors;
    repositories without contributors are added back from the per-repository
    counts, which have one row per repository.
    """
    created = registry.filter(F.col("created_at").isNotNull()).select("repository", "created_at")
    joined = first.join(created, "repository").withColumn("bucket", _growth_bucket(F.col("first_at"), F.col("created_at")))
    names = [name for name, _, _ in GROWTH_BUCKETS]
    per_repo = joined.groupBy("repository").agg(*[F.count_if(F.col("bucket") == name).alias(name) for name in names])
    counts = created.join(per_repo, "repository", "left").select(
        "repository", "created_at", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )
    if cumulative:
        running, cols = None, []
        for name in names:
            running = F.col(name) if running is None else running + F.col(name)
            cols.append(running.alias(name))
        counts = counts.select("repository", "created_at", *cols)
    return counts


def repo_push_totals(events: DataFrame) -> DataFrame:
    """Pushes and commits (sum of push sizes, null as 0) per repository."""
    pushes = events.filter((F.col("type") == "PushEvent") & F.col("repository").isNotNull())
    return pushes.groupBy("repository").agg(
        F.count(F.lit(1)).alias("pushes"), F.sum(F.coalesce("push_size", F.lit(0))).cast("long").alias("commits")
    )


def contribution_totals(events: DataFrame) -> DataFrame:
    """Pushes and commits per owner, repository and user."""
    pushes = events.filter((F.col("type") == "PushEvent") & F.col("repository").isNotNull() & F.col("actor").isNotNull())
    return pushes.groupBy("repository", "actor").agg(
        F.count(F.lit(1)).alias("pushes"), F.sum(F.coalesce("push_size", F.lit(0))).cast("long").alias("commits")
    ).select(C.key_owner("repository").alias("owner"), "repository", "actor", "pushes", "commits")


def developers_in_owned_repos(events: DataFrame, types: Sequence[str] = OWNED_REPO_TYPES) -> DataFrame:
    """Per owner: contributors summed over their repositories, and counted once across them."""
    pairs = events.filter(F.col("type").isin(*types) & F.col("repository").isNotNull() & F.col("actor").isNotNull()).select(
        "repository", "actor"
    ).distinct()
    return pairs.groupBy(C.key_owner("repository").alias("owner")).agg(
        F.count(F.lit(1)).alias("contributors_sum"), F.count_distinct("actor").alias("contributors_distinct")
    )


def activity_counts(events: DataFrame, by_actor: bool = False) -> DataFrame:
    """Event counts per type, and per actor too when asked (a null actor is its own group)."""
    keys = ["type", "actor"] if by_actor else ["type"]
    out = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    if not by_actor:
        out = out.select("type", F.lit(None).cast("string").alias("actor"), "events")
    return out


def repo_profile(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest snapshot per repository plus counts of commits, contributors, stargazers, labels, issues and pulls.

    The snapshot and all event counts come from one aggregate per repository.
    """
    ev = events.filter(F.col("repository").isNotNull())
    t = F.col("type")
    latest = F.when(F.col("snapshot").isNotNull(), F.struct(F.col("created_at"), F.col("event_id")))
    counts = ev.groupBy("repository").agg(
        F.max_by("snapshot", latest).alias("snapshot"),
        F.sum(F.when(t == "PushEvent", F.coalesce("push_size", F.lit(0))).otherwise(0)).cast("long").alias("commits"),
        F.count_distinct(F.when(t.isin(*CONTRIBUTION_TYPES), F.col("actor"))).alias("contributors"),
        F.count_distinct(F.when(t == "WatchEvent", F.col("actor"))).alias("stargazers"),
        F.count_distinct(F.when(t == "IssuesEvent", F.col("issue"))).alias("issues"),
        F.count_if(t == "PullRequestEvent").alias("pulls"),
    )
    label_counts = labels.select(
        F.concat_ws("/", "repository_owner", "repository_name").alias("repository"), F.explode("labels").alias("label")
    ).filter(F.col("label").isNotNull() & F.col("repository_owner").isNotNull() & F.col("repository_name").isNotNull()).groupBy(
        "repository"
    ).agg(F.count_distinct("label").alias("labels"))
    return counts.join(label_counts, "repository", "left").select(
        "repository",
        F.col("snapshot.id").alias("repo_id"),
        F.col("snapshot.language").alias("language"),
        F.col("snapshot.description").alias("description"),
        F.col("snapshot.stargazers").alias("snapshot_stargazers"),
        F.col("snapshot.forks").alias("snapshot_forks"),
        "commits", "contributors", "stargazers",
        F.coalesce("labels", F.lit(0)).cast("long").alias("labels"),
        "issues", "pulls",
    )


def ingest_progress(events: DataFrame) -> DataFrame:
    """Repositories seen, pushes processed and the latest push time: one row."""
    is_push = F.col("type") == "PushEvent"
    return events.agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_if(is_push).alias("pushes"),
        F.max(F.when(is_push, F.col("created_at"))).alias("last_push_at"),
    )


def pull_request_log(events: DataFrame) -> DataFrame:
    """Time, actor, repository, action, number and commit count of each pull request event."""
    return events.filter(F.col("type") == "PullRequestEvent").select(
        "event_id", "created_at", "actor", "repository", "action", "number", "pr_commits"
    )


def wiki_edit_log(events: DataFrame) -> DataFrame:
    """Time, actor and repository of each wiki edit, with the stored repository snapshot when present."""
    return events.filter(F.col("type") == "GollumEvent").select(
        "event_id", "created_at", "actor", "repository",
        F.col("snapshot.id").alias("repo_id"),
        F.col("snapshot.language").alias("language"),
        F.col("snapshot.stargazers").alias("stargazers"),
        F.col("snapshot.forks").alias("forks"),
        F.col("snapshot.has_wiki").alias("has_wiki"),
        F.col("snapshot.created_at").alias("repo_created_at"),
    )


def push_log(tracked_pushes: DataFrame) -> DataFrame:
    """The push export: one row per push to a tracked repository."""
    return tracked_pushes.filter(F.col("type") == "PushEvent").select(
        "event_id", "repository_owner", "repository_url", "repository_name",
        F.col("actor").alias("push_author"),
        F.col("created_at").alias("pushed_at"),
        F.col("url").alias("push_url"),
        F.col("push_size").alias("commits_size"),
        F.col("head").alias("head_sha1"),
    )


COLLECTIONS = {"IssuesEvent": "issues", "PushEvent": "pushes", "WatchEvent": "stargazing"}


def tracked_collections(tracked_events: DataFrame) -> DataFrame:
    """Tracked issue, push and watch events labelled with the collection they belong to."""
    collection = None
    for t, name in COLLECTIONS.items():
        collection = F.when(F.col("type") == t, F.lit(name)) if collection is None else collection.when(F.col("type") == t, F.lit(name))
    return tracked_events.filter(F.col("type").isin(*COLLECTIONS)).select(
        "event_id", collection.alias("collection"), "type", "created_at", "actor", "repository"
    )


def stargazer_series(raw: DataFrame) -> DataFrame:
    """Star count of each repository as stored at every push, issue and watch row (copies kept)."""
    rows = raw.filter(F.col("type").isin("PushEvent", "IssuesEvent", "WatchEvent")).select(
        F.col("repository.url").alias("repo_key"),
        F.col("repository.owner").alias("repo_owner"),
        F.col("repository.name").alias("repo_name"),
        F.col("repository.stargazers").alias("stargazers_count"),
        C.parse_time("created_at").alias("entry_date"),
    )
    return rows.dropna(how="any")


def language_push_checkouts(raw: DataFrame, language: str = "JavaScript") -> DataFrame:
    """Distinct ``(owner, name, url, head)`` checkouts of pushes to repositories in ``language``."""
    return raw.filter(
        (F.col("type") == "PushEvent") & F.col("repository").isNotNull() & F.col("payload.head").isNotNull()
        & (F.col("repository.language") == language)
    ).select(
        F.col("repository.owner").alias("owner"), F.col("repository.name").alias("name"),
        F.col("repository.url").alias("url"), F.col("payload.head").alias("head"),
    ).distinct()


def ordered_event_page(events: DataFrame, offset: int = 0, n: int = 100, event_type: str | None = None) -> DataFrame:
    """Rows ``offset+1`` to ``offset+n`` of the events in time order (nulls last, then event id), ranked.

    The page is the feature here: Spark plans ``orderBy().offset().limit()`` as a
    per-partition top-k, so only ``offset + n`` rows per partition are kept.
    """
    from pyspark.sql import Window

    ev = events if event_type is None else events.filter(F.col("type") == event_type)
    order = [F.col("created_at").asc_nulls_last(), F.col("event_id").asc()]
    page = ev.select("event_id", "created_at", "type", "actor", "repository").orderBy(*order).offset(offset).limit(n)
    # The page holds at most n rows, so numbering it in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(rank.cast("long").alias("rank"), "event_id", "created_at", "type", "actor", "repository")
