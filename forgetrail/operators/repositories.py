"""Repositories over all the names they have had, and the people they depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetrail.functions import columns as C
from forgetrail.operators.contributors import CONTRIBUTION_TYPES
from forgetrail.sinks.intermediate import stored


def renames(responses: DataFrame) -> DataFrame:
    """``(name, next)`` of each repository that its latest stored redirect sends to another name."""
    latest = responses.filter("kind = 'redirect'").groupBy(F.col("key").alias("name")).agg(F.max(F.struct("fetched_at", "status", "body")).alias("r"))
    return latest.filter("r.status = 200").select("name", C.repo_key("r.body").alias("next")).filter("next is not null and next != name")


def final_names(successors: DataFrame) -> DataFrame:
    """``(name, current)`` of each renamed repository at the end of its chain of ``successors`` (name, next).

    By pointer jumping: each round doubles the distance to which a name points,
    so the number of rounds grows with the logarithm of the longest chain. Names
    that run into a loop get its smallest name: ``least`` is the smallest within
    that distance, which in the end is longer than any loop and the way to it.
    """
    jumps, reach = stored(successors.withColumn("least", F.col("next"))), 1
    before = None
    while True:
        ahead = jumps.select(F.col("name").alias("next"), F.col("next").alias("beyond"), F.col("least").alias("later"))
        joined = stored(jumps.join(ahead, "next", "left"))
        moving = joined.filter("beyond is not null").count()
        if not moving or (moving == before and reach >= moving):
            return joined.select("name", F.coalesce("later", "next").alias("current"))
        jumps = joined.select("name", F.coalesce("beyond", "next").alias("next"), F.least("least", "later").alias("least"))
        before, reach = moving, 2 * reach


def renamed_repository_totals(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Totals per repository over all of its names. ``events`` are distinct canonical events.

    Events are summed per name and actor first, so names are joined to sums and a
    contributor counts once, however many names they used.
    """
    push = F.col("type") == "PushEvent"
    by_name = events.filter("repository is not null").groupBy("repository", "actor").agg(
        F.count_if(push).alias("pushes"), F.coalesce(F.sum(F.when(push, F.col("push_size"))), F.lit(0)).alias("commits"),
        (F.bool_or(F.col("type").isin(*CONTRIBUTION_TYPES)) & F.col("actor").isNotNull()).alias("contributed"),
        F.min("created_at").alias("first"), F.max("created_at").alias("last"),
    )
    named = by_name.join(final_names(renames(responses)), F.col("repository") == F.col("name"), "left")
    by_actor = named.groupBy(F.coalesce("current", "repository").alias("current"), "actor").agg(
        *[F.sum(c).alias(c) for c in ("pushes", "commits")], F.bool_or("contributed").alias("contributed"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.sort_array(F.collect_set("repository")).alias("names"),
    )
    return by_actor.groupBy(F.col("current").alias("repository")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("names"), F.sum("pushes").alias("pushes"), F.sum("commits").alias("commits"),
        F.count_if("contributed").alias("contributors"), F.min("first").alias("first_event_at"), F.max("last").alias("last_event_at"),
    )


def repository_core_developers(pushes: DataFrame) -> DataFrame:
    """The fewest developers who together made at least half of each repository's commits. ``pushes`` are distinct push events.

    Order and running sums cover one row per developer, not per push.
    """
    people = pushes.filter("repository is not null and actor is not null").groupBy("repository", "actor").agg(
        F.sum(F.greatest(F.coalesce("push_size", F.lit(0)), F.lit(0))).alias("commits")
    ).filter("commits > 0")
    order = Window.partitionBy("repository").orderBy(F.desc("commits"), "actor")
    before = F.coalesce(F.sum("commits").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = people.groupBy("repository").agg(F.count("*").alias("developers"), F.sum("commits").alias("all"), F.max("commits").alias("top"))
    core = people.select("*", before.alias("before"), F.row_number().over(order).alias("place")).join(totals, "repository").filter("2 * before < all")
    return core.groupBy("repository", "developers", "all", "top").agg(F.sort_array(F.collect_list(F.struct("place", "actor"))).alias("core")).select(
        "repository", "developers", F.col("all").alias("commits"), F.col("core.actor").alias("core"),
        F.size("core").cast("long").alias("core_size"), (F.col("top") / F.col("all")).alias("top_share"),
    )
