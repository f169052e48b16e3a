"""Repositories followed through renames, and developers within repositories."""

from __future__ import annotations

import pytest

from forgetrail.operators import repositories
from forgetrail.plans import activity, enrichment

from compare import same, spark_rows


def followed(successors: dict[str, str]) -> dict[str, str]:
    """The end of each chain, step by step."""
    ends = {}
    for name in successors:
        seen = [name]
        while seen[-1] in successors and seen[-1] not in seen[:-1]:
            seen.append(successors[seen[-1]])
        ends[name] = min(seen[seen.index(seen[-1]):]) if seen[-1] in successors else seen[-1]
    return ends


@pytest.mark.parametrize("successors", [
    {"a/1": "a/2", "a/2": "a/3", "a/3": "a/4", "a/4": "a/5"},
    {"l/3": "l/1", "l/1": "l/2", "l/2": "l/3"},
    {f"t/{i:02}": f"t/{i + 1:02}" for i in range(20)} | {"t/20": "t/17", "a/1": "t/18", "b/1": "b/2", "c/1": "c/2", "c/2": "c/1"},
    {},
])
def test_renames_are_followed_to_their_end(spark, successors):
    found = repositories.final_names(spark.createDataFrame(list(successors.items()), "name string, next string"))
    assert {r["name"]: r["current"] for r in found.collect()} == followed(successors)


def test_totals_join_the_names_of_a_repository(spark):
    # Made-up events and redirects: a/x became b/x, then c/x.
    events = spark.createDataFrame(
        [("PushEvent", "a/x", "ann", 2), ("PushEvent", "c/x", "ann", 3), ("PullRequestEvent", "b/x", "bob", None), ("WatchEvent", "a/x", "eve", None), ("PushEvent", "z/z", None, 1)],
        "type string, repository string, actor string, push_size long",
    ).selectExpr("*", "timestamp'2013-01-01' as created_at")
    redirects = spark.createDataFrame(
        [("redirect", "a/x", 200, "https://codehub.example/b/x", 1), ("redirect", "b/x", 200, "https://codehub.example/c/x", 1), ("redirect", "b/x", 404, None, 0)],
        "kind string, key string, status int, body string, fetched_at long",
    )
    found = {r["repository"]: (r["names"], r["pushes"], r["commits"], r["contributors"]) for r in repositories.renamed_repository_totals(events, redirects).collect()}
    assert found == {"c/x": (["a/x", "b/x", "c/x"], 2, 5, 2), "z/z": (["z/z"], 1, 1, 0)}


def test_every_event_counts_for_one_repository(spark, odd_root):
    totals = enrichment.renamed_repository_totals(spark, odd_root)
    per_name = activity.repo_push_totals(spark, odd_root)
    assert spark_rows(totals.selectExpr("sum(pushes)", "sum(commits)")) == spark_rows(per_name.selectExpr("sum(pushes)", "sum(commits)"))


def test_developers_within_repositories_agree_with_the_single_jobs(spark, sf001):
    table = enrichment.developer_repository_attributes(spark, sf001)
    spent = activity.time_in_repo(spark, sf001).selectExpr("actor", "repository", "seconds")
    assert same(spark_rows(table.filter("seconds is not null").select("login", "repository", "seconds")), spark_rows(spent))
    share = activity.commit_share(spark, sf001).selectExpr("actor", "repository", "repo_commits", "share")
    assert same(spark_rows(table.join(share.selectExpr("actor login", "repository"), ["login", "repository"], "left_semi").select("login", "repository", "commits", "share")), spark_rows(share))
    comments = activity.discussion_counts(spark, sf001).selectExpr("actor", "repository", "commit_comments + issue_comments + review_comments")
    assert same(spark_rows(table.filter("comments > 0").select("login", "repository", "comments")), spark_rows(comments))
    quality = enrichment.developer_code_quality(spark, sf001).filter("repository is not null")
    assert same(spark_rows(table.filter("files > 0").select("login", "repository", "files", "mean_maintainability", "mean_cyclomatic")), spark_rows(quality))
