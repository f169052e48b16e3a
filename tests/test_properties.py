"""Properties that hold whatever the data: consistency between jobs and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgetrail.operators import canonical, contributors, issues
from forgetrail.plans import activity
from forgetrail.plans.common import events

from compare import diff, same, spark_rows


def test_contribution_totals_sum_to_repo_totals(spark, sf001):
    per_user = activity.contribution_totals(spark, sf001).groupBy("repository").agg(F.sum("commits").alias("c"), F.sum("pushes").alias("p"))
    pushes = events(spark, sf001, "PushEvent").filter(F.col("actor").isNotNull())
    per_repo = contributors.repo_push_totals(pushes).select("repository", F.col("commits").alias("c"), F.col("pushes").alias("p"))
    a, b = spark_rows(per_user), spark_rows(per_repo)
    assert same(a, b), diff(a, b)


def test_survival_never_rises(spark, sf001):
    from forgetrail.plans import issues as issue_jobs

    rows = sorted((r["t"], r["survival"]) for r in issue_jobs.issue_survival_curve(spark, sf001).collect())
    assert all(b <= a + 1e-12 for (_, a), (_, b) in zip(rows, rows[1:]))
    assert all(0.0 <= s <= 1.0 for _, s in rows)


def test_results_ignore_partitioning_and_order(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/archive_events.parquet")
    tracked = spark.read.parquet(f"{sf001}/tracked_repos.parquet")
    results = []
    for n in (1, 5, 13):
        shuffled = raw.repartition(n).orderBy(F.rand(seed=n))
        ev = canonical.canonical_events(shuffled)
        results.append(spark_rows(issues.issue_lifecycle(ev, tracked)))
        results.append(spark_rows(contributors.first_contributions(ev)))
    assert same(results[0], results[2]) and same(results[0], results[4])
    assert same(results[1], results[3]) and same(results[1], results[5])
