"""Physical plans: type filters reach the Parquet scan, no Python runs outside page parsing, no pair-emitting joins."""

from __future__ import annotations

import pytest

from forgetrail.plans import activity, enrichment, issues


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job,event_type", [
    (activity.repo_push_totals, "PushEvent"),
    (activity.commit_gaps, "PushEvent"),
    (issues.pending_enrichment, "IssuesEvent"),
    (activity.wiki_edit_log, "GollumEvent"),
])
def test_type_filter_reaches_scan(spark, sf001, capsys, job, event_type):
    text = plan_text(job(spark, sf001), capsys)
    assert f"EqualTo(type,{event_type})" in text or f"In(type, [{event_type}" in text, text[:3000]


@pytest.mark.parametrize("job", [
    activity.developer_attributes, issues.issue_survival_at_times, enrichment.star_smooth_trend,
    activity.repo_profile, enrichment.sample_projects,
])
def test_no_python_and_no_pair_joins(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(activity.usual_commit_hour(spark, sf001), capsys)
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "description" not in read_schema
    assert "payload:struct<actor:string>" in read_schema


@pytest.mark.parametrize("job", [activity.event_validation_report, activity.commit_share_by_language])
def test_archive_is_read_twice_at_most(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert text.count("archive_events.parquet]") <= 2
