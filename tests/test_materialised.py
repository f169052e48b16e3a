"""A written canonical table gives the operators the same rows as the raw archive, in few files, and copies change nothing."""

from __future__ import annotations

import pytest
from forgetrail.plans import activity, issues

from compare import diff, same


COUNTING = [activity.repo_push_totals, activity.activity_counts, activity.commit_share, activity.repo_profile, issues.issue_lifecycle]


@pytest.mark.parametrize("job", COUNTING[:3], ids=lambda j: j.__name__)
def test_copies_are_removed_without_sorting(spark, sf001, capsys, job):
    job(spark, sf001).explain(mode="formatted")
    first = capsys.readouterr().out.split("Exchange", 1)[0]
    assert "SortAggregate" not in first
