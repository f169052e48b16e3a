"""Golden cases worked out by hand: lifecycles, growth buckets, survival and the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgetrail.functions import columns as C
from forgetrail.operators import contributors, issues, survival


def ts(s):
    return dt.datetime.fromisoformat(s)


EVENT_SCHEMA = (
    "event_id string, type string, created_at timestamp, issue long, action string, repository string, "
    "web_start_date timestamp, web_opened_author string, web_closed_date timestamp, web_closed_author string"
)


def issue_rows(issue, actions, web=None):
    """Events of one issue, one day apart, with optional page data on the n-th event."""
    web = web or {}
    out = []
    for i, a in enumerate(actions):
        w = web.get(i, {})
        out.append((f"f#{issue:04d}{i}", "IssuesEvent", ts(f"2013-01-{i + 1:02d}T00:00:00"), issue, a, "o/r",
                    w.get("start"), w.get("opener"), w.get("closed"), w.get("closer")))
    return out


LIFECYCLE_CASES = {
    1: (["closed"], ("closed", False, True)),
    2: (["opened"], ("opened", True, False)),
    3: (["reopened"], ("reopened", False, False)),
    4: (["opened", "closed"], ("closed", True, True)),
    5: (["opened", "reopened"], ("reopened", True, False)),
    6: (["reopened", "reopened"], ("reopened", False, False)),
    7: (["reopened", "closed"], ("closed", False, True)),
    8: (["closed", "reopened"], ("reopened", False, False)),
    9: (["closed", "closed"], ("closed", False, True)),
    10: (["opened", "opened"], None),
    11: (["closed", "opened"], None),
    12: (["assigned"], None),
    13: (["opened", "closed", "reopened", "closed"], ("closed", True, True)),
}


def test_lifecycle_first_and_last_rules(spark):
    rows = [r for i, (acts, _) in LIFECYCLE_CASES.items() for r in issue_rows(i, acts)]
    out = {r["issue"]: r for r in issues.issue_lifecycle(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    for i, (acts, want) in LIFECYCLE_CASES.items():
        if want is None:
            assert i not in out, i
            continue
        status, has_open, has_close = want
        assert out[i]["status"] == status, i
        assert (out[i]["opened_at"] is not None) == has_open, i
        assert (out[i]["closed_at"] is not None) == has_close, i
    assert out[13]["closed_at"] == ts("2013-01-04T00:00:00")


def test_lifecycle_durations(spark):
    rows = [("f#1", "IssuesEvent", ts("2013-01-01T00:00:00"), 1, "opened", "o/r", None, None, None, None),
            ("f#2", "IssuesEvent", ts("2013-01-02T12:00:00"), 1, "closed", "o/r", None, None, None, None)]
    r = issues.issue_lifecycle(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()[0]
    assert (r["diff_in_minutes"], r["diff_in_hours"], r["diff_in_days"]) == (2160.0, 36.0, 1.5)


def test_enriched_backfill_reads_only_first_event(spark):
    closed = ts("2013-02-01T00:00:00")
    rows = issue_rows(1, ["opened", "reopened"], {0: {"closed": closed, "closer": "ann", "opener": "bob"}})
    rows += issue_rows(2, ["opened", "reopened"], {1: {"closed": closed, "closer": "ann"}})
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    plain = {r["issue"]: r["status"] for r in issues.issue_lifecycle(df).collect()}
    enriched = {r["issue"]: r for r in issues.issue_lifecycle_enriched(df).collect()}
    assert plain == {1: "reopened", 2: "reopened"}
    assert enriched[1]["status"] == "closed" and enriched[1]["closed_at"] == closed
    assert enriched[1]["opened_by"] == "bob" and enriched[1]["closed_by"] == "ann"
    assert enriched[2]["status"] == "reopened" and enriched[2]["closed_by"] is None


GROWTH_CASES = [
    ("2012-12-31T23:59:59", None),
    ("2013-01-02T23:59:59", "dev_1_day"),
    ("2013-01-03T00:00:00", "dev_2_day"),
    ("2013-01-15T23:59:59", "dev_2_week"),
    ("2013-01-16T00:00:00", "dev_1_month"),
    ("2013-02-28T23:59:59", "dev_1_month"),
    ("2013-03-01T00:00:00", "dev_3_month"),
    ("2014-01-31T23:59:59", "dev_12_month"),
    ("2014-02-01T00:00:00", None),
]


@pytest.mark.parametrize("cumulative", [False, True])
def test_growth_bucket_edges(spark, cumulative):
    first = spark.createDataFrame(
        [("o/r", f"u{i}", ts(t)) for i, (t, _) in enumerate(GROWTH_CASES)], "repository string, actor string, first_at timestamp"
    )
    registry = spark.createDataFrame([("o/r", "o", "r", ts("2013-01-01T00:00:00")), ("o/empty", "o", "empty", ts("2013-01-01T00:00:00")),
                                      ("o/none", "o", "none", None)], "repository string, owner string, name string, created_at timestamp")
    out = {r["repository"]: r.asDict() for r in contributors.contributor_growth(first, registry, cumulative).collect()}
    assert set(out) == {"o/r", "o/empty"}
    names = [n for n, _, _ in contributors.GROWTH_BUCKETS]
    want = {n: sum(1 for _, b in GROWTH_CASES if b == n) for n in names}
    if cumulative:
        running = 0
        for n in names:
            running += want[n]
            want[n] = running
    assert {n: out["o/r"][n] for n in names} == want
    assert all(out["o/empty"][n] == 0 for n in names)


def test_kaplan_meier_golden(spark):
    rows = [(1, 1.0, True), (2, 2.0, True), (3, 2.0, False), (4, 3.0, True), (5, 5.0, False), (6, 8.0, True)]
    df = spark.createDataFrame(rows, "issue long, days_open double, observed boolean")
    curve = {r["t"]: r for r in survival.kaplan_meier(df).collect()}
    want = {1.0: (6, 1, 0.833333, 0.152145, 0.582655, 1.0), 2.0: (5, 1, 0.666667, 0.192450, 0.378606, 1.0),
            3.0: (3, 1, 0.444444, 0.222222, 0.166808, 1.0), 5.0: (2, 0, 0.444444, 0.222222, 0.166808, 1.0),
            8.0: (1, 1, 0.0, None, None, None)}
    assert set(curve) == set(want)
    for t, (n, d, s, se, lo, hi) in want.items():
        r = curve[t]
        assert (r["at_risk"], r["events"]) == (n, d)
        assert r["survival"] == pytest.approx(s, abs=1e-6)
        for got, exp in ((r["std_err"], se), (r["lower"], lo), (r["upper"], hi)):
            assert (got is None and exp is None) or got == pytest.approx(exp, abs=1e-6)


def test_survival_at_times(spark):
    rows = [(1, 1.0, True), (2, 2.0, True), (3, 2.0, False), (4, 3.0, True), (5, 5.0, False), (6, 8.0, True)]
    df = spark.createDataFrame(rows, "issue long, days_open double, observed boolean")
    out = {r["time"]: r for r in survival.survival_at(df, survival.kaplan_meier(df), (0.5, 2, 4, 8, 10)).collect()}
    assert set(out) == {0.5, 2.0, 4.0, 8.0}
    assert out[0.5]["survival"] == 1.0 and out[0.5]["std_err"] is None and out[0.5]["at_risk"] == 6
    assert out[2.0]["survival"] == pytest.approx(0.666667, abs=1e-6) and out[2.0]["events"] == 2
    assert out[4.0]["survival"] == pytest.approx(0.444444, abs=1e-6) and out[4.0]["at_risk"] == 2 and out[4.0]["events"] == 1
    assert out[8.0]["survival"] == 0.0 and out[8.0]["events"] == 1


def col_values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_time(spark):
    got = col_values(spark, ["2012-03-11T00:00:06-08:00", "2012/03/11 00:00:06 -0800", "2013-09-01T12:00:00Z",
                             "0000-00-00 00:00:00", "2013-09-01", None], C.parse_time)
    assert got == [ts("2012-03-11T08:00:06"), ts("2012-03-11T08:00:06"), ts("2013-09-01T12:00:00"), None, None, None]


def test_localize(spark):
    df = spark.createDataFrame([(ts("2013-01-01T12:00:00"),)], "v timestamp")
    assert df.select(C.localize("v", "Etc/GMT-7")).collect()[0][0] == ts("2013-01-01T05:00:00")


def test_login_and_key_functions(spark):
    assert col_values(spark, ["ann", '{"id":1,"login":"ann"}', None], C.unwrap_login) == ["ann", "ann", None]
    assert col_values(spark, ["https://api.codehub.example/repos/o/n", "https://codehub.example/o/n/", "o/n", "x", None],
                      C.repo_key) == ["o/n", "o/n", "o/n", None, None]
    assert col_values(spark, ["https://api.codehub.example/repos/o/n", "https://codehub.example/o/n", "https://api.codehub.example/o/n", "o/n"],
                      C.strip_host) == ["o/n", "o/n", "o/n", "o/n"]


def test_reconcile(spark):
    df = spark.createDataFrame([("ann", None, "ann"), ("ann", "bob", None), (None, None, None)], "a string, b string, c string")
    value, conflict = C.reconcile([F.col("a"), F.col("b"), F.col("c")])
    assert [tuple(r) for r in df.select(value, conflict).collect()] == [("ann", False), ("ann", True), (None, False)]


def test_file_extension(spark):
    paths = ["a/b.py", "x.tar.gz", "A.JS", "a/.env.local", ".gitignore", "a.b/Makefile", "f.", "..x"]
    assert col_values(spark, paths, C.file_extension) == ["py", "gz", "JS", "local", "", "", "", ""]


def test_peak_index_and_flags(spark):
    df = spark.createDataFrame([([1, 5, 5],), ([],), (None,)], "h array<long>")
    assert [r[0] for r in df.select(C.peak_index("h")).collect()] == [1, None, None]
    assert col_values(spark, ["True", " false ", "1", "0", "", "None", None], C.to_flag) == [1, 0, 1, 0, None, None, None]


def test_whole_number(spark):
    assert col_values(spark, ["12", "12.0", "12.5", "abc", None], C.whole_number) == [12, 12, None, None, None]


def test_session_conf_sizes_shuffles():
    from forgetrail.session import session_conf, shuffle_partitions

    assert shuffle_partitions(0, 8) == 16
    assert shuffle_partitions(100 * 2**40, 8000) == 819200
    conf = session_conf(10 * 2**30, 8)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true" and conf["spark.sql.session.timeZone"] == "UTC"


def test_in_range_and_repo_creations(spark):
    from forgetrail.operators import canonical

    df = spark.createDataFrame(
        [("a", "CreateEvent", ts("2013-01-01T00:00:00"), "repository"), ("b", "CreateEvent", ts("2013-01-02T00:00:00"), "branch"),
         ("c", "CreateEvent", ts("2013-01-03T00:00:00"), None), ("d", "PushEvent", ts("2013-01-04T00:00:00"), None)],
        "event_id string, type string, created_at timestamp, object string",
    )
    assert [r[0] for r in canonical.in_range(df, "2013-01-02", "2013-01-04").orderBy("event_id").collect()] == ["b", "c"]
    assert [r[0] for r in canonical.repo_creations(df).collect()] == ["a"]
    assert sorted(r[0] for r in canonical.repo_creations(df, keep_untyped=True).collect()) == ["a", "c"]


def test_validation_report_counts(spark):
    from forgetrail.operators.validation import validate_events

    # Made-up stored rows: three push rows (one a repeat) and one create.
    events = spark.createDataFrame(
        [("c", "CreateEvent", ts("2013-01-05T00:00:00"), "own", "o/r", "repository", []),
         ("p1", "PushEvent", ts("2013-01-01T00:00:00"), " ", "o/r", None, []),
         ("p2", "PushEvent", ts("2013-01-10T00:00:00"), "ann", "o/r", None, ["actor"])],
        "event_id string, type string, created_at timestamp, actor string, repository string, object string, conflicts array<string>",
    )
    out = {r["type"]: r.asDict() for r in validate_events(events.union(events.filter("event_id = 'p1'"))).collect()}
    assert out["PushEvent"] == {"type": "PushEvent", "events": 2, "no_time": 0, "no_actor": 1, "no_repository": 0,
                                "conflicting": 1, "before_creation": 1, "repeated_rows": 1}
    assert out["CreateEvent"]["before_creation"] == 0 and out["CreateEvent"]["repeated_rows"] == 0


@pytest.mark.parametrize("text, instant", [
    ("2012-03-11T00:00:06.1234567-08:00", "2012-03-11T08:00:06.123456"), ("2012-03-11T00:00Z", "2012-03-11T00:00:00"),
    ("2013-09-01T12:00:00Z", "2013-09-01T12:00:00"), ("2011/05/01 12:00:06 -0700", "2011-05-01T19:00:06"),
    ("2012-03-11", None), ("0000-00-00 00:00:00", None), (None, None),
])
def test_every_iso_form_is_parsed(spark, text, instant):
    got = spark.createDataFrame([(text,)], "t string").select(C.parse_time("t").alias("t")).first()["t"]
    assert got == (ts(instant) if instant else None)


@pytest.mark.parametrize("url, key", [
    ("https://codehub.example/foo", None), ("https://codehub.example/o/r", "o/r"), ("https://codehub.example/o/r/", "o/r"), ("o/r", "o/r"), ("r", None),
])
def test_a_host_is_no_owner(spark, url, key):
    assert spark.createDataFrame([(url,)], "u string").select(C.repo_key("u").alias("k")).first()["k"] == key


@pytest.mark.parametrize("micros, days", [(431_970_000, 0.0), (432_000_000, 0.01), (-432_000_000, -0.01), (86_400_000_000 * 4000, 4000.0)])
def test_elapsed_rounds_once(spark, micros, days):
    df = spark.createDataFrame([(micros,)], "m long").select(F.timestamp_micros(F.lit(0)).alias("a"), F.timestamp_micros("m").alias("b"))
    assert df.select(C.elapsed("a", "b", "days").alias("d")).first()["d"] == days
