"""Enrichment from stored API responses: skills, working hours, languages, renames and code quality.

Responses were fetched earlier and stored as ``(kind, key, status, body,
fetched_at)``. Every job picks the latest response per key, parses the JSON
body with an explicit schema (``from_json``) and joins it to the archive on
an equality key, so the work is JVM-side and partitioned by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C
from forgetrail.operators.labels import latest_responses

COMPARE_SCHEMA = "files array<struct<filename:string>>"
PROFILE_SCHEMA = "timezone string, usage struct<day:array<bigint>, events:array<struct<type:string, day:array<bigint>>>>"
LANGUAGES_SCHEMA = "map<string,bigint>"
COMPLEXITY_SCHEMA = (
    "reports array<struct<path:string, maintainability:double, aggregate:struct<sloc:string, cyclomatic:double, "
    "cyclomaticDensity:double, halstead:struct<difficulty:double, volume:double, effort:double, bugs:double, time:double>>>>"
)


def latest_ok(responses: DataFrame, kind: str) -> DataFrame:
    """Keys whose latest response of ``kind`` succeeded, with that response's body."""
    return latest_responses(responses, kind).filter(F.col("status") == 200).select("key", "body")


def distinct_pushers(events: DataFrame) -> DataFrame:
    return events.filter((F.col("type") == "PushEvent") & F.col("actor").isNotNull()).select(F.col("actor").alias("login")).distinct()


def developer_skills(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Per user and file extension, files changed over all their pushes (each file once per push)."""
    pushes = events.filter((F.col("type") == "PushEvent") & F.col("actor").isNotNull()).select(
        "event_id", "actor", C.compare_api_url("url").alias("key")
    ).filter(F.col("key").isNotNull())
    compares = latest_ok(responses, "compare").select("key", F.from_json("body", COMPARE_SCHEMA).alias("b"))
    files = pushes.join(compares, "key").select("event_id", "actor", F.explode(F.col("b.files.filename")).alias("filename"))
    per_push = files.filter(F.col("filename").isNotNull()).select("event_id", "actor", "filename").distinct()
    return per_push.groupBy("actor", C.file_extension("filename").alias("extension")).agg(F.count(F.lit(1)).alias("files"))


def commits_per_skill(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Commits per developer, repository and skill (file extension), the developer's total in it and the repository's share.

    All commits of a push count once for each extension among its changed
    files, over every successful compare response of the push.
    """
    changed = responses.filter((F.col("kind") == "compare") & (F.col("status") == 200)).select(
        "key", F.explode(F.from_json("body", COMPARE_SCHEMA)["files"]["filename"]).alias("filename")
    )
    skills = changed.filter(F.col("filename").isNotNull()).select("key", C.file_extension("filename").alias("skill")).distinct()
    pushes = events.filter((F.col("type") == "PushEvent") & F.col("actor").isNotNull() & F.col("repository").isNotNull()).select(
        "actor", "repository", F.coalesce("push_size", F.lit(0)).alias("commits"), C.compare_api_url("url").alias("key")
    )
    per = pushes.join(skills, "key").groupBy("actor", "repository", "skill").agg(F.sum("commits").cast("long").alias("repo_commits"))
    totals = per.groupBy("actor", "skill").agg(F.sum("repo_commits").cast("long").alias("total_commits"))
    share = F.when(F.col("total_commits") != 0, F.col("repo_commits") / F.col("total_commits"))
    return per.join(totals, ["actor", "skill"]).select("actor", "repository", "skill", "repo_commits", "total_commits", share.alias("share"))


def _profiles(events: DataFrame, responses: DataFrame) -> DataFrame:
    profiles = latest_ok(responses, "profile").select(F.col("key").alias("login"), F.from_json("body", PROFILE_SCHEMA).alias("p"))
    return distinct_pushers(events).join(profiles, "login")


def working_hours(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Per pusher with a stored profile: peak hour of overall activity, and time zone."""
    return _profiles(events, responses).select(
        "login", C.peak_index(F.col("p.usage.day")).alias("peak_hour"), F.col("p.timezone").alias("timezone")
    )


def commit_hours(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Per pusher: peak hour of the last push entry of the stored profile's event breakdown."""
    entry = F.try_element_at(F.filter(F.col("p.usage.events"), lambda e: e["type"] == "PushEvent"), F.lit(-1))
    return _profiles(events, responses).select("login", entry.alias("e"), F.col("p.timezone").alias("timezone")).filter(
        F.col("e").isNotNull()
    ).select("login", C.peak_index(F.col("e.day")).alias("peak_hour"), "timezone")


def sample_projects(sample: DataFrame, projects: DataFrame) -> DataFrame:
    """Id and URL of each sampled project, and the number of distinct sampled ids (matched or not)."""
    sampled = sample.select(F.count_distinct("repo_id")).scalar()
    ids = sample.select(F.col("repo_id").alias("id")).distinct()
    return ids.join(projects.select("id", "url"), "id").select("id", "url", sampled.alias("sampled_ids"))


def current_names(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """For ``full_name`` keys, the current name from the latest stored redirect (200), else the key itself."""
    redirects = latest_responses(responses, "redirect").select(
        F.col("key").alias("full_name"), F.col("status").alias("redirect_status"), F.col("body").alias("redirect_body")
    )
    j = keys.join(redirects, "full_name", "left")
    ok = F.col("redirect_status") == 200
    current = F.when(ok, F.coalesce(C.repo_key("redirect_body"), F.col("full_name"))).otherwise(F.col("full_name"))
    return j.withColumn("current_name", current).drop("redirect_body").withColumn(
        "is_redirected", F.coalesce(ok & (F.col("current_name") != F.col("full_name")), F.lit(False))
    )


def resolve_renames(sampled: DataFrame, responses: DataFrame) -> DataFrame:
    """Current ``owner/name`` of each sampled project from the latest stored redirect."""
    base = sampled.select("id", C.repo_key("url").alias("full_name"))
    return current_names(base, responses).select("id", "full_name", "current_name", "redirect_status", "is_redirected")


def repo_rename_map(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Every repository key seen in the archive with its current name and whether it was renamed."""
    keys = events.filter(F.col("repository").isNotNull()).select(F.col("repository").alias("full_name")).distinct()
    return current_names(keys, responses).select(F.col("full_name").alias("repository"), "current_name", "is_redirected")


def repo_languages(renamed: DataFrame, responses: DataFrame) -> DataFrame:
    """Bytes per language of each sampled repository whose redirect succeeded."""
    ok = renamed.filter(F.col("redirect_status") == 200)
    langs = latest_ok(responses, "languages").select(F.col("key").alias("current_name"), F.from_json("body", LANGUAGES_SCHEMA).alias("m"))
    j = ok.join(langs, "current_name")
    return j.select(
        "id", F.explode("m").alias("language", "bytes"), "is_redirected", "current_name"
    ).select(
        "id", "language", "bytes", F.col("is_redirected").cast("int").alias("redirected"),
        C.api_repo_url("current_name").alias("url"), F.col("current_name").alias("full_name"),
    )


def failed_lookups(renamed: DataFrame, responses: DataFrame) -> DataFrame:
    """Sampled ids whose redirect or language lookup failed; deleted (404) repositories are skipped."""
    langs = latest_responses(responses, "languages").select(F.col("key").alias("current_name"), F.col("status").alias("lang_status"))
    j = renamed.join(langs, "current_name", "left")
    rs, ls = F.col("redirect_status"), F.col("lang_status")
    stage = F.when(rs.isNull() | ~rs.isin(200, 404), F.lit("redirect")).when((rs == 200) & (ls.isNull() | (ls != 200)), F.lit("languages"))
    return j.select("id", stage.alias("stage")).filter(F.col("stage").isNotNull())


def code_quality_reports(checkouts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per pushed head with a stored complexity report: its files with size, complexity and Halstead measures."""
    reports = latest_ok(responses, "complexity").select("key", F.from_json("body", COMPLEXITY_SCHEMA).alias("b"))
    heads = checkouts.select("owner", "name", "head").distinct()
    c = heads.select("owner", "name", "head", F.concat_ws("", "owner", F.lit("/"), "name", F.lit("@"), "head").alias("key"))
    j = c.join(reports, "key")
    prefix = F.concat(F.col("owner"), F.lit("/"), F.col("name"), F.lit("/"))

    def file_row(r):
        pos = F.position(prefix, r["path"])
        stripped = F.when(pos > 0, F.substr(r["path"], pos + F.length(prefix))).otherwise(r["path"])
        agg = r["aggregate"]
        return F.struct(
            stripped.alias("path"),
            agg["sloc"].alias("sloc"),
            agg["cyclomatic"].alias("cyclomatic"),
            agg["cyclomaticDensity"].alias("cyclomatic_density"),
            agg["halstead"]["difficulty"].alias("difficulty"),
            agg["halstead"]["volume"].alias("volume"),
            agg["halstead"]["effort"].alias("effort"),
            agg["halstead"]["bugs"].alias("bugs"),
            agg["halstead"]["time"].alias("time"),
            r["maintainability"].alias("maintainability"),
        )

    files = F.coalesce(F.transform(F.col("b.reports"), file_row), F.array().cast(
        "array<struct<path:string,sloc:string,cyclomatic:double,cyclomatic_density:double,difficulty:double,volume:double,"
        "effort:double,bugs:double,time:double,maintainability:double>>"
    ))
    return j.select("owner", "name", "head", files.alias("files"))


def developer_code_quality(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Per user, mean maintainability and cyclomatic complexity of files at heads they pushed.

    One row per (user, repository) and one per user with a null repository,
    from a single ``rollup`` aggregation.
    """
    pairs = events.filter((F.col("type") == "PushEvent") & F.col("actor").isNotNull()).select("actor", "repository", "head").distinct()
    r = reports.select(F.concat_ws("/", "owner", "name").alias("repository"), "head", "files")
    files = pairs.join(r, ["repository", "head"]).select("actor", "repository", F.explode("files").alias("f"))
    agg = files.rollup("actor", "repository").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("files"),
        F.avg("f.maintainability").alias("mean_maintainability"),
        F.avg("f.cyclomatic").alias("mean_cyclomatic"),
    )
    return agg.filter(F.col("gid") < 3).select("actor", "repository", "files", "mean_maintainability", "mean_cyclomatic")
