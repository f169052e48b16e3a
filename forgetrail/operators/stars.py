"""Project popularity against developer traits: the joined dataset and its trend lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C

FLAG_COLUMNS = {
    "fork": "repository_fork",
    "has_wiki": "repository_has_wiki",
    "has_issues": "repository_has_issues",
    "has_downloads": "repository_has_downloads",
}

TREND_COLUMNS = ["x", "slope", "intercept", "r2", "n"]


def project_dataset(stars: DataFrame, averages: DataFrame) -> DataFrame:
    """Starred projects joined to developer averages, with repository flags as 0/1."""
    j = stars.join(averages, "repository_url").filter(F.col("stargazers_count") > 0)
    return j.select(
        "repository_url", "stargazers_count",
        *[C.to_flag(src).alias(name) for name, src in FLAG_COLUMNS.items()],
        F.col("average_work_for_company").alias("work_for_company"),
        F.col("average_followers").alias("followers"),
    )


def trend_pairs(dataset: DataFrame) -> DataFrame:
    """Long ``(x_name, x, y)`` pairs for the two trends; log followers drops values <= 0."""
    pairs = F.array(
        F.struct(F.lit("work_for_company").alias("x_name"), F.col("work_for_company").cast("double").alias("x")),
        F.struct(F.lit("log_followers").alias("x_name"), F.when(F.col("followers") > 0, F.log("followers")).alias("x")),
    )
    return dataset.select(F.explode(pairs).alias("p"), F.col("stargazers_count").cast("double").alias("y")).select(
        "p.x_name", "p.x", "y"
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def linear_trend(dataset: DataFrame) -> DataFrame:
    """Least-squares line of stars on company share and on log followers: one row per x."""
    names = dataset.select(F.explode(F.array(F.lit("work_for_company"), F.lit("log_followers"))).alias("x")).distinct()
    fits = trend_pairs(dataset).groupBy(F.col("x_name").alias("x")).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cov"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        (F.min("x") < F.max("x")).alias("varies"),
    ).withColumn("slope", F.try_divide("cov", "vx"))
    fits = fits.withColumns({
        "intercept": F.col("my") - F.col("slope") * F.col("mx"),
        "r2": F.try_divide(F.col("cov") * F.col("cov"), F.col("vx") * F.col("vy")),
    })
    ok = F.col("varies")
    return names.join(fits, "x", "left").select(
        "x",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _distinct_ranks(pairs: DataFrame) -> DataFrame:
    """Distinct x per trend with the 1-based rank range ``[first_rank, last_rank]`` its copies occupy."""
    from forgetrail.functions.running import running_sums

    distinct = pairs.groupBy("x_name", "x").agg(F.count(F.lit(1)).alias("c"))
    # Buckets of width 1e-4 keep the per-trend offset window bounded by the value range, not by n.
    ranked = running_sums(distinct, "x", ["c"], F.floor(F.col("x") * F.lit(1e4)), ["x_name"])
    return ranked.select("x_name", "x", (F.col("c_cum") - F.col("c") + 1).alias("first_rank"), F.col("c_cum").alias("last_rank"))


def _value_at_rank(ranks: DataFrame, wanted: DataFrame, bucket: int) -> DataFrame:
    """For ``wanted(x_name, start, rank)``, the x whose rank range holds ``rank``: a bucketed equi-join."""
    spans = ranks.select(
        "x_name", "x", "first_rank", "last_rank",
        F.explode(F.sequence(F.floor(F.col("first_rank") / bucket), F.floor(F.col("last_rank") / bucket))).alias("b"),
    )
    w = wanted.withColumn("b", F.floor(F.col("rank") / bucket))
    j = w.join(spans.withColumnRenamed("x", "end"), ["x_name", "b"])
    return j.filter((F.col("first_rank") <= F.col("rank")) & (F.col("rank") <= F.col("last_rank"))).select("x_name", "start", "end")


def smooth_trend(dataset: DataFrame, points: int = 50, span: float = 0.75, rank_bucket: int = 1024) -> DataFrame:
    """Locally weighted line (tricube weights, nearest-neighbour bandwidth) of stars on each x, on an even grid.

    At grid value ``g`` the bandwidth ``h`` is the distance to the
    ``ceil(span * n)``-th nearest x. The k nearest points of any g are k
    consecutive values in sorted order, so ``h(g)`` is the smallest
    ``max(g - x_(i), x_(i+k-1) - g)`` over the windows of k consecutive ranks;
    the windows come from an equi-join on rank buckets, and every grid point
    is evaluated by exploding the (fixed-size) grid over the rows and
    aggregating, so no task ever holds all pairs.
    """
    pairs = trend_pairs(dataset)
    stats = pairs.groupBy("x_name").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("k", F.least(F.col("n"), F.greatest(F.lit(1), F.ceil(F.lit(float(span)) * F.col("n")))).cast("long"))
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))).otherwise(F.lit(0.0))
    grid = stats.select(
        "x_name", "k", F.posexplode(F.array_repeat(F.lit(0), F.lit(points))).alias("grid_index", "_z"), "lo", step.alias("step")
    ).select("x_name", "k", F.col("grid_index").cast("int"), (F.col("lo") + F.col("grid_index") * F.col("step")).alias("g"))
    ranks = _distinct_ranks(pairs)
    starts = ranks.join(F.broadcast(stats.select("x_name", "k", "n")), "x_name").select(
        "x_name", F.col("x").alias("start"), (F.col("first_rank") + F.col("k") - 1).alias("rank"), "n"
    ).filter(F.col("rank") <= F.col("n"))
    windows = _value_at_rank(ranks, starts, rank_bucket)
    g_only = grid.select("x_name", "grid_index", "g")
    # Per-trend tables below hold one row, or `points` rows, per trend: their size is
    # bounded by the parameters, so they are broadcast rather than shuffled on a
    # key with only two values.
    h = windows.join(F.broadcast(g_only), "x_name").groupBy("x_name", "grid_index").agg(
        F.min(F.greatest(F.col("g") - F.col("start"), F.col("end") - F.col("g"))).alias("h")
    )
    gh = g_only.join(h, ["x_name", "grid_index"])
    d = F.abs(F.col("x") - F.col("g"))
    w = F.when(d < F.col("h"), F.pow(1 - F.pow(d / F.col("h"), 3), 3)).otherwise(F.lit(0.0))
    sums = pairs.join(F.broadcast(gh), "x_name").withColumn("w", w).groupBy("x_name", "grid_index", "g").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
        F.min(F.when(F.col("w") > 0, F.col("x"))).alias("least"), F.max(F.when(F.col("w") > 0, F.col("x"))).alias("most"),
    )
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), spread)
    fitted = F.try_divide("sy", "sw") + slope * (F.col("g") - F.try_divide("sx", "sw"))
    ok = F.col("least") < F.col("most")
    return sums.select(F.col("x_name").alias("x"), "grid_index", "g", F.when(ok, fitted).alias("fitted"))
