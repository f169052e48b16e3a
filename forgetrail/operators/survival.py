"""Survival analysis of issue open times: censoring, Kaplan-Meier curves, read-outs and summaries.

The Kaplan-Meier estimator (Kaplan and Meier, 1958) with Greenwood's variance
(Greenwood, 1926) is a product and a sum over the distinct durations in
order. Both are computed as running sums (the product as a sum of logs) with
``running_sums``, so neither an ungrouped curve nor one very large repository
puts all durations into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.functions import columns as C
from forgetrail.functions.running import running_sums

# End of the observation period of the issue study: open issues are censored here.
DEFAULT_CUTOFF = "2014-01-01T00:00:00Z"
# Days at which the survival curve is read out.
DEFAULT_TIMES = (1, 2, 3, 10, 50, 100, 365)
# Two-sided 95% normal quantile used for the confidence band.
Z_95 = 1.959964
# Durations are grouped into one-minute buckets for the parallel running sums.
MINUTES_PER_DAY = 1_440

def censor(lifecycles: DataFrame, cutoff: str = DEFAULT_CUTOFF, keep: Sequence[str] = ()) -> DataFrame:
    """Known-time flags, censoring of open issues at ``cutoff``, and unrounded days open.

    Columns named in ``keep`` are carried through unchanged.
    """
    end_at = F.coalesce(F.col("closed_at"), F.lit(cutoff).cast("timestamp"))
    return lifecycles.select(
        "issue", *keep,
        F.col("opened_at").isNotNull().alias("opened_known"),
        F.col("closed_at").isNotNull().alias("observed"),
        end_at.alias("end_at"),
        F.when(F.col("opened_at").isNotNull(), C.days_between(F.col("opened_at"), end_at)).alias("days_open"),
    )


def _minute_bucket(col: str) -> Column:
    return F.floor(F.col(col) * F.lit(MINUTES_PER_DAY))


def kaplan_meier(durations: DataFrame, duration: str = "days_open", observed: str = "observed", by: Sequence[str] = ()) -> DataFrame:
    """Survival curve with Greenwood standard error and 95% band, one row per distinct duration.

    Rows with a null or negative duration are left out. Once a step has every
    issue at risk closing (``d = n``), survival is 0 from there on and the error
    and band are null.
    """
    by = list(by)
    d = durations.filter(F.col(duration).isNotNull() & (F.col(duration) >= 0))
    steps = d.groupBy(*by, F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col(observed)).alias("events")
    )
    # n(t): issues with duration >= t, a running count from the longest duration down.
    at_risk = running_sums(steps, "t", ["c"], _minute_bucket("t"), by, descending=True).withColumnRenamed("c_cum", "at_risk")
    n, e = F.col("at_risk"), F.col("events")
    terms = at_risk.withColumns({
        "all_closed": F.when(e == n, 1).otherwise(0),
        "log_term": F.when(e < n, F.log(1 - e / n)).otherwise(F.lit(0.0)),
        "var_term": F.when(e < n, e / (n * (n - e))).otherwise(F.lit(0.0)),
    })
    cum = running_sums(terms, "t", ["all_closed", "log_term", "var_term"], _minute_bucket("t"), by)
    dead = F.col("all_closed_cum") > 0
    s = F.when(dead, F.lit(0.0)).otherwise(F.exp("log_term_cum"))
    root_v = F.sqrt("var_term_cum")
    return cum.select(
        *by, "t", F.col("at_risk").cast("long").alias("at_risk"), F.col("events").cast("long").alias("events"),
        s.alias("survival"),
        F.when(~dead, s * root_v).alias("std_err"),
        F.when(~dead, s * F.exp(-Z_95 * root_v)).alias("lower"),
        F.when(~dead, F.least(F.lit(1.0), s * F.exp(Z_95 * root_v))).alias("upper"),
    )


def _interval_of(col: Column, times: Sequence[float]) -> Column:
    """Index of the first requested time at or after ``col`` (null beyond the last)."""
    out = None
    for i, t in enumerate(times):
        cond = col <= F.lit(float(t))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def survival_at(durations: DataFrame, curve: DataFrame, times: Sequence[float] = DEFAULT_TIMES,
                duration: str = "days_open", observed: str = "observed") -> DataFrame:
    """The curve read at fixed times: an as-of lookup done with one aggregate instead of a join.

    Each curve step falls in the interval of the first requested time at or
    after it; the last step of each interval, carried forward over empty
    intervals, is the value at that time. The durations and those last steps
    go through one global aggregate (conditional counts per requested time),
    whose single row is then unpivoted. Times beyond the longest duration are
    left out.
    """
    times = sorted(float(t) for t in times)
    d = durations.filter(F.col(duration).isNotNull() & (F.col(duration) >= 0))
    step_type = "struct<t:double,survival:double,std_err:double,lower:double,upper:double>"
    last_steps = (
        curve.withColumn("interval", _interval_of(F.col("t"), times)).filter(F.col("interval").isNotNull())
        .groupBy("interval").agg(F.max_by(F.struct("t", "survival", "std_err", "lower", "upper"), "t").alias("step"))
    )
    both = d.select(
        F.col(duration).cast("double").alias("x"), F.col(observed).alias("obs"),
        F.lit(None).cast("int").alias("interval"), F.lit(None).cast(step_type).alias("step"),
    ).unionByName(last_steps.select(
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("boolean").alias("obs"), "interval", "step",
    ))
    x, obs = F.col("x"), F.coalesce(F.col("obs"), F.lit(False))
    row = both.agg(
        F.max(x).alias("longest"),
        *[F.count_if(x >= t).alias(f"r{i}") for i, t in enumerate(times)],
        *[F.count_if(obs & (x <= t) & ((x > times[i - 1]) if i else F.lit(True))).alias(f"e{i}") for i, t in enumerate(times)],
        *[F.max(F.when(F.col("interval") == i, F.col("step"))).alias(f"s{i}") for i in range(len(times))],
    )
    entries = [
        F.struct(
            F.lit(t).alias("time"), F.col(f"r{i}").alias("at_risk"), F.col(f"e{i}").alias("events"),
            F.coalesce(*[F.col(f"s{j}") for j in range(i, -1, -1)]).alias("step"),
        )
        for i, t in enumerate(times)
    ]
    out = row.select("longest", F.explode(F.array(*entries)).alias("o")).filter(F.col("o.time") <= F.col("longest"))
    return out.select(
        F.col("o.time").alias("time"), F.col("o.at_risk").cast("long").alias("at_risk"), F.col("o.events").cast("long").alias("events"),
        F.coalesce(F.col("o.step.survival"), F.lit(1.0)).alias("survival"),
        F.col("o.step.std_err").alias("std_err"), F.col("o.step.lower").alias("lower"), F.col("o.step.upper").alias("upper"),
    )


def exact_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float], bucket: Column) -> DataFrame:
    """Exact quantiles per key by linear interpolation between order statistics (position ``1 + p(n-1)``).

    Values are reduced to distinct ``(key, value, count)`` rows, ranked with
    parallel running counts, and each wanted order statistic is picked by a
    conditional aggregate; no task ever holds all values of a key.
    """
    v = values.filter(F.col(value).isNotNull())
    distinct = v.groupBy(key, value).agg(F.count(F.lit(1)).alias("cnt"))
    # Each key's size comes from the same per-bucket summary as the ranks.
    r = running_sums(distinct, value, ["cnt"], bucket, [key], totals=True).withColumnRenamed("cnt_total", "n")
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            covers = (F.col("cnt_cum") - F.col("cnt") < pos) & (pos <= F.col("cnt_cum"))
            aggs.append(F.max(F.when(covers, F.col(value))).alias(f"q{i}_{side}"))
    picked = r.groupBy(key, "n").agg(*aggs)
    out = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.col(f"q{i}_lo"), F.col(f"q{i}_hi")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(f"q{i}"))
    return picked.select(key, "n", *out)


SUMMARY_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def six_number_summary(df: DataFrame, measures: dict[str, tuple[Column, float]]) -> DataFrame:
    """Minimum, quartiles, mean, maximum and null count of several measures, one row per measure.

    ``measures`` maps a name to ``(value, bucket_width)``; the width only sets
    how the exact ranking is parallelised and must be positive.
    """
    entries = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, (value, _) in measures.items()]
    long = df.select(F.explode(F.array(*entries)).alias("m")).select("m.measure", "m.value")
    width = None
    for name, (_, w) in measures.items():
        cond = F.col("measure") == name
        width = F.when(cond, F.lit(float(w))) if width is None else width.when(cond, F.lit(float(w)))
    q = exact_quantiles(long, "measure", "value", SUMMARY_PROBS, F.floor(F.col("value") / width))
    basic = long.groupBy("measure").agg(F.avg("value").alias("mean"), F.count_if(F.col("value").isNull()).alias("nulls"))
    return basic.join(q, "measure", "left").select(
        "measure", F.col("q0").alias("min"), F.col("q1").alias("q1"), F.col("q2").alias("median"), "mean",
        F.col("q3").alias("q3"), F.col("q4").alias("max"), F.col("nulls").cast("long").alias("nulls"),
    )


def issue_time_summary(censored: DataFrame) -> DataFrame:
    """Summary of open times, end times (close or cutoff), observed close times and days open.

    ``censored`` is the output of ``censor`` with ``opened_at`` and ``closed_at`` kept.
    """
    j = censored
    def secs(c: str) -> Column:
        return C.epoch_micros(c) / F.lit(float(C.MICROS_PER_SECOND))

    return six_number_summary(j, {
        "opened_at": (secs("opened_at"), 60.0),
        "end_at": (secs("end_at"), 60.0),
        "closed_at": (secs("closed_at"), 60.0),
        "days_open": (F.col("days_open"), 1.0 / MINUTES_PER_DAY),
    })
