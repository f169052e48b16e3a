"""The skew-safe building blocks equal plain single-partition computations on made-up data with a dominant key."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from forgetrail.operators.survival import exact_quantiles


def made_up_pushes(seed=7):
    """One dominant user with bursts, repeated times and quiet hours; a few light users."""
    rng = random.Random(seed)
    base = dt.datetime(2013, 1, 1)
    rows = []
    t = base
    for i in range(3000):
        t = t + dt.timedelta(seconds=rng.choice([0, 0, 1, 5, 30, 600, 4000, 90000]))
        rows.append(("bot", f"e{i:05d}", t))
    for u in range(5):
        for j in range(rng.randint(1, 6)):
            rows.append((f"u{u}", f"f{u}{j}", base + dt.timedelta(hours=rng.randint(0, 2000))))
    return rows


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3001)] + [("one", 4.0), ("two", 1.0), ("two", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["k"]: [r[f"q{i}"] for i in range(5)] for r in exact_quantiles(df, "k", "v", probs, F.floor(F.col("v") / 10)).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for k, g in pdf.groupby("k"):
        assert got[k] == pytest.approx([g["v"].quantile(p) for p in probs])
