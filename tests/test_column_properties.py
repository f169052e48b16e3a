"""Column functions agree with plain-Python definitions on generated inputs (one Spark job per batch)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgetrail.functions import columns as C

SEGMENT = st.text(alphabet="ab.-_", min_size=0, max_size=4)
PATHS = st.lists(SEGMENT, min_size=1, max_size=4).map("/".join)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_extension(path: str) -> str:
    """Text after the last dot of the base name; empty for dotfiles and names without a dot."""
    ext = os.path.splitext(path.rsplit("/", 1)[-1])[1]
    return ext[1:] if ext else ""


def python_repo_key(url: str):
    parts = url.rstrip("/").split("/")
    if len(parts) < 2 or not parts[-1] or not parts[-2]:
        return None
    return f"{parts[-2]}/{parts[-1]}"


def evaluate(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i long, {schema}")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@FAST
@given(st.lists(PATHS, min_size=1, max_size=40))
def test_file_extension_matches_splitext(spark, paths):
    assert evaluate(spark, paths, C.file_extension) == [python_extension(p) for p in paths]


@FAST
@given(st.lists(st.lists(st.text(alphabet="ab", min_size=0, max_size=3), min_size=1, max_size=5).map("/".join), min_size=1, max_size=40))
def test_repo_key_is_last_two_segments(spark, urls):
    assert evaluate(spark, urls, C.repo_key) == [python_repo_key(u) for u in urls]


@FAST
@given(st.lists(st.integers(min_value=-10**13, max_value=10**13), min_size=1, max_size=40))
def test_elapsed_rounds_half_away_from_zero(spark, micros):
    base = dt.datetime(2013, 1, 1)
    df = spark.createDataFrame([(i, base, base + dt.timedelta(microseconds=m)) for i, m in enumerate(micros)], "i long, a timestamp, b timestamp")
    got = [r[1] for r in df.select("i", C.elapsed("a", "b", "minutes")).orderBy("i").collect()]
    want = []
    for m in micros:
        q = (Decimal(abs(m)) / Decimal(60_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(float(q if m >= 0 else -q))
    assert got == want
