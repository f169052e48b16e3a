"""Star trends: the smooth trend equals a brute-force local regression; the linear trend equals least squares."""

from __future__ import annotations

import math

import numpy as np
import pytest

from forgetrail.operators import stars


def brute_smooth(xs, ys, points, span):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    n = len(xs)
    k = min(n, max(1, math.ceil(span * n)))
    lo, hi = xs.min(), xs.max()
    out = []
    for j in range(points):
        g = lo + j * ((hi - lo) / (points - 1) if points > 1 else 0.0)
        d = np.abs(xs - g)
        h = np.sort(d)[k - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else np.zeros(n)
        sw = w.sum()
        if sw <= 0:
            out.append((j, g, None))
            continue
        sx, sy, sxx, sxy = (w * xs).sum(), (w * ys).sum(), (w * xs * xs).sum(), (w * xs * ys).sum()
        spread = sw * sxx - sx * sx
        if spread <= 1e-12 * sw * sw:
            out.append((j, g, None))
            continue
        slope = (sw * sxy - sx * sy) / spread
        out.append((j, g, sy / sw + slope * (g - sx / sw)))
    return out


def dataset(spark, rows):
    return spark.createDataFrame(rows, "repository_url string, stargazers_count long, work_for_company double, followers double")


# Made-up projects: repeated x values, a null share, zero and null followers.
ROWS = [(f"r{i}", s, w, f) for i, (s, w, f) in enumerate([
    (10, 0.1, 3.0), (40, 0.1, 5.0), (25, 0.3, 0.0), (80, 0.5, 12.0), (5, None, 1.0), (60, 0.7, None),
    (15, 0.7, 2.0), (90, 0.9, 40.0), (33, 0.2, 7.0), (47, 0.4, 7.0), (12, 0.6, 3.0), (70, 0.8, 20.0),
])]


@pytest.mark.parametrize("points,span", [(50, 0.75), (7, 0.3), (1, 1.0)])
def test_smooth_trend_matches_brute_force(spark, points, span):
    got = {(r["x"], r["grid_index"]): (r["g"], r["fitted"]) for r in stars.smooth_trend(dataset(spark, ROWS), points, span).collect()}
    pairs = {
        "work_for_company": [(w, s) for _, s, w, _ in ROWS if w is not None],
        "log_followers": [(math.log(f), s) for _, s, _, f in ROWS if f is not None and f > 0],
    }
    for name, xy in pairs.items():
        want = brute_smooth([x for x, _ in xy], [y for _, y in xy], points, span)
        for j, g, fitted in want:
            gg, ff = got[(name, j)]
            assert gg == pytest.approx(g, abs=1e-9)
            assert (ff is None and fitted is None) or ff == pytest.approx(fitted, rel=1e-6, abs=1e-6)
    assert len(got) == 2 * points


def test_linear_trend_matches_least_squares(spark):
    out = {r["x"]: r for r in stars.linear_trend(dataset(spark, ROWS)).collect()}
    xy = [(w, s) for _, s, w, _ in ROWS if w is not None]
    x, y = np.array([a for a, _ in xy]), np.array([b for _, b in xy], float)
    slope, intercept = np.polyfit(x, y, 1)
    assert out["work_for_company"]["slope"] == pytest.approx(slope)
    assert out["work_for_company"]["intercept"] == pytest.approx(intercept)
    assert out["work_for_company"]["r2"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
    assert out["work_for_company"]["n"] == len(xy)


@pytest.mark.parametrize("points, want", [
    ([(0.5, 1), (0.5, 3)], (None, None, None, 2)),
    ([(0.25, 4), (0.75, 4)], (0.0, 4.0, None, 2)),
    ([(0.5, 1)], (None, None, None, 1)),
    ([], (None, None, None, 0)),
    ([(1e-9, 1), (2e-9, 2), (3e-9, 3)], (1e9, 0.0, 1.0, 3)),
])
def test_linear_trend_without_spread(spark, points, want):
    df = dataset(spark, [(f"r{i}", y, x, None) for i, (x, y) in enumerate(points)] or [("r", 1, None, None)])
    row = next(r for r in stars.linear_trend(df).collect() if r["x"] == "work_for_company")
    for got, expected in zip((row["slope"], row["intercept"], row["r2"], row["n"]), want):
        assert got == (expected if expected is None else pytest.approx(expected, abs=1e-6))
