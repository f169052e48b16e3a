"""Document quality learned from preference pairs (Bradley-Terry).

Each document has a worth, a linear function of features of its text. In a pair
of a good and a bad document, the good one is preferred with the logistic
probability of the difference in worth. Fitting that loss on feature
differences gives the weights. The threshold between good and bad is the
quantile of worth below which the share of bad documents among the labelled ones lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.small import broadcast_if_small
from forgetrail.llm.text import words

MAX_LABELLED = 20_000
PAIRS = 100_000

FEATURES = ("length", "word_length", "distinct_words", "capitals", "exclamations", "symbols", "bars", "digits", "sentence_ends", "line_length")


def features(text: Column) -> Column:
    """Array of the features named in ``FEATURES``; all are zero for a null or empty text."""
    whole = F.coalesce(text, F.lit(""))
    tokens = words(whole)
    n = F.greatest(F.size(tokens), F.lit(1)).cast("double")
    per_word = lambda characters: F.least(F.regexp_count(whole, F.lit(characters)) / n, F.lit(2.0))
    return F.array(
        F.log1p(F.size(tokens).cast("double")),
        F.least(F.length(whole) / n, F.lit(40.0)),
        F.size(F.array_distinct(tokens)) / n,
        F.least(F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")) / n, F.lit(2.0)),
        per_word("!+"), per_word("[#*$%&<>{}^~=_]+"), per_word(r"[|»›·•]"), per_word(r"\d+"), per_word(r"[.?]"),
        F.log1p(F.length(whole) / (1.0 + F.regexp_count(whole, F.lit("\n")))),
    )


@dataclass(frozen=True)
class Ranker:
    """``worth = weights . features``; ``threshold`` parts good from bad, ``scale`` is the spread of worth."""

    weights: tuple[float, ...]
    threshold: float
    scale: float

    def score(self, text: Column) -> Column:
        """0 to 1, 0.5 at the threshold. A null text, or one without words, has nothing to rate and scores 0."""
        worth = F.aggregate(
            F.zip_with(features(text), F.array(*map(F.lit, self.weights)), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b
        )
        score = 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), (self.threshold - worth) / self.scale))))
        return F.when(text.rlike(r"[^\x20\x09-\x0D]"), score).otherwise(0.0)


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, steps: int = 25, ridge: float = 1e-3, seed: int = 0) -> np.ndarray:
    """Weights that minimise the mean of log(1 + exp(-w . (good - bad))) over random pairs, by Newton's method."""
    rng = np.random.default_rng(seed)
    difference = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    w = np.zeros(difference.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))
        slope = ridge * w - difference.T @ lost / pairs
        curve = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def learn_ranker(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                 max_labelled: int = MAX_LABELLED) -> Ranker:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 (bad).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their key: the fit runs on the driver. Null labels and keys are ignored. If
    one of the labels is missing, every document with a word scores 0.5.
    """
    marked = labels.select(F.col(key).alias("__key"), F.col(label).alias("__label")).filter(F.col("__label").isin(0, 1) & F.col("__key").isNotNull())
    chosen = marked.orderBy(F.xxhash64("__key"), "__key").limit(max_labelled)
    joined = docs.join(broadcast_if_small(chosen), F.col(key) == F.col("__key"))
    rows = joined.select("__key", "__label", features(F.col(text)).alias("x")).collect()
    rows.sort(key=lambda r: (r["__key"], r["__label"]))
    x = np.array([r["x"] for r in rows], float).reshape(-1, len(FEATURES))
    is_good = np.array([r["__label"] == 1 for r in rows], bool)
    if is_good.all() or not is_good.any():
        return Ranker((0.0,) * len(FEATURES), 0.0, 1.0)
    spread = np.maximum(x.std(axis=0), 1e-6)
    weights = fit_pairs(x[is_good] / spread, x[~is_good] / spread) / spread
    worth = np.sort(x @ weights)
    n_bad = int((~is_good).sum())
    return Ranker(tuple(map(float, weights)), float(worth[n_bad - 1:n_bad + 1].mean()), float(max(worth.std(), 1e-6)) / 4)
