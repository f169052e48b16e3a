"""Language profiles, the quality ranker and the word model: held-out accuracy and exact base scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import language_id, quality_ranker, text_model

SYLLABLES = {"en": ["th", "ing", "er", "wh", "and", "ly"], "de": ["sch", "ung", "keit", "ä", "ver", "ein"], "fr": ["eau", "é", "que", "oi", "ment", "ç"]}


def prose(rng: random.Random, lang: str, n: int) -> str:
    word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4)))
    return " ".join(word() for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang, rng.randrange(15, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 80)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages(docs):
    profiles = language_id.learn_profiles(docs.filter("doc_id % 4 != 2"))
    held_out = docs.filter("doc_id % 4 = 2").select("lang", language_id.identify(F.col("text"), profiles).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["found"]["score"] <= 1 for r in held_out)


def test_held_out_quality(spark, docs):
    # Every third document is made junk for this test.
    junk = F.when(F.col("doc_id") % 3 == 0, F.upper(F.regexp_replace("text", " ", "!! "))).otherwise(F.col("text"))
    mixed = docs.withColumn("text", junk)
    labels = mixed.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    ranker = quality_ranker.learn_ranker(mixed, labels.filter("doc_id % 5 != 1"))
    held_out = mixed.filter("doc_id % 5 = 1").select("doc_id", ranker.score(F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in held_out)


def test_a_single_label_scores_one_half(spark, docs):
    ranker = quality_ranker.learn_ranker(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert {r[0] for r in docs.select(ranker.score(F.col("text"))).distinct().collect()} == {0.5}


def test_texts_without_words_have_no_quality(spark):
    ranker = quality_ranker.Ranker((0.0,) * len(quality_ranker.FEATURES), threshold=-10.0, scale=1.0)
    rows = spark.createDataFrame([(None,), ("",), (" \n\t",), ("word",)], "text string").select("text", ranker.score(F.col("text")).alias("score"))
    scores = {r["text"]: r["score"] for r in rows.collect()}
    assert scores.pop("word") > 0.99 and set(scores.values()) == {0.0}


def test_base_scores_are_exact_and_the_model_beats_them(docs, monkeypatch):
    monkeypatch.setattr(text_model, "MAX_FREQUENT", 40)
    rows = {r["doc_id"]: r["text"].encode().lower().decode().split() + ["\n"] for r in docs.collect()}
    seen = Counter(t for i, tokens in rows.items() if i % 10 for t in tokens)
    n, v = sum(seen.values()), len(seen)
    held_out_gain = 0.0
    for r in text_model.score_texts(docs, F.col("doc_id") % 10 != 0).collect():
        tokens = rows[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in seen for t in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert r["score"] < 0
        held_out_gain += (r["score"] - r["base_score"]) * (r["doc_id"] % 10 == 0)
    assert held_out_gain > 0


def test_words_in_order_score_higher_than_shuffled(spark):
    rng = random.Random(3)
    parts = [["the", "a", "every"], ["old", "small", "red"], ["fox", "dog", "mill"], ["sees", "likes", "finds"], ["me", "us", "them"]]
    texts = [[rng.choice(part) for _ in range(8) for part in parts] for _ in range(300)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(1000 + i, " ".join(rng.sample(words, len(words)))) for i, words in enumerate(texts[:20])]
    scored = text_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(20, 999)).collect()
    score, base = ({r["doc_id"]: r[c] for r in scored} for c in ("score", "base_score"))
    assert all(score[i] > score[1000 + i] + 5 and base[i] == pytest.approx(base[1000 + i]) for i in range(20))
