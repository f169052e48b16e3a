"""Every text operator on empty tables, nulls, empty and long texts, repeated rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import (
    decontaminate, html_text, language_id, near_duplicates, quality_ranker, quality_rules, repeated_passages, source_mix, text_model, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(30_000))
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old mill.", "en", "a", 1),
    (2, None, None, None, None),
    (3, "", "en", "b", 0),
    (4, " \t\n ", "de", "b", 4),
    (5, LONG, "en", "a", None),
    (6, "The quick brown fox jumps over the lazy dog near the old mill.", "en", "a", 1),
    (6, "The quick brown fox jumps over the lazy dog near the old mill.", "en", "a", 1),
    (7, "\x00 � 漢字 ß", "xx", None, 3),
]
CLASHING = ["key", "size", "n_words", "kept", "component_id", "spans", "hash", "item_id", "score", "token", "copies", "host", "n", "node", "values"]

OPERATORS = {
    "quality rules": lambda d: quality_rules.judge_lines(d),
    "url filter": lambda d: url_filter.judge_urls(d, url="text"),
    "source mix": lambda d: source_mix.mix_sources(d, F.length(F.coalesce("text", F.lit("")))),
    "decontamination": lambda d: decontaminate.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(1)),
    "language": lambda d: d.select("doc_id", language_id.identify(F.col("text"), language_id.learn_profiles(d)).alias("found")),
    "ranker": lambda d: d.select("doc_id", quality_ranker.learn_ranker(d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality"))).score(F.col("text")).alias("score")),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "repeated passages": lambda d: repeated_passages.repeated_spans(d),
    "text scores": lambda d: text_model.score_texts(d, F.col("doc_id") % 3 != 0),
    "page text": lambda d: d.select("doc_id", html_text.extract_text("text").alias("main")),
}
PER_ROW = set(OPERATORS) - {"decontamination", "text scores"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("extra") for c in CLASHING})
    found = OPERATORS[name](docs).collect()
    if name in PER_ROW:
        assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in ROWS)


def test_null_keys_are_kept_apart_from_results(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {None: None, 1: 1}
    assert {r["doc_id"] for r in repeated_passages.repeated_spans(docs).collect()} == {None, 1}
