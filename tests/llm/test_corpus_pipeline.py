"""The corpus pipeline keeps the columns of its input and what is clean."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(6)
    sentence = lambda n: " ".join("".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    clean = [" ".join(sentence(12) for _ in range(9)) for _ in range(40)]
    question = sentence(30)
    passage = sentence(120)
    made_up = [*clean, clean[0], "BUY!! NOW!! " * 40, f"{clean[1][:200]} {question} {sentence(40)}", f"{sentence(90)}\n{passage}", f"{passage}\n{sentence(90)}", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(made_up)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r["doc_id"] for r in docs.collect()})
    n = len(clean)
    assert kept[0] == set(range(len(rows))) - {n + 1, n + 5}
    assert kept[1] == kept[0] - {n}
    assert kept[2] == kept[1]
    assert kept[3] == kept[2] - {n + 2}
    assert sum(passage in r["text"] for r in docs.collect()) == 1
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copies"]
    assert {r["doc_id"] for r in mixed.collect()} <= kept[3]


CLASHING = ("copies", "size", "kept", "n_words", "clean_text", "target", "rest", "whole", "rows", "component_id")


@pytest.mark.parametrize("empty", [False, True])
def test_any_further_columns_pass_through(spark, tmp_path, empty):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choice("aeioubdgklmnrst") for _ in range(6)) for _ in range(60)) + "." for _ in range(12)]
    rows = [] if empty else [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns({c: F.lit(c) for c in CLASHING})
    spark.createDataFrame([(1, "Compute 17 * 23 + 9.")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert docs.count() == len(rows) and all(r[c] == c for r in docs.collect() for c in CLASHING)
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    assert sorted(mixed.columns) == sorted(docs.columns) and mixed.count() == len(rows)
    assert all(r["copies"] == 1 and r["size"] == "size" for r in mixed.collect())


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(7)
    a, b, c, question = (" ".join("".join(rng.choice("aeioubdgklmnrst") for _ in range(6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a, "en", "s", len(a))] * 5 + [(2, b, "en", "s", len(b)), (None, c, "en", "s", len(c)), (None, a, "en", "s", len(a)), (None, question, "en", "s", len(question))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, c), (1, a), (2, b)]
