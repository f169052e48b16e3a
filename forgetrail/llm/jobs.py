"""The text jobs: each reads its tables from a folder and returns one result row per document, page or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.llm import decontaminate, exact_search, html_text, language_id, near_duplicates, quality_ranker, quality_rules, repeated_passages, source_mix, text_model, url_filter
from forgetrail.llm.text import words


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _part(key: str, parts: int) -> Column:
    """Which of ``parts`` parts a row falls into, by a checksum of its key: some are held out of learning."""
    return F.crc32(F.col(key).cast("string")) % parts


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and the line-first verdict of every document."""
    judged = quality_rules.judge_lines(_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


SITE_RULES = (
    url_filter.site_rule("com", "/", "allow"),
    url_filter.site_rule("example.com", "/en/", "block"),
    url_filter.site_rule("www.example.com", "/en/", "allow"),
    url_filter.site_rule("net", "/es/", "block"),
    url_filter.site_rule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page: site rules first, then words that mark unwanted hosts."""
    judged = url_filter.judge_urls(_table(spark, root, "pages"), [*SITE_RULES, *url_filter.DEFAULT_RULES])
    site = F.col("rule_rank") == 1
    return judged.select(
        "page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict",
        F.when(~site, F.col("rule")).alias("host_word"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    mixed = source_mix.mix_sources(_table(spark, root, "documents"), F.size(words(F.col("text"))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark question, with the share of the question found."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, root, "documents")
    held_out = _part("doc_id", 4) == 2
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is a good one, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents")
    held_out = _part("doc_id", 3) == 1
    ranker = quality_ranker.learn_ranker(docs, _table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ranker.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    pages = _table(spark, root, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles; one of each is kept."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"), similarity=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur twice, all copies removed."""
    found = repeated_passages.repeated_spans(_table(spark, root, "documents"), keep_first=False)
    report = repeated_passages.removal_report(F.col("text"), F.col("spans"))
    return found.select("doc_id", report.alias("r")).select("doc_id", "r.*")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of nine tenths of them."""
    held_out = _part("doc_id", 10) == 0
    scored = text_model.score_texts(_table(spark, root, "documents"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    vectors = _table(spark, root, "embeddings")
    return exact_search.highest_products(vectors.filter("vec_id % 100 = 0"), vectors)
