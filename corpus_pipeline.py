"""From raw documents to a training mix: clean, drop near duplicates and repeated passages, decontaminate, mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of its input; the last adds how many copies the mix takes.

Any further columns pass through unchanged, whatever their names. Documents
without text or words go in the first stage. Documents without an id stay,
told apart by their text. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetrail.llm.decontaminate import find_leaks
from forgetrail.llm.near_duplicates import near_duplicates
from forgetrail.llm.quality_rules import judge_lines
from forgetrail.llm.repeated_passages import remaining_text, repeated_spans
from forgetrail.llm.small import broadcast_if_small
from forgetrail.llm.source_mix import mix_sources
from forgetrail.sinks.intermediate import stored
from forgetrail.llm.text import words

PASSAGE_BYTES = 250


ROW = "__row"


def _whole(docs: DataFrame) -> Column:
    """All columns of a document as one, out of reach of the columns that an operator adds."""
    return F.struct(*docs.columns).alias(ROW)


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The rows in ``docs`` with column ``text`` as their text, its length brought up to date."""
    return docs.select(F.col(ROW).withField("text", F.col(text)).withField("n_chars", F.length(text).cast("long")).alias(ROW)).select(f"{ROW}.*")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that the quality rules reject."""
    return _with_text(judge_lines(docs.select("text", _whole(docs))).filter("kept"), "clean_text")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``__key``: the id, or for documents without one a number above usual ids that follows from the text."""
    return docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id. Of several rows with this id, one stays."""
    keyed = _keyed(docs)
    first = near_duplicates(keyed, key="__key").filter(F.col("__key") == F.col("component_id"))
    first = stored(first.groupBy("__key").agg(F.count("*").alias("rows")))
    once = keyed.join(first.filter("rows = 1"), "__key", "left_semi").select(*docs.columns)
    several = keyed.join(broadcast_if_small(first.filter("rows > 1").select("__key")), "__key", "left_semi")
    row = F.struct(*docs.columns)
    one = several.groupBy("__key").agg(F.min_by(row, F.xxhash64(row)).alias("row"))
    return once.union(one.select("row.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages of about 40 words or more; a document with no word left goes. Expects one row per document."""
    keyed = _keyed(docs)
    spans = repeated_spans(keyed, length=PASSAGE_BYTES, key="__key").select("__key", F.col("text").alias("whole"), "spans")
    rest = spans.select("__key", remaining_text(F.col("whole"), F.col("spans")).alias("__text")).filter(F.size(words(F.col("__text"))) > 0)
    merged = keyed.drop("text").join(rest, "__key").withColumnRenamed("__text", "text").withColumn("n_chars", F.length("text").cast("long"))
    return merged.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(docs)
    return keyed.join(find_leaks(keyed, benchmark, key="__key").select(F.col("doc_id").alias("__key")).distinct(), "__key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; ``copies`` says how often, in place of a column of that name."""
    docs = docs.drop("copies")
    mixed = mix_sources(docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("size"), _whole(docs)), F.col("size"))
    return mixed.filter("copies > 0").select(f"{ROW}.*", "copies")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
