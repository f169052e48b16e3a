"""URL rules looked up by their rarest literal token.

Each rule is a regular expression over ``host + path`` with the literal tokens
that any match must contain. Counting those tokens over all URLs tells which
one is rarest; the rule is filed under that token alone. A URL fetches the
rules filed under its own tokens, and only those run their expression. So a
list of thousands of rules costs each URL a few expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.text import lower_ascii

TOKEN_BREAK = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported; among the rules that match, the highest ``rank`` decides, then the longest name."""

    name: str
    pattern: str
    literals: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start with ``path``; it outranks pattern rules."""
    literals = [x for x in re.split(r"[\W_]+", host + path) if x]
    return UrlRule(host + path, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(literals), verdict, 1)


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts that have ``word`` between dots or hyphens."""
    return UrlRule(word, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|\z)", (word,), verdict, 0)


# Words that mark hosts of adult, gambling and pill-selling pages.
UNWANTED_HOST_WORDS = (
    "ads", "adult", "bet", "betting", "casino", "escort", "gambling", "payday", "pharma", "pills", "poker", "porn", "replica",
    "sex", "slots", "viagra", "warez", "xxx",
)
DEFAULT_RULES = tuple(host_word_rule(w) for w in UNWANTED_HOST_WORDS)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` (name of the deciding rule, null if none), ``rule_rank`` and ``verdict``.

    Columns of these names are replaced. Distinct URLs are judged once, so a
    URL on many rows costs no more; a null URL has an empty host and path and
    gets the default. Repeated rows stay and are judged alike.
    """
    spark = pages.sparkSession
    at = F.concat(host(F.col("u")), path(F.col("u")))
    urls = pages.select(F.col(url).alias("u")).filter(F.col("u").isNotNull()).distinct().select("u", at.alias("at"))
    tokens = urls.select("u", "at", F.explode(F.array_distinct(F.split("at", TOKEN_BREAK))).alias("token"))

    schema = "name string, pattern string, literals array<string>, verdict string, rank int"
    book = spark.createDataFrame([(r.name, r.pattern, list(r.literals), r.verdict, r.rank) for r in rules], schema)
    literals = book.select("name", "rank", F.explode("literals").alias("token"))
    frequency = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = (
        literals.join(frequency, "token", "left")
        .groupBy("name", "rank").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    )
    filed = book.drop("literals").join(rarest, ["name", "rank"])
    found = tokens.join(filed, "token").filter(F.expr("at rlike pattern"))
    best = found.groupBy("u").agg(F.max(F.struct("rank", F.length("name").alias("len"), "name", "verdict")).alias("best"))

    best = best.withColumnsRenamed({"u": "__url", "best": "__best"})
    judged = pages.drop("host", "path", "rule", "rule_rank", "verdict").join(best, F.col(url) == F.col("__url"), "left")
    return judged.withColumns({
        "host": host(F.col(url)), "path": path(F.col(url)), "rule": F.col("__best.name"), "rule_rank": F.col("__best.rank"),
        "verdict": F.coalesce("__best.verdict", F.lit(default)),
    }).drop("__url", "__best")
