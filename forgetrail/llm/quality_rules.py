"""Line-first cleaning: judge every line by rules, drop the lines that fail, reject documents that lose too much.

Rules per line with at least one word (blank lines are never judged):

- *noise*: symbols and exclamation marks make up more than a tenth of the line (shouting, character junk);
- *navigation*: three or more items in a row, of up to 60 characters, each after a ``|``, ``»``, ``›``, ``·`` or ``•``;
- *boilerplate*: a phrase of cookie notices, script warnings, copyright and sharing bars in a line of up to 240 characters;
- *unfinished*: fewer than four words and no closing punctuation, as in menus and buttons.

A document is rejected if it is too short, repeats itself too much, or keeps
less than ``min_kept`` of its characters. All of it is built-in functions on
one row at a time: no shuffle, whatever the sizes of sources or groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.text import bind, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

BOILERPLATE = (
    "accept (all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved|"
    "enable javascript|lorem ipsum|sign up for our newsletter|subscribe to our|share (this|on)|skip to content|"
    "back to top|click here|read more"
)

# Punctuation that ends a sentence or a part of it, in Western, Chinese, Japanese, Arabic, Indic, Armenian and Ethiopic texts.
CLOSING = r".!?:;,…\"'”’»)\]。！？：；，、．｡」』）】》〉؟؛،۔।॥։።"


def covered_by_repeats(tokens: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in ``tokens``, first finds included.

    Only texts with equal window hashes are looked at closely: sorting brings
    equal windows together, and in text order the starts of repeated windows
    cover ``size`` words each, overlaps once.
    """
    def starts(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(found: Column) -> Column:
            same = lambda x, i: F.coalesce(x["h"] == F.get(found, i)["h"], F.lit(False))
            return F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1))

        return F.sort_array(F.transform(bind(at, repeated), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(size), at - s["last"])).alias("n"))
        return F.aggregate(starts, state, step, lambda s: s["n"])

    window = lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)])
    hashes = F.when(F.size(tokens) > size, F.transform(F.sequence(F.lit(0), F.size(tokens) - size), window))
    count = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(starts(h))).otherwise(0)
    return F.coalesce(bind(hashes, count), F.lit(0)).cast("long")


def keep_line(line: Column) -> Column:
    """Whether a line passes the rules above. The patterns give up early on ordinary long lines."""
    noise = F.length(line) - F.length(F.translate(line, "!?#*$%&<>{}~^=_\\", ""))
    navigation = line.rlike(r"(?:\s[|»›·•]\s[^|»›·•]{0,60}){3,}")
    boilerplate = (F.length(line) <= 240) & line.rlike(f"(?i)\\b(?:{BOILERPLATE})\\b")
    unfinished = line.rlike(r"^\s*+(?:\S++\s*+){1,3}$") & ~line.rlike(rf"[{CLOSING}]\s*$")
    return ~(navigation | unfinished | boilerplate | (noise * 10 > F.length(line)))


def judge_lines(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeated: float = 0.2,
                min_kept: float = 0.5) -> DataFrame:
    """Every document with its counts, its cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word equal to an earlier line), ``n_repeat_words``, ``base_failed``,
    ``clean_text`` (the lines that pass, joined again) and ``kept``; columns of
    the same names are replaced. A null or empty text counts nothing, fails and
    has an empty ``clean_text``. Repeated rows are judged alike; an empty table
    gives an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    tokens = F.col("__tokens")
    lines = F.split(whole, "\n", -1)
    dup_lines = bind(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = docs.withColumn("__tokens", words(whole)).withColumns({
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": dup_lines.cast("long"),
        "n_repeat_words": bind(tokens, lambda t: covered_by_repeats(t)),
        "clean_text": F.array_join(F.filter(lines, keep_line), "\n"),
    }).drop("__tokens")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words"))
    enough = F.length("clean_text") >= F.lit(min_kept) * F.length(whole)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)
