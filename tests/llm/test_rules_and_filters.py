"""Quality rules, URL rules, source mixing and decontamination on small cases and against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import decontaminate, quality_rules, source_mix, url_filter

SENTENCE = "It was a bright cold day in April and the clocks were striking thirteen in the old town."


def counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "é ", "#", "\n", "a b a b a b "]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.judge_lines(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(texts[r["doc_id"]])


@pytest.mark.parametrize("line, kept", [
    (SENTENCE, True), ("", True), ("He said so!", True), ("Home", False), ("BUY!! NOW!! BEST!! PRICE!!", False),
    ("Home | News | Sport | Weather | Contact us", False), ("This site uses cookies to serve you better.", False),
    ("Licensed under CC BY-NC 4.0.", True),
])
def test_line_rules(spark, line, kept):
    docs = spark.createDataFrame([(1, line)], "doc_id long, text string")
    assert docs.select(quality_rules.keep_line(F.col("text")).alias("k")).first()["k"] is kept


def test_documents_that_lose_too_much_are_rejected(spark):
    junk = "\n".join(f"Home {i} | News {i} | Sport {i} | Weather {i} | Travel {i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"{SENTENCE}\nHome\n{SENTENCE[::-1]}."), (2, f"{SENTENCE}\n{junk}")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality_rules.judge_lines(docs).collect()}
    assert found[1]["kept"] and found[1]["clean_text"] == f"{SENTENCE}\n{SENTENCE[::-1]}."
    assert not found[2]["kept"] and not found[2]["base_failed"]


def test_the_longest_site_rule_decides(spark):
    rules = [url_filter.site_rule("com", "/", "allow"), url_filter.site_rule("example.com", "/en/", "block"),
             url_filter.site_rule("www.example.com", "/en/", "allow"), *url_filter.DEFAULT_RULES]
    urls = {
        "https://Blog.Example.com/en/1?x=/de/": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"), "http://casino-win.example.org/": ("casino", "block"),
        "http://occasion.example.org/": (None, "allow"), "example.com/en/": (None, "allow"), None: (None, "allow"), "http://example.com": (None, "allow"),
        "http://casino.com/": ("com/", "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == urls


def shared_out(sizes: list[int], weights=(5, 2, 1), cap=3) -> list[float]:
    """Share by weight, hold sources to their cap, share the excess again."""
    target, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        level = left / sum(weights[i % 3] for i in open_sources)
        full = {i for i in open_sources if level * weights[i % 3] > cap * sizes[i]}
        for i in full or open_sources:
            target[i] = cap * sizes[i] if full else level * weights[i % 3]
        left -= sum(target[i] for i in full)
        open_sources -= full or open_sources
    return target


def test_mix_reaches_the_targets(spark):
    rng = random.Random(2)
    sources = {"a": 40, "b": 900, "c": 300, "d": 5, "e": 2000}
    rows = [(i, s, rng.randrange(1, 60)) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = source_mix.mix_sources(docs, F.col("words")).toPandas()
    sizes = [sum(w for _, s, w in rows if s == name) for name in sources]
    for name, target in zip(sources, shared_out(sizes)):
        of = mixed[mixed["source"] == name]
        assert of["target"].iloc[0] == pytest.approx(target)
        assert abs(of["taken"].sum() - target) <= 60
    assert mixed["copies"].max() <= 3
    again = source_mix.mix_sources(docs.repartition(7), F.col("words")).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["copies"])) == dict(zip(again["doc_id"], again["copies"]))


QUESTION = "A train leaves Berlin at 9 and covers 120 km before it meets a second train that had covered 120 km from Hamburg by then."


@pytest.mark.parametrize("text, leaks", [
    (QUESTION, True),
    (f"Some words before. {QUESTION.upper()} And after.", True),
    (QUESTION.title(), True),
    (f"Quiz of the day: {QUESTION}", True),
    (QUESTION.replace("120", "75").replace("Berlin", "Madrid"), True),
    (QUESTION.replace("120", "75", 1), False),
    (SENTENCE, False),
    ("a train leaves", False),
])
def test_leaks_also_with_other_values(spark, text, leaks):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items, min_contained=0.85).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == ([(1, 7)] if leaks else [])


def test_names_may_open_sentences(spark):
    asked = "Mia buys 4 red pencils at the shop. Mia gives two of them to her brother. Mia then sells the rest for 9 cents."
    texts = [asked.replace("Mia", "Ben"), asked.lower(), "Paris is the capital of France, as all know."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, asked), (8, "What is the capital of France?")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 7), (1, 7)}


def test_each_occurrence_has_its_own_values(spark):
    other = QUESTION.replace("Berlin", "Madrid").replace("at 9", "at 7").replace("120", "75").replace("Hamburg", "Seville")
    wrong = QUESTION.replace("120", "75", 1)
    texts = [(1, f"{QUESTION} {other}"), (2, f"{other} {SENTENCE} {QUESTION}"), (3, QUESTION), (3, other), (4, f"{wrong} {SENTENCE}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items, min_contained=0.85).collect()
    assert {r["doc_id"]: r["contained"] for r in found} == {1: 1.0, 2: 1.0, 3: 1.0}


ARITHMETIC = ["12 * 3 + 4 * 5 - 6 / 2 = ?", "Compute 17 * 23 + 9.", "What is 12 + 34 + 56 + 78 + 90?", "Define mitosis"]


def test_items_of_few_words_or_many_numbers_are_found_verbatim(spark):
    texts = [*ARITHMETIC, *(f"Some {a.upper()} more words" for a in ARITHMETIC), "Tell me what is 1 2 3 and then stop", "What is 12 + 34 + 56 + 78 + 91?", "Compute 17 * 24 + 9.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate([*ARITHMETIC, None, "?!"])), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}

    split = lambda text: re.findall(r"\w+", (text or "").lower())
    inside = lambda item, text: item and any(text[i:i + len(item)] == item for i in range(len(text))) and (len(item) > 2 or item == text)
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in enumerate(ARITHMETIC) if inside(split(item), split(text))}
    assert {(i, i) for i in range(4)} <= found and len(found) == 7


def test_sentences_of_other_scripts_are_finished(spark):
    # Made-up Chinese sentences, one a line.
    text = "\n".join(f"这是第{i}个完整的句子，它讲述了一个故事。" for i in range(14))
    judged = quality_rules.judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert judged["kept"] and judged["clean_text"] == text


def test_a_source_held_to_its_cap_is_spread_over_buckets(spark):
    rows = [(i, "a" if i < 3000 else "b", 10 if i < 3000 else 10_000) for i in range(3200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = source_mix.mix_sources(docs, F.col("words"))
    assert {r["copies"] for r in mixed.filter("source = 'a'").select("copies").distinct().collect()} == {3}
    ranked = source_mix.ranked_by_bucket(docs, F.col("words")).filter("source = 'a'").groupBy("__bucket").count()
    assert ranked.agg(F.max("count")).first()[0] < 30
