"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units after a number and names are replaced by
typed placeholders and other words are lower-cased, without punctuation. Where
capitals don't tell the names, as in a copy in upper case, names match as words.
Documents are joined to benchmark items on hashes of template windows. For the
pairs that share enough windows, the values behind the placeholders must
correspond throughout an occurrence of the question: if it says "3 ... 3" and the document
"5 ... 7", the windows that disagree with the prevailing correspondence don't
count.

Items with few telling windows, such as "12 * 3 + 4 = ?" or "Define mitosis", would
match too much as templates. They are found word by word, numbers included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetrail.llm.small import broadcast_if_small
from forgetrail.sinks.intermediate import stored
from forgetrail.llm.text import bind

WINDOW = 5
MIN_LITERALS = 2
MIN_WINDOWS = 3

UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams lb lbs pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years percent dollar dollars euro euros cent cents degree degrees mph kmh kb mb gb tb"
).split()

# Words that often open sentences and questions; capitalised, they are no names.
OPENERS = (
    "after all also although an and another any are as assume at because before both but by calculate can compute consider could "
    "determine did do does during each every find first following for from given had has have he her here his how however if in "
    "is it its let many most my next no not now of on once one only or other our she should since so solve some such suppose "
    "that the their then there these they this those though through to two under until was we were what when where whether "
    "which while who whom whose why with without would you your "
    "aber alle als am an auf aus bei bis da das dem den der des die dies diese dieser doch ein eine einem einen einer er es "
    "für hat ihr im in ist man mit nach nicht nun nur ob oder sie sind so und unter vom von vor wann warum was welche welcher "
    "welches wenn wer wie wieviel wir wo zu zum zur zwei "
    "après au aux avec ce ces cette chaque combien comment dans de depuis des du elle elles en est et il ils je la le les leur "
    "lorsque mais nous on où par pendant pour pourquoi quand que quel quelle quelles quels qui sa selon ses si son sur un une vous "
    "al antes como cómo con cuando cuándo cuál cuáles cuántas cuántos cuánto del desde después donde dónde el ella ellos entre "
    "esta este esto hay las lo los más no para pero por porque qué quién se según ser si sin sobre su sus también todos una unos y"
).split()

# Characters of the private-use area that mark a value's type.
NUMBER, UNIT, NAME = "", "", ""
MARKS = f"{NUMBER}-{NAME}"


def marked(text: Column) -> Column:
    """The text in lower case with a mark before each number, unit and name.

    A name is a capitalised word, also at the start of a sentence, other than the ``OPENERS``.
    """
    plain = F.regexp_replace(text, f"[{MARKS}]", " ")
    opener = "|".join(w.capitalize() for w in OPENERS)
    units = F.regexp_replace(plain, rf"(?i)(?<=\d)\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {UNIT}$1")
    names = F.regexp_replace(
        units, rf"(\p{{Lu}}(?<![\p{{L}}\p{{N}}{UNIT}]\p{{Lu}})(?<!(?=(?:{opener})(?![\p{{L}}\p{{N}}]))\p{{Lu}})\p{{Ll}}++)(?![\p{{L}}\p{{N}}])", f"{NAME}$1"
    )
    return F.lower(F.regexp_replace(names, r"(\d++)", f" {NUMBER}$1 "))


def template(text: Column) -> Column:
    """Tokens of a marked text, with a mark alone in place of each number, unit and name."""
    return tokens(F.regexp_replace(text, rf"([{MARKS}])[\p{{L}}\p{{N}}]++", "$1"))


def named_template(text: Column) -> Column:
    """Like ``template``, but names stay words: the same for a text in any case."""
    return tokens(F.regexp_replace(F.translate(text, NAME, ""), rf"([{NUMBER}{UNIT}])[\p{{L}}\p{{N}}]++", "$1"))


def tokens(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[^\p{{L}}\p{{N}}{MARKS}]+"), "")


def windows(of: Column, size: int = WINDOW) -> Column:
    """Hashes of all runs of ``size`` tokens, in order; none if there are fewer."""
    def hashes(t: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(size)])
        return F.when(F.size(t) >= size, F.transform(F.sequence(F.lit(0), F.size(t) - size), window))

    return bind(of, hashes)


def valued_windows(texts: DataFrame) -> DataFrame:
    """Replaces column ``text`` by rows ``(at, window, hash, values)``, one or two per window, which starts at token ``at``.

    ``window`` is the hash of the template. ``hash`` is the same or, in a second
    row for windows with names, that of the template with names as words.
    ``values`` are null at literal words.
    """
    split = texts.withColumn("text", marked(F.col("text"))).withColumns({
        "values": tokens(F.col("text")), "window": windows(template(F.col("text"))), "named": windows(named_template(F.col("text"))),
    })
    at = split.select("*", F.posexplode(F.arrays_zip("window", "named")).alias("at", "both")).withColumn("values", F.slice("values", F.col("at") + 1, WINDOW))
    marked_by = lambda marks: F.transform("values", lambda x: F.when(x.rlike(f"^[{marks}]"), x))
    reading = lambda hashed, marks: F.struct(hashed.alias("hash"), marked_by(marks).alias("values"))
    read = F.array_distinct(F.array(reading(F.col("both.window"), MARKS), reading(F.col("both.named"), NUMBER + UNIT)))
    rows = at.select(*[c for c in texts.columns if c != "text"], "at", F.col("both.window").alias("window"), F.explode(read).alias("read"))
    return rows.select("*", "read.*").drop("read")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_contained: float = 0.8, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs ``(doc_id, item_id, n_windows, contained)`` where a document contains most of a benchmark item.

    ``contained`` is the share of the item's ``n_windows`` distinct windows (those
    with at least two literal words) found in the document. Items with fewer than
    three of these, or less than half of their windows, are found only word by
    word, see ``find_verbatim``. Null texts and texts without words match nothing.
    Rows with the same key count as one document; other columns are ignored. How many documents share a passage
    doesn't matter: each document meets the windows of an item by itself.
    """
    asked = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text"))
    of_item, of_window = Window.partitionBy("item_id"), Window.partitionBy("item_id", "window")
    item = valued_windows(asked).withColumn("every", F.size(F.collect_set("window").over(of_item)))
    item = item.withColumn("n_values", F.max(F.size(F.array_compact("values"))).over(of_window)).filter(F.col("n_values") <= WINDOW - MIN_LITERALS)
    item = item.select("item_id", "window", "hash", F.col("at").alias("item_at"), F.col("values").alias("item_values"), "every").distinct()
    item = item.withColumn("reach", F.max("item_at").over(of_item) + WINDOW).withColumn("n_windows", F.size(F.collect_set("window").over(of_item)))
    item = broadcast_if_small(item.filter((F.col("n_windows") >= MIN_WINDOWS) & (2 * F.col("n_windows") >= F.col("every"))).drop("every"))

    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).filter(F.col("text").isNotNull())
    enough = F.col("contained") >= min_contained
    pairs = (
        texts.select("doc_id", marked(F.col("text")).alias("text"))
        .select("doc_id", F.explode(F.array_union(windows(template(F.col("text"))), windows(named_template(F.col("text"))))).alias("hash"))
        .join(item, "hash")
        .groupBy("doc_id", "item_id", "n_windows")
        .agg((F.count_distinct("window") / F.col("n_windows")).alias("contained"),
             F.bool_or(F.size(F.array_compact("item_values")) > 0).alias("has_values"))
        .filter(enough)
    )
    pairs = stored(pairs)
    verbatim = find_verbatim(texts, asked.join(item.select("item_id").distinct(), "item_id", "left_anti"))
    return _with_values_agreeing(texts, item, pairs).filter(enough).union(verbatim)


def find_verbatim(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, item_id, n_windows, contained)`` where a document has all words and numbers of an item in a row.

    Punctuation and case don't matter. Items of one or two words are found only
    in documents that have no other words. Runs of up to five words are looked
    up; documents are only split into runs of lengths that items need.
    """
    words = lambda text: tokens(F.lower(F.regexp_replace(text, f"[{MARKS}]", " ")))
    length = F.least(F.size("words"), F.lit(WINDOW))
    items = items.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0).withColumn("length", length)
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    if not lengths:
        return texts.sparkSession.createDataFrame([], texts.select("doc_id").schema.add(items.schema["item_id"]).add("n_windows", "integer").add("contained", "double"))

    def runs(n: int) -> Column:
        alone = F.size("words") == n if n < 3 else F.lit(True)
        return F.when(alone, F.coalesce(windows(F.col("words"), n), F.array().cast("array<bigint>"))).otherwise(F.array().cast("array<bigint>"))

    own = F.coalesce(*[F.when(F.col("length") == n, F.array_distinct(windows(F.col("words"), n))) for n in lengths])
    wanted = items.select("item_id", own.alias("runs")).select("item_id", F.size("runs").alias("n_windows"), F.explode("runs").alias("run"))
    found = texts.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.explode(F.array_distinct(F.flatten(F.array(*map(runs, lengths))))).alias("run"))
    both = found.join(broadcast_if_small(wanted), "run").groupBy("doc_id", "item_id", "n_windows").agg(F.count_distinct("run").alias("n"))
    return both.filter("n = n_windows").select("doc_id", "item_id", "n_windows", F.lit(1.0).alias("contained"))


def _places(text: Column, offset: Column, reach: Column) -> Column:
    """The occurrences of an item that a matching window may belong to, by how much later it stands in the text than in the item.

    Windows of a verbatim occurrence have one offset. Where words were added or
    left out it drifts, so ranges of half an item's length, which overlap, are
    occurrences as well, and so is the whole document.
    """
    step = F.greatest(F.lit(1), F.floor(reach / 4))
    place = lambda of, width, start: F.struct(of.alias("of"), F.lit(width).alias("width"), start.cast("long").alias("start"))
    part = F.floor(offset / step)
    return F.array(place(text, 0, offset), place(text, 1, part), place(text, 1, part - 1), place(F.lit(0).cast("long"), 2, F.lit(0)))


def _with_values_agreeing(texts: DataFrame, item: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``contained`` counting only windows whose values follow the prevailing correspondence.

    Each occurrence of an item in a document has its own correspondence; the one with most windows agreeing counts.
    """
    open_pairs = pairs.filter("has_values").select("doc_id", "item_id")
    again = texts.join(open_pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (
        valued_windows(again.withColumn("of", F.xxhash64("text"))).drop("window")
        .join(item, "hash").join(open_pairs, ["doc_id", "item_id"], "left_semi")
        .withColumn("place", F.explode(_places(F.col("of"), F.col("at") - F.col("item_at"), F.col("reach"))))
        .select("doc_id", "item_id", "place", "n_windows", "window", F.struct("of", "at", "item_at", "hash").alias("match"),
                F.explode(F.arrays_zip("item_values", "values")).alias("slot"))
        .select("*", F.col("slot.item_values").alias("asked"), F.col("slot.values").alias("given")).drop("slot")
    )
    occurrence = ["doc_id", "item_id", "place"]
    uses = found.filter("asked is not null").groupBy(*occurrence, "asked", "given").agg(F.count_distinct("window").alias("uses"))
    prevailing = uses.groupBy(*occurrence, "asked").agg(F.max_by("given", F.struct("uses", "given")).alias("prevailing"))
    agreeing = (
        found.join(prevailing, [*occurrence, "asked"], "left")
        .groupBy(*occurrence, "n_windows", "window", "match")
        .agg(F.bool_and(F.col("asked").isNull() | (F.col("given") == F.col("prevailing"))).alias("agrees")).filter("agrees")
        .groupBy(*occurrence).agg((F.count_distinct("window") / F.first("n_windows")).alias("agreeing"))
        .groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))
    )
    return pairs.join(agreeing, ["doc_id", "item_id"], "left").select(
        "doc_id", "item_id", "n_windows", F.when(F.col("has_values"), F.coalesce("agreeing", F.lit(0.0))).otherwise(F.col("contained")).alias("contained")
    )
