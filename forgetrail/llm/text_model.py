"""A language model by online logistic context mixing, and the scores it gives to texts.

A text is a row of binary decisions. A frequent word is a path in a code tree,
short for the most frequent ones; every other word takes the path of its first
byte and is then spelled byte by byte and bit by bit, with an end mark.

For each decision, several predictors look up how often 0 and 1 followed their
context. In running text these are nothing, the last word, the last two words
and the last but one; in spelling, the last one to five bytes of the word.
Contexts are hashed into tables of fixed size. The predictions are combined in
the logistic domain with weights; how often the contexts were seen selects the
set of weights (the gate). The weights are learned online, text after text and
word after word, and an adaptive map from predicted to observed frequencies
refines the result.

A rare word's own frequency is a second expert beside its spelling; the share of
rare words with its first byte that occur once says how far to trust spelling.

A text's score is the log10 probability of its words and its end, so its bits
per byte follow. Tables and weights have fixed sizes; the word counts, which
grow with the corpus, never leave Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetrail.llm.running_words import END_OF_TEXT, FIRST_BYTES, CodeTree, RunningModel, learn_running_text, texts_in_runs
from forgetrail.sinks.intermediate import stored

SMOOTHING = 0.1
LOG10_2 = float(np.log10(2))
MAX_FREQUENT = 1 << 18
MAX_COUNTED = 200_000

PREDICTORS = (1, 2, 3, 4, 5)  # bytes of context
GATING = PREDICTORS.index(3)
TABLE_BITS = 18
LEARNERS = 32
GATES, STEPS = 10, 33
RATE = 0.02
BATCH_WORDS = 2048
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class CodedWords:
    """Bytes of many words in a row, each word with its end mark, and the hashed contexts of each byte."""

    codes: np.ndarray
    starts: np.ndarray
    contexts: list[np.ndarray]

    @classmethod
    def of(cls, tokens: list[bytes]) -> CodedWords:
        coded = [t + b" " if t != END_OF_TEXT else t for t in tokens]
        sizes = np.array([len(c) for c in coded])
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
        offset = np.arange(len(codes)) - np.repeat(starts, sizes)
        last, contexts = np.zeros(len(codes), np.uint64), []
        for k in PREDICTORS:
            before = np.concatenate([np.zeros(min(k, len(codes)), np.uint64), codes[:-k]])
            last = last * np.uint64(257) + np.where(offset >= k, before, np.uint64(0)) + np.uint64(1)
            hashed = (last + np.uint64(k)) * MIX
            contexts.append(hashed ^ (hashed >> np.uint64(32)))
        return cls(codes, starts, contexts)

    def bits(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each of the eight bit places: the bits, and the table slot of each predictor."""
        for b in range(8):
            node = (np.uint64(1) << np.uint64(b)) | (self.codes >> np.uint64(8 - b))
            bit = (self.codes >> np.uint64(7 - b)) & np.uint64(1)
            node *= np.uint64(0xD6E8FEB86659FD93)
            yield bit.astype(np.int64), [(((c ^ node) * MIX) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for c in self.contexts]


@dataclass
class Predictions:
    """Looked up per slot: each predictor's prediction in the logistic domain, and the gate."""

    logits: np.ndarray
    gates: np.ndarray

    def at(self, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([logits[slot] for logits, slot in zip(self.logits, slots)]), self.gates[slots[GATING]]


@dataclass
class WordModel:
    """``counts``: predictor x bit x slot; ``weights``: gate x predictor; ``seen``: gate x step x bit, for the last refinement."""

    counts: np.ndarray
    weights: np.ndarray
    seen: np.ndarray

    def predictions(self, leave_one_out: bool = False) -> Predictions:
        """What the counts predict at each slot. With ``leave_one_out`` slots come twice: less one counted 0, then less one counted 1."""
        n = self.counts[:, :, None]
        if leave_one_out:
            n = np.maximum(n - np.eye(2, dtype=np.float32)[None, :, :, None], 0)
        logits = np.clip(np.log((n[:, 1] + 0.02) / (n[:, 0] + 0.02)), -12, 12).reshape(len(PREDICTORS), -1)
        gates = np.minimum(np.log2(n[GATING].sum(axis=0) + 1).astype(np.int64), GATES - 1).ravel()
        return Predictions(logits, gates)

    def mixed(self, logits: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("kn,nk->n", logits, self.weights[gate]), -14, 14)

    def refined(self, logit: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Probability of a 1: the mean of the prediction and of what was observed at predictions like it."""
        p = 1 / (1 + np.exp(-logit))
        observed = self.seen[gate, _step(logit)]
        return np.clip((p + (observed[:, 1] + 4 * p) / (observed.sum(axis=1) + 4)) / 2, 1e-7, 1 - 1e-7)

    def log10_probability(self, tokens: list[bytes], predictions: Predictions) -> np.ndarray:
        """Of each word given its first byte, its end mark included."""
        coded = CodedWords.of(tokens)
        total = np.zeros(len(coded.codes))
        for bit, slots in coded.bits():
            logits, gate = predictions.at(slots)
            p = self.refined(self.mixed(logits, gate), gate)
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return np.add.reduceat(total, coded.starts) - total[coded.starts] if len(tokens) else total


def _step(logit: np.ndarray) -> np.ndarray:
    return np.rint((logit + 14) * (STEPS - 1) / 28).astype(np.int64)


def _parts(batch: pd.DataFrame) -> Iterator[list[bytes]]:
    for i in range(0, len(batch), BATCH_WORDS):
        yield batch["token"].iloc[i:i + BATCH_WORDS].tolist()


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = 1 << TABLE_BITS
    counts = np.zeros((len(PREDICTORS), 2 * size), np.int64)
    for batch in batches:
        for part in _parts(batch):
            for bit, slots in CodedWords.of(part).bits():
                for k in range(len(PREDICTORS)):
                    np.add.at(counts[k], bit * size + slots[k], 1)
    flat = counts.ravel()
    slot = np.flatnonzero(flat)
    if len(slot):
        yield pd.DataFrame({"slot": slot.astype(np.int32), "n": flat[slot]})


def learn_words(vocabulary: DataFrame) -> WordModel:
    """Learn to spell from column ``token``, the distinct words of a corpus; each counts once and none is left out.

    The driver receives the summed tables and one set of weights from each of
    ``LEARNERS`` learners; the sizes of both are fixed.
    """
    slots = vocabulary.mapInPandas(_count_contexts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(PREDICTORS) * 2 << TABLE_BITS, np.float32)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    model = WordModel(counts.reshape(len(PREDICTORS), 2, -1), np.full((GATES, len(PREDICTORS)), 1.5 / len(PREDICTORS), np.float32),
                      np.zeros((GATES, STEPS, 2), np.float32))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WordModel(model.counts, model.weights.copy(), np.zeros((GATES, STEPS, 2)))
        used, others = np.zeros(GATES), model.predictions(leave_one_out=True)
        for batch in batches:
            for part in _parts(batch):
                for bit, slots in CodedWords.of(part).bits():
                    logits, gate = others.at([slot + (bit << TABLE_BITS) for slot in slots])
                    logit = own.mixed(logits, gate)
                    own.seen += np.bincount((gate * STEPS + _step(logit)) * 2 + bit, minlength=own.seen.size).reshape(own.seen.shape)
                    error = bit - 1 / (1 + np.exp(-logit))
                    total = np.bincount(gate, minlength=GATES)
                    for k in range(len(PREDICTORS)):
                        own.weights[:, k] += RATE * np.bincount(gate, error * logits[k], GATES) / np.maximum(total, 1)
                    used += total
        if used.any():
            yield pd.DataFrame({"used": [used.tolist()], "weights": [own.weights.ravel().tolist()], "seen": [own.seen.ravel().tolist()]})

    shuffled = vocabulary.repartition(LEARNERS, "token").sortWithinPartitions(F.xxhash64("token"), "token")
    learned = shuffled.mapInPandas(learn, "used array<double>, weights array<double>, seen array<double>").collect()
    if not learned:
        return model
    learned.sort(key=lambda r: r["used"])
    used = np.array([r["used"] for r in learned])
    weights = np.array([r["weights"] for r in learned]).reshape(len(learned), GATES, -1)
    share = used / np.maximum(used.sum(axis=0), 1)
    averaged = np.where(used.sum(axis=0)[:, None] > 0, np.einsum("lg,lgk->gk", share, weights), model.weights)
    seen = np.array([r["seen"] for r in learned]).sum(axis=0).reshape(GATES, STEPS, 2)
    return WordModel(model.counts, averaged.astype(np.float32), seen.astype(np.float32))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences in the learned texts per distinct word, summed over many texts at a time."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"token": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    counts: Counter[bytes] = Counter()
    for batch in batches:
        learned = batch.column("learn").to_pylist()
        for first, sizes, tokens in texts_in_runs(batch.column("text")):
            start = 0
            for learn, size in zip(learned[first:], sizes):
                if learn:
                    counts.update(tokens[start:start + size])
                else:
                    for token in tokens[start:start + size]:
                        counts.setdefault(token, 0)
                start += size
            if len(counts) > MAX_COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def _read_texts(docs: DataFrame, frequent: dict[bytes, int], base: np.ndarray, known: np.ndarray, model: RunningModel) -> DataFrame:
    """Per text: sums over its frequent words, the score of its running words, and the list of its rare ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, tokens in texts_in_runs(batch.column("text")):
                symbols = np.array([frequent.get(t, t[0]) for t in tokens], np.int64)
                starts = np.cumsum(sizes) - sizes
                rare = np.flatnonzero(symbols < FIRST_BYTES)
                ends = np.searchsorted(rare, np.append(starts, len(symbols)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(first, len(sizes)), pa.array(np.asarray(sizes, np.int64) - np.diff(ends)),
                    *[pa.array(np.add.reduceat(v, starts)) for v in (known[symbols], base[symbols], model.log10_probability(symbols))],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([tokens[i] for i in rare], pa.binary())),
                ], ["key", "n_tokens", "n_known", "base_score", "score", "rare"])

    key = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(read, f"key {key}, n_tokens long, n_known long, base_score double, score double, rare array<binary>")


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document under a model of those where ``learn_from`` holds.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in the learned
    texts), ``train_tokens``, ``base_score`` (sum of log10 frequencies, smoothed
    by 0.1) and ``score``. Tokens are the words, A-Z in lower case, and an end
    mark; a null or empty text is its end mark alone. Rows with equal keys are
    scored as one document.

    Words that make up more than one in ``MAX_FREQUENT`` of all are frequent;
    there can't be more of them than that, and every task knows them. The others
    meet their scores in a join.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(learn_from, F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text"))
    counted = texts.select("learn", "text").mapInArrow(_count_words, "token binary, n long")
    vocabulary = stored(counted.groupBy("token").agg(F.sum("n").alias("n")))
    n, v = vocabulary.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    often = (F.col("n") * MAX_FREQUENT > n) | (F.col("token") == F.lit(END_OF_TEXT))
    table = vocabulary.filter(often).orderBy(F.desc("n"), "token").toArrow()
    rare = vocabulary.filter(~often)
    n_rare, once = np.zeros((2, FIRST_BYTES), np.int64)
    for first, total, single in rare.groupBy(F.substring("token", 1, 1)).agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect():
        n_rare[first[0]], once[first[0]] = total, single
    counts = np.concatenate([np.zeros(FIRST_BYTES, np.int64), table["n"].to_numpy()])
    frequent = {token: i for i, token in enumerate(table["token"].to_pylist(), FIRST_BYTES)}
    frequent.setdefault(END_OF_TEXT, END_OF_TEXT[0])
    frequency = lambda c: np.log10((c + SMOOTHING) / (n + SMOOTHING * (v + 1)))
    base, known = frequency(counts), (counts > 0).astype(np.int64)
    base[:FIRST_BYTES] = 0
    tree = CodeTree.of(np.concatenate([n_rare, counts[FIRST_BYTES:]]))
    running = learn_running_text(texts.filter("learn").select("text"), frequent, tree, frequent[END_OF_TEXT])
    read = stored(_read_texts(texts, frequent, base, known, running))

    spelling = learn_words(vocabulary.filter("n > 0").select("token"))
    new = np.minimum(0.5, np.maximum(once, 1) / np.maximum(n_rare, 1))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predictions = spelling.predictions()
        for batch in batches:
            for i in range(0, len(batch), BATCH_WORDS):
                part = batch.iloc[i:i + BATCH_WORDS]
                words, count = part["token"].tolist(), part["n"].to_numpy()
                first = np.array([w[0] for w in words])
                spelled = np.log10(new[first]) + spelling.log10_probability(words, predictions)
                own = np.log10(np.maximum((1 - new[first]) * count / np.maximum(n_rare[first], 1), 1e-300))
                score = np.where(count > 0, np.logaddexp2(own / LOG10_2, spelled / LOG10_2) * LOG10_2, spelled)
                yield pd.DataFrame({"token": words, "n_tokens": 1, "n_known": (count > 0).astype(int), "base_score": frequency(count), "score": score})

    scored = rare.mapInPandas(spell, "token binary, n_tokens long, n_known long, base_score double, score double")
    names = ["n_tokens", "n_known", "base_score", "score"]
    sums = lambda rows: rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in names])
    both = sums(read.select("key", F.explode("rare").alias("token")).join(scored, "token")).union(read.select("key", *names))
    return sums(both).select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
