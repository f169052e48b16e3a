"""Running text as binary decisions, each predicted from the words before it by online logistic mixing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

END_OF_TEXT = b"\n"
FIRST_BYTES = 256  # symbols below stand for rare words, by their first byte

CONTEXTS = 3  # the last word, the last two, and the last but one; beside none at all
TABLE_BITS = 20
BLOCKS = 1024
CONTEXT_GATES = (8, 6)
GATES, STEPS = CONTEXT_GATES[0] * CONTEXT_GATES[1], 33
RATE = 0.02
RUN_TOKENS = 1 << 15
MIX = np.uint32(0x9E3779B1)


def texts_in_runs(texts: pa.Array) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """Whole texts, some at a time: the position of the first, and the sizes and tokens of all of them.

    Tokens are what blanks (space, tab to carriage return) part, A-Z in lower case, and an end mark.
    """
    first, sizes, tokens = 0, [], []
    for text in texts:
        words = (text.as_py() or b"").lower().split()
        tokens += words
        tokens.append(END_OF_TEXT)
        sizes.append(len(words) + 1)
        if len(tokens) >= RUN_TOKENS:
            yield first, sizes, tokens
            first, sizes, tokens = first + len(sizes), [], []
    if sizes:
        yield first, sizes, tokens


@dataclass
class CodeTree:
    """A Huffman tree over symbols. ``nodes`` and ``bits`` hold the decisions of all symbols in a row."""

    starts: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    prior: np.ndarray  # per node, how likely a 1 is without any context, in the logistic domain

    @classmethod
    def of(cls, counts: np.ndarray) -> CodeTree:
        """A tree for symbols that occur ``counts`` times; there are at least two."""
        n = len(counts)
        weights = [int(c) + 1 for c in counts]
        heap = [(w, i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        children = []
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            children.append((left, right))
            weights.append(a + b)
            heapq.heappush(heap, (a + b, len(weights) - 1))
        paths: list[tuple[int, ...]] = [()] * len(weights)
        for node in range(len(children) - 1, -1, -1):
            for bit, child in enumerate(children[node]):
                paths[child] = (*paths[n + node], 2 * node + bit)
            paths[n + node] = ()
        sizes = np.array([len(p) for p in paths[:n]])
        steps = np.array([s for p in paths[:n] for s in p], np.int64)
        prior = np.log([weights[right] / weights[left] for left, right in children])
        return cls(np.cumsum(sizes) - sizes, sizes, (steps >> 1).astype(np.int32), (steps & 1).astype(np.int8), prior.astype(np.float32))


@dataclass
class Decisions:
    """The decisions of some tokens: their bits, tree nodes and a table slot for each context."""

    bits: np.ndarray
    nodes: np.ndarray
    slots: list[np.ndarray]
    starts: np.ndarray


def decisions(symbols: np.ndarray, tree: CodeTree, end: int) -> Iterator[Decisions]:
    """Of whole texts, each of which ends with the symbol ``end``; no context reaches into the text before."""
    last = np.concatenate([[end], symbols[:-1]])
    before = np.where(last == end, end, np.concatenate([[end], last[:-1]]))
    one, other = [(x.astype(np.uint32) + np.uint32(1)) * np.uint32(m) for x, m in ((last, 0x85EBCA6B), (before, 0xC2B2AE35))]
    one ^= one >> np.uint32(15)
    contexts = [one, (one + other) * np.uint32(0x27D4EB2F), other ^ (other >> np.uint32(13))]
    for i in range(0, len(symbols), RUN_TOKENS):
        part = symbols[i:i + RUN_TOKENS]
        sizes = tree.sizes[part]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(tree.starts[part] - starts, sizes) + np.arange(sizes.sum())
        nodes = tree.nodes.take(at)
        mixed = nodes.astype(np.uint32) * np.uint32(0x165667B1)
        slots = [(((np.repeat(c[i:i + RUN_TOKENS], sizes) ^ mixed) * MIX) >> np.uint32(32 - TABLE_BITS)).astype(np.int64) for c in contexts]
        yield Decisions(tree.bits.take(at), nodes, slots, starts)


def _logits(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[..., 1] + np.float32(0.2)) / (counts[..., 0] + np.float32(0.2)))


LEVELS = np.log2(np.arange(1, 1 << max(CONTEXT_GATES))).astype(np.uint8)


def _confidence(counts: np.ndarray, order: int) -> np.ndarray:
    """Binary logarithm of how often a context was seen, up to the last gate."""
    return LEVELS.take(np.minimum(counts[..., 0] + counts[..., 1], (1 << CONTEXT_GATES[order] - 1) - 1).astype(np.int64))


def _pairs(counts: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """``counts[slot]``, read as one value per slot, which is several times as fast."""
    return counts.reshape(-1).view(np.complex64).take(slot).view(np.float32).reshape(-1, 2)


@dataclass
class Mixer:
    """``weights``: predictor x gate; ``seen``: gate x step x bit, for the last refinement."""

    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        """Weights to start with: the less the last word was seen before a decision, the more counts what needs no context."""
        seen = np.arange(GATES) // CONTEXT_GATES[1]
        prior = 1 / (1 + seen / 2)
        return cls(np.stack([prior, *[(1 - prior) * share for share in (0.5, 0.3, 0.2)]]).astype(np.float32), np.zeros((GATES, STEPS, 2)))

    def mixed(self, logits: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(w.take(gate) * x for w, x in zip(self.weights, logits)), -14, 14)

    def refined(self, logit: np.ndarray, gate: np.ndarray, refinement: np.ndarray) -> np.ndarray:
        """Probability of a 1: the mean of the prediction and of what was observed at predictions like it."""
        p = 1 / (1 + np.exp(-logit))
        shift, share = refinement
        cell = gate * STEPS + _step(logit)
        return np.clip(p * share.take(cell) + shift.take(cell), 1e-7, 1 - 1e-7)

    def refinement(self) -> np.ndarray:
        """Per gate and step, what :meth:`refined` adds to a prediction and multiplies it with."""
        total = self.seen.sum(axis=2) + 4
        return np.stack([self.seen[:, :, 1] / total / 2, 0.5 + 2 / total]).reshape(2, -1).astype(np.float32)

    def learn(self, logits: list[np.ndarray], gate: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Take in the outcome of some decisions; how many fell to each gate."""
        logit = self.mixed(logits, gate)
        self.seen += np.bincount((gate * STEPS + _step(logit)) * 2 + bits, minlength=self.seen.size).reshape(self.seen.shape)
        error = bits - 1 / (1 + np.exp(-logit))
        used = np.bincount(gate, minlength=GATES)
        for k, x in enumerate(logits):
            self.weights[k] += RATE * np.bincount(gate, error * x, GATES) / np.maximum(used, 1)
        return used


def _step(logit: np.ndarray) -> np.ndarray:
    return ((logit + 14) * ((STEPS - 1) / 28) + 0.5).astype(np.int64)


@dataclass
class RunningModel:
    tree: CodeTree
    end: int
    logits: list[np.ndarray]
    confidence: list[np.ndarray]
    mixer: Mixer

    def log10_probability(self, symbols: np.ndarray) -> np.ndarray:
        """Of each symbol of whole texts, given those before it."""
        out, refinement = [], self.mixer.refinement()
        for d in decisions(symbols, self.tree, self.end):
            one, two = [c.take(slot) for c, slot in zip(self.confidence, d.slots)]
            gate = one.astype(np.int64) * CONTEXT_GATES[1] + two
            logit = self.mixer.mixed([self.tree.prior.take(d.nodes), *[x.take(slot) for x, slot in zip(self.logits, d.slots)]], gate)
            p = self.mixer.refined(logit, gate, refinement)
            out.append(np.add.reduceat(np.log10(np.where(d.bits == 1, p, 1 - p)).astype(np.float64), d.starts))
        return np.concatenate(out)


def learn_running_text(texts: DataFrame, frequent: dict[bytes, int], tree: CodeTree, end: int) -> RunningModel:
    """Learn from every text in column ``text``, each read once.

    A task predicts each run of texts from those it has read before, corrects its
    weights by the outcome and then counts the run. Tables and weights of all
    tasks are summed in Spark; the driver receives the sums, whose size is fixed.
    """
    slots = 1 << TABLE_BITS

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, mixer, used = np.zeros((CONTEXTS, slots, 2), np.float32), Mixer.new(), np.zeros(GATES)
        for batch in batches:
            for _, _, tokens in texts_in_runs(batch.column("text")):
                symbols = np.array([frequent.get(t, t[0]) for t in tokens], np.int64)
                for d in decisions(symbols, tree, end):
                    found = [_pairs(c, slot) for c, slot in zip(counts, d.slots)]
                    one, two = [_confidence(n, k) for k, n in enumerate(found[:2])]
                    used += mixer.learn([tree.prior.take(d.nodes), *[_logits(n) for n in found]], one.astype(np.int64) * CONTEXT_GATES[1] + two, d.bits)
                    for c, slot in zip(counts, d.slots):
                        np.add.at(c.reshape(-1), slot * 2 + d.bits, np.float32(1))
        if used.any():
            weights = np.concatenate([(mixer.weights * used).ravel(), used, mixer.seen.ravel()]).astype(np.float32)
            blocks = [*counts.reshape(BLOCKS, -1), weights]
            for i in range(0, len(blocks), 64):
                yield pa.RecordBatch.from_pydict({"block": pa.array(range(i, min(i + 64, len(blocks))), pa.int32()), "sums": pa.array([b.tobytes() for b in blocks[i:i + 64]], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column("block").to_pylist(), batch.column("sums")):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums.keys(), pa.int32()), "sums": pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())})

    schema = "block int, sums binary"
    learned = texts.mapInArrow(learn, schema).repartition("block").mapInArrow(add_up, schema).toArrow()
    sums = {block: np.frombuffer(values.as_buffer(), np.float32) for block, values in zip(learned["block"].to_pylist(), learned["sums"])}
    counts, mixer = np.zeros((CONTEXTS, slots, 2), np.float32), Mixer.new()
    if sums:
        counts = np.concatenate([sums[b] for b in range(BLOCKS)]).reshape(counts.shape)
        weights, used, seen = np.split(sums[BLOCKS], [mixer.weights.size, mixer.weights.size + GATES])
        mixer = Mixer(np.where(used > 0, weights.reshape(-1, GATES) / np.maximum(used, 1), mixer.weights).astype(np.float32), seen.reshape(GATES, STEPS, 2))
    return RunningModel(tree, end, [_logits(c) for c in counts], [_confidence(c, k) for k, c in enumerate(counts[:2])], mixer)
