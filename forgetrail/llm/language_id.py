"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram binds its three
letters: the first vector rotated by two places, the second by one and the third
as it is, multiplied elementwise. A text bundles (adds) the vectors of all its
trigrams, a language those of all its texts, and a text is compared with the
languages by cosine. Vectors of other trigrams are nearly orthogonal, so the
cosine measures shared trigrams although no list of trigrams is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
SPACE = ord(" ")


@dataclass
class TrigramVectors:
    """Vectors of trigrams, made when first asked for; forgotten when ``most`` of them are held, to bound memory."""

    dimensions: int = DIMENSIONS
    most: int = 50_000
    letters: dict[int, np.ndarray] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        self.is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self.matrix = np.empty((self.most, self.dimensions), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng([self.dimensions, code]).choice(np.array([-1, 1], np.int8), self.dimensions)
        return self.letters[code]

    def of(self, grams: np.ndarray) -> np.ndarray:
        """One row per trigram code; at most ``most`` codes."""
        if len(self.rows) + len(grams) > self.most:
            self.rows.clear()
            self.letters.clear()
        at = np.empty(len(grams), np.int64)
        for k, g in enumerate(grams.tolist()):
            if (row := self.rows.get(g)) is None:
                row = self.rows[g] = len(self.rows)
                a, b, c = g >> 42, g >> 21 & 0x1FFFFF, g & 0x1FFFFF
                self.matrix[row] = np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)
            at[k] = row
        return self.matrix[at]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """Sum of the vectors of all trigrams of a text, with one space between words; None without a letter."""
        code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        letter = self.is_letter[code]
        if not letter.any():
            return None
        code = np.where(letter, code, SPACE)
        code = np.concatenate([[SPACE], code[letter | np.concatenate([[False], letter[:-1]])], [SPACE]]).astype(np.int64)
        grams, n = np.unique(code[:-2] << 42 | code[1:-1] << 21 | code[2:], return_counts=True)
        step = self.most // 2
        return sum(n[i:i + step].astype(np.float64) @ self.of(grams[i:i + step]) for i in range(0, len(grams), step))


@dataclass(frozen=True)
class Profiles:
    """Learned languages, and the unit vector of each as a row."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of the languages in ``docs``; null texts and languages teach nothing.

    Each task returns a sum per language and Spark adds them per dimension, so a
    language may hold any share of the rows. The driver receives one vector per
    language. Whole numbers are added: the order of rows makes no difference.
    """
    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = TrigramVectors(), {}
        for batch in batches:
            for of, whole in zip(batch["lang"], batch["text"]):
                if (v := vectors.bundle(whole)) is not None:
                    sums[of] = sums.get(of, 0) + v.astype(np.int64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    parts = known.mapInPandas(bundled, "lang string, vector array<long>")
    sums = parts.select("lang", F.posexplode("vector").alias("at", "n")).groupBy("lang", "at").agg(F.sum("n").alias("n"))
    found = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("v")).orderBy("lang").collect()
    matrix = np.array([[x["n"] for x in row["v"]] for row in found], np.float64).reshape(-1, DIMENSIONS)
    return Profiles([row["lang"] for row in found], matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1))


def identify(text: Column, profiles: Profiles) -> Column:
    """``(lang, score)`` of a text: the nearest profile and its cosine, held to 0 to 1.

    ``und`` with score 0 for null texts, texts without a letter, and where no
    language was learned. Equally near languages: the first by name.
    """
    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TrigramVectors()

        def one(whole: str | None) -> tuple[str, float]:
            v = vectors.bundle(whole) if profiles.languages else None
            if v is None or not (length := np.linalg.norm(v)):
                return UNKNOWN, 0.0
            cosines = profiles.vectors @ v / length
            best = int(np.argmax(cosines))
            return profiles.languages[best], float(np.clip(cosines[best], 0, 1))

        for batch in batches:
            yield pd.DataFrame([one(x) for x in batch], columns=["lang", "score"])

    return nearest(text)
