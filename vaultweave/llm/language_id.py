"""The language of texts: first the family, then the language within it.

Families differ widely, languages within one often little. So one classifier
tells families apart, and within a family a linear support vector machine for
each pair of languages votes. Features are hashed three-byte sequences, A-Z
taken as a-z and everything but letters as space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.text_arrays import Texts, chunks

FEATURES = 4_096
UNDETERMINED = "und"
#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_LETTER[_LETTER == 0] = 32


def features(texts: Texts) -> np.ndarray:
    """A row of unit length per text; texts without letters have zeros."""
    codes = _LETTER[texts.data]
    sequences = ((codes[:-2] * np.uint32(65_599) + codes[1:-1]) * np.uint32(65_599) + codes[2:]) * np.uint32(2_654_435_761)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    inside = (owner[:-2] == owner[2:]) & ((codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32))
    cells = owner[:-2][inside] * FEATURES + (sequences[inside] >> np.uint32(20)).astype(np.int64)
    counts = np.sqrt(np.bincount(cells, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)).astype(np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def train_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 4.0, passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    rng, signs = np.random.default_rng(seed), np.where(positive, 1.0, -1.0).astype(np.float32)
    weights, alphas = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows), np.float32)
    norms = np.maximum((rows ** 2).sum(axis=1), 1e-9)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            alpha = min(max(alphas[i] - (signs[i] * (rows[i] @ weights) - 1) / norms[i], 0.0), cost)
            if alpha != alphas[i]:
                weights += (alpha - alphas[i]) * signs[i] * rows[i]
                alphas[i] = alpha
    return weights


@dataclass
class Votes:
    """Classes and the weights of a classifier for each pair of them."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(cls, rows: np.ndarray, labels: np.ndarray) -> Votes:
        classes = sorted(set(labels.tolist()))
        pairs = []
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            pairs.append(train_svm(rows[own], labels[own] == a))
        return cls(classes, np.array(pairs, np.float32).reshape(-1, rows.shape[1]))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the class with most votes (then the greatest sum of margins), and how sure that is, from 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.weights.T
        votes, least = np.zeros((len(rows), len(self.classes))), np.full((len(rows), len(self.classes)), np.inf)
        for n, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for c, m in ((a, margins[:, n]), (b, -margins[:, n])):
                votes[:, c] += (m > 0) + 0.001 * np.tanh(m)
                least[:, c] = np.minimum(least[:, c], m)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(rows)), best], -9, 9)))


@dataclass
class LanguageModel:
    """A classifier of families and one for the languages of each."""

    families: Votes
    languages: dict[str, Votes]

    @classmethod
    def train(cls, rows: np.ndarray, labels: np.ndarray, families: dict[str, tuple[str, ...]]) -> LanguageModel:
        family_of = {language: name for name, own in families.items() for language in own}
        family = np.array([family_of.get(x, f"only {x}") for x in labels.tolist()])
        return cls(Votes.train(rows, family), {f: Votes.train(rows[family == f], labels[family == f]) for f in sorted(set(family.tolist()))})

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, sure = self.families.predict(rows)
        names = np.empty(len(rows), object)
        for n, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == n)
            if len(own):
                best, within = self.languages[name].predict(rows[own])
                names[own] = np.array(self.languages[name].classes, object)[best]
                sure[own] *= within
        return names.tolist(), sure


def learn_languages(labelled: DataFrame, per_language: int = 400, column: str = "text", label: str = "lang", key: str = "doc_id",
                    families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel | None:
    """A model from about ``per_language`` rows of each language, chosen by a hash of ``key``; None without labelled letters.

    The sample bounds what reaches the driver, whatever the size of the table.
    Rows without label or letters are left out.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(column).rlike(r"\p{L}"))
    counts = {r[label]: r["count"] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col(label) == language, min(1.0, per_language / n)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) < share * (1 << 30)).select(label, column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                rows = [r.tobytes() for r in features(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.rows], pa.array(rows, pa.binary())], ["label", "row"])

    sample = sorted(chosen.mapInArrow(describe, "label string, row binary").collect())
    if not sample:
        return None
    rows = np.frombuffer(b"".join(r["row"] for r in sample), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.train(rows, np.array([r["label"] for r in sample]), FAMILIES if families is None else families)


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``lang_pred`` and ``score`` (0 to 1), from ``column`` alone.

    A null text, or one without letters, is ``und`` with score 0, as is every
    text without a model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                strings = batch.column(1)[texts.rows]
                names, sure = model.predict(features(texts)) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
                plain = np.concatenate([[0], np.cumsum(((texts.data | 32) >= 97) & ((texts.data | 32) <= 122))])
                for n in np.flatnonzero(plain[texts.bounds[1:]] == plain[texts.bounds[:-1]]):
                    if not any(map(str.isalpha, strings[int(n)].as_py() or "")):
                        names[n], sure[n] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.rows], pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                                 ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, column).mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
