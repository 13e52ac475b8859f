"""How likely a text is of good quality, learned from labelled documents.

Boosted decision trees over statistics of each text: lengths, kinds of
characters, repetition and line structure. The statistics are cut into a few
dozen bins, and each level of a tree is chosen from histograms of the bins. All
trees have one depth and lie flat in three arrays, so a batch of texts goes
through all of them in as many numpy steps as a tree has levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.text_arrays import GRAM_WORDS, Texts, chunks, mix, window_hashes

#: Kinds of characters whose shares of a text's bytes, white space aside, are statistics.
KINDS = {
    "lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "stops": ".!?",
    "commas": ",;:", "quotes": "'\"()-", "signs": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = ["words", "word_bytes", "longest_word", "distinct_words", "distinct_runs", "repeated_next", "lines", "words_a_line",
              "words_a_stop", "letterless_words", *KINDS, "other"]
BINS = 64

_SPACE, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_KIND = np.full(256, len(KINDS), np.int64)
for _n, _members in enumerate(KINDS.values()):
    _KIND[np.frombuffer(_members.encode(), np.uint8)] = _n
_KIND[_SPACE] = len(KINDS) + 1


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different ``hashes`` each of ``n`` owners has."""
    _, at = np.unique(mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(owner[at], minlength=n)


def statistics(texts: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` per text; all are 0 for a text without words."""
    n, bounds = len(texts), texts.bounds
    starts, ends, first = texts.words()
    owner, n_words = np.repeat(np.arange(n), np.diff(first)), np.diff(first)
    lengths, hashes = ends - starts, texts.span_hashes(starts, ends, "case")
    runs = window_hashes(hashes)
    inside = owner[:len(runs)] == owner[GRAM_WORDS - 1:][:len(runs)]
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    same_next = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    kinds = np.bincount(np.repeat(np.arange(n), np.diff(bounds)) * (len(KINDS) + 2) + _KIND[texts.data],
                        minlength=n * (len(KINDS) + 2)).reshape(n, -1)
    lines = np.add.reduceat(np.append(texts.data == 10, False), bounds[:-1]) * (np.diff(bounds) > 0) + 1
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, lengths)
    words, signs = np.maximum(n_words, 1), np.maximum(kinds[:, :-1].sum(axis=1), 1)
    columns = [
        np.log1p(n_words), np.bincount(owner, lengths, n) / words, np.log1p(longest), _distinct(hashes, owner, n) / words,
        _distinct(runs[inside], owner[:len(runs)][inside], n) / np.maximum(n_words - GRAM_WORDS + 1, 1),
        np.bincount(owner[1:][same_next], minlength=n) / words, np.log(lines), np.log1p(n_words / lines),
        np.log1p(n_words / (kinds[:, list(KINDS).index("stops")] + 1)),
        np.bincount(owner[letters[ends] == letters[starts]], minlength=n) / words, *(kinds[:, :-1] / signs[:, None]).T]
    return np.where(n_words[:, None] > 0, np.stack(columns, axis=1), 0).astype(np.float32)


@dataclass
class Trees:
    """Trees of one depth in flat arrays: inner nodes in level order, then leaves."""

    prior: float
    features: np.ndarray     # trees x inner nodes
    limits: np.ndarray       # a row goes right where its statistic is above this
    leaves: np.ndarray       # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        trees, inner = self.features.shape
        node, tree, row = np.zeros((len(rows), trees), np.int64), np.arange(trees) * inner, np.arange(len(rows))[:, None]
        features, limits = self.features.ravel(), self.limits.ravel()
        for _ in range(inner.bit_length()):
            at = tree + node
            node = 2 * node + 1 + (rows[row, features[at]] > limits[at])
        margins = self.prior + self.leaves.ravel()[np.arange(trees) * (inner + 1) + node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _split(gradients: np.ndarray, weights: np.ndarray, least_weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best statistic, last bin on the left, and whether it helps, from histograms (nodes x statistics x bins)."""
    left, left_weight = gradients.cumsum(axis=2), weights.cumsum(axis=2)
    total, total_weight = left[:, :, -1:], left_weight[:, :, -1:]
    right, right_weight = total - left, total_weight - left_weight
    gain = left ** 2 / (left_weight + 1) + right ** 2 / (right_weight + 1) - total ** 2 / (total_weight + 1)
    gain = np.where((left_weight >= least_weight) & (right_weight >= least_weight), gain, 0).reshape(len(gradients), -1)
    best = gain.argmax(axis=1)
    return best // BINS, best % BINS, gain[np.arange(len(gain)), best] > 1e-6


def train_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least_weight: float = 1.0) -> Trees:
    """Trees fitted to ``labels`` (0 or 1), each to what those before it leave unexplained."""
    n, statistics_ = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    inner = 2 ** depth - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32).T
    edges = np.concatenate([edges, np.full((statistics_, 1), np.inf, np.float32)], axis=1)
    bins = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(statistics_)], axis=1)
    cells, margins = bins + np.arange(statistics_) * BINS, np.full(n, model.prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margins))
        gradients, weights, node = labels - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            nodes, base = 2 ** level, 2 ** level - 1
            at = ((node - base)[:, None] * (statistics_ * BINS) + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, statistics_), nodes * statistics_ * BINS).reshape(nodes, statistics_, BINS)
                    for v in (gradients, weights)]
            feature, last, helps = _split(*sums, least_weight)
            model.features[tree, base:base + nodes] = feature
            model.limits[tree, base:base + nodes] = np.where(helps, edges[feature, last], np.inf)
            own = node - base
            node = 2 * node + 1 + (helps[own] & (bins[np.arange(n), feature[own]] > last[own]))
        leaf = node - inner
        model.leaves[tree] = rate * np.bincount(leaf, gradients, inner + 1) / (np.bincount(leaf, weights, inner + 1) + 1)
        margins += model.leaves[tree][leaf]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000, key: str = "doc_id",
                  column: str = "text") -> Trees | None:
    """Trees learned from about ``most_rows`` labelled documents at most, chosen by a hash of ``key``; None without labels.

    ``labels`` holds ``key`` and ``label`` (0 or 1). What reaches the driver is
    the statistics of the chosen documents, so it doesn't grow with the table.
    Null keys and labels are left out; repeated ones count as often as they occur.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    share = min(1.0, most_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("_key", F.lit(29)), F.lit(1 << 30)) < share * (1 << 30))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                rows = pa.array([r.tobytes() for r in statistics(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.rows], rows], ["label", "row"])

    texts = docs.select(F.col(key).alias("_key"), F.col(column).alias("_text")).join(F.broadcast(chosen), "_key").select("_label", "_text")
    sample = sorted(texts.mapInArrow(describe, "label int, row binary").collect())
    if not sample:
        return None
    rows = np.frombuffer(b"".join(r["row"] for r in sample), np.float32).reshape(-1, len(STATISTICS))
    return train_trees(rows, np.array([r["label"] for r in sample], np.float64))


def score_quality(docs: DataFrame, model: Trees | None, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``score`` (0 to 1, the chance of label 1) and ``predicted`` (1 from 0.5 on).

    Only ``column`` is looked at. A null text counts as empty and gets a score
    like any other. Without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                found = model.scores(statistics(texts)) if model else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.rows], pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                                 ["key", "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, column).mapInArrow(score, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
