"""Learning and scoring the quality of texts. All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from vaultweave.llm import queries, quality_classifier, text_arrays


def measured(*texts):
    return np.concatenate([quality_classifier.statistics(t) for t in text_arrays.chunks(pa.array(texts, pa.string()))])


def test_statistics_of_a_text():
    found = dict(zip(quality_classifier.STATISTICS, measured("Ab ab ab | 12.\nend", None)[0].tolist(), strict=True))
    expected = {
        "words": np.log1p(6), "word_bytes": 13 / 6, "longest_word": np.log1p(3), "distinct_words": 4 / 6, "distinct_runs": 1,
        "repeated_next": 2 / 6, "lines": np.log(2), "words_a_line": np.log1p(3), "words_a_stop": np.log1p(3), "letterless_words": 2 / 6,
        "lower": 8 / 13, "upper": 1 / 13, "digits": 2 / 13, "stops": 1 / 13, "commas": 0, "quotes": 0, "signs": 1 / 13, "other": 0}
    assert found == pytest.approx(expected)
    assert not measured(None, "", " \n").any()


def test_trees_walk_like_single_rows():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(2_000, 5)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0)).astype(float)
    model = quality_classifier.train_trees(rows, labels, trees=40, depth=3)
    scores = model.scores(rows)
    assert np.mean((scores >= 0.5) == labels) > 0.97
    for row, score in zip(rows[:50], scores, strict=False):
        margin = model.prior
        for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))
