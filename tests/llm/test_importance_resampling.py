"""Drawing documents that resemble a target. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vaultweave.llm import importance_resampling, queries
from vaultweave.llm.tables import read


def plain_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent=10, least_words=20, buckets=10_000):
    """What ``resample`` returns for ``docs``, a list of (id, text), written out."""
    def counts(texts):
        return Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in plain_runs(t, 1))

    s, t = counts(text for _, text in docs), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc, text in docs:
        words = plain_runs(text, 1)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                 for b in (zlib.crc32(w.encode()) % buckets for w in words)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(able[:percent * len(able) // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("values", [[5], [3] * 9, [*range(-700, 300)], [2**40, -2**40, 7, 7, 8]])
def test_cutoff_is_the_nth_highest(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in {1, (len(values) + 1) // 2, len(values)}:
        assert importance_resampling.cutoff(rows, "v", wanted) == sorted(values)[-wanted]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_draw_equals_a_plain_one(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = [tuple(r) for r in read(spark, folder, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in read(spark, folder, "benchmark").collect()]
    assert Counter(tuple(r) for r in queries.benchmark_like_documents(spark, folder).collect()) == Counter(plain_draw(docs, target))
