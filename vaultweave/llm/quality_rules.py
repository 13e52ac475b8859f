"""Rules that reject poor documents, by their own text and by lines that many documents share.

Counts of words, symbols and repetitions come from each text alone. Across
documents, normalised lines are counted per host: a line that more than a few
unrelated documents of a host hold is boilerplate, such as a licence or a menu.
It is removed, and a document with too little left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.ngram_join import link_similar
from vaultweave.llm.tables import matched, numbered, small
from vaultweave.llm.text_arrays import GRAM_WORDS, Texts, _power_arrays, chunks, mix, window_hashes
from vaultweave.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the borders ``first``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal ``hashes`` of one owner."""
    return mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))


def text_measures(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of each text, and of its lines that have words: hash, number and words."""
    data, bounds = texts.data, texts.bounds
    starts, ends, first = texts.words()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    words = texts.span_hashes(starts, ends)
    windows = _distinct(window_hashes(words), owner[:max(0, len(words) - GRAM_WORDS + 1)])
    inside = owner[:len(windows)] == owner[GRAM_WORDS - 1:][:len(windows)]
    ordered = np.sort(windows[inside])
    twice = np.flatnonzero(inside & np.isin(windows, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + GRAM_WORDS, -1)

    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    a, b = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = b > a
    line_starts, line_ends, a, b = line_starts[full], line_ends[full], a[full], b[full]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    passed = np.concatenate([[0], np.cumsum(data == 10)])
    exact = _distinct(texts.span_hashes(line_starts, line_ends), line_owner)
    _, kept = np.unique(exact, return_index=True)
    n_lines = np.bincount(line_owner, minlength=len(texts))

    plain = texts.span_hashes(starts, ends, "case+digits")
    power, inverse = _power_arrays(len(plain) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(plain * power[:len(plain)], dtype=np.uint64)])
    return {
        "n_words": np.diff(first), "word_chars": _per_text(characters[ends] - characters[starts], first),
        "n_symbols": _per_text(_SYMBOL[data], bounds), "n_dup_lines": n_lines - np.bincount(line_owner[kept], minlength=len(texts)),
        "n_repeat_words": _per_text(np.cumsum(covered)[:-1] > 0, first),
        "lines": mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)).view(np.int64), "line_words": b - a,
        "line_numbers": passed[line_starts] - passed[bounds[line_owner]], "n_lines": n_lines,
    }


def measure(docs: DataFrame, key: str = "doc_id", column: str = "text", host: str = "source") -> DataFrame:
    """Per row of ``docs``, which has a unique ``_row``: ``_row``, ``key``, ``host``, the counts of ``COUNTS`` and the arrays of its lines."""
    lists = {"lines": pa.int64(), "line_words": pa.int32(), "line_numbers": pa.int32()}

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(3)):
                found = text_measures(texts)
                offsets = np.concatenate([[0], np.cumsum(found["n_lines"])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n)[texts.rows] for n in range(3)), *(pa.array(found[c], pa.int64()) for c in COUNTS),
                     *(pa.ListArray.from_arrays(offsets, pa.array(found[c], t)) for c, t in lists.items())],
                    ["_row", "key", "host", *COUNTS, *lists])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select("_row", F.col(key).alias("key"), F.col(host).cast("string").alias("host"), column).mapInArrow(
        of_batch, f"_row long, key {kind}, host string, {counts}, lines array<long>, line_words array<int>, line_numbers array<int>")


def boilerplate_lines(measured: DataFrame, docs: DataFrame, column: str, most_documents: int) -> DataFrame:
    """``_row`` and ``_common``, the lines of a document that over ``most_documents`` documents of its host hold.

    Near copies of one text hold the same lines without these being boilerplate,
    so each group that ``link_similar`` finds counts as one document, however
    many copies it has.
    """
    lines = measured.select("_row", "host", F.explode(F.array_distinct("lines")).alias("line"))
    same_line = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))

    def often(entries: DataFrame) -> DataFrame:
        found = entries.groupBy("host", "line").count().where(F.col("count") > most_documents)
        return small(cut_lineage(found.select(F.col("host").alias("_host"), F.col("line").alias("_line"))))

    held = cut_lineage(lines.join(often(lines), same_line).select("_row", "host", "line"))
    holders = matched(docs, held.select("_row").distinct(), "_row", "left_semi")
    groups = link_similar(holders, key="_row", column=column).select("_row", "component_id")
    distinct = held.join(groups, "_row").select("host", "line", "component_id").distinct()
    return held.join(often(distinct), same_line).groupBy("_row").agg(F.collect_set("line").alias("_common"))


def judge(docs: DataFrame, key: str = "doc_id", column: str = "text", host: str = "source", most_documents: int = 10,
          least_words: int = 10, most_repeated: int = 20, least_left: float = 0.2) -> DataFrame:
    """One row per row of ``docs``: ``key``, the counts, ``base_failed``, ``words_left``, ``removed_lines`` and ``kept``.

    ``base_failed`` marks fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in 5-word runs that repeat. Without its
    boilerplate lines (``removed_lines``, numbers from 0 of the lines between line
    breaks), a document must have ``least_words`` words and the share ``least_left``
    of its words left. A null text has no words; null is a host as well.
    """
    return _judged(numbered(docs, key), key, column, host, most_documents, least_words, most_repeated, least_left).drop("_row")


def _judged(docs: DataFrame, key: str, column: str, host: str = "source", most_documents: int = 10,
            least_words: int = 10, most_repeated: int = 20, least_left: float = 0.2) -> DataFrame:
    """``judge`` for ``docs`` with a unique ``_row``, which the result has too."""
    measured = cut_lineage(measure(docs, key, column, host))
    removed = boilerplate_lines(measured, docs, column, most_documents)
    each = F.arrays_zip("lines", "line_words", "line_numbers")
    gone = F.filter(each, lambda x: F.array_contains(F.col("_common"), x["lines"]))
    result = measured.join(removed, "_row", "left").withColumn("_gone", F.coalesce(gone, F.slice(each, 1, 0)))
    left = F.col("n_words") - F.aggregate("_gone", F.lit(0).cast("long"), lambda acc, x: acc + x["line_words"])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (result.select("_row", F.col("key").alias(key), *COUNTS, failed.alias("base_failed"), left.alias("words_left"),
                          F.col("_gone.line_numbers").alias("removed_lines"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= least_words)
                        & (F.col("words_left") >= least_left * F.col("n_words"))))


def clean(docs: DataFrame, key: str = "doc_id", column: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, without their boilerplate lines. ``key`` may be null or repeated."""
    rows = numbered(docs, key)
    verdict = _judged(rows, key, column, **limits).where("kept").select("_row", F.col("removed_lines").alias("_removed"))
    lines = F.filter(F.split(column, "\n", -1), lambda line, n: ~F.array_contains(F.col("_removed"), n))
    cut = F.when(F.size("_removed") > 0, F.array_join(lines, "\n")).otherwise(F.col(column))
    return rows.join(verdict, "_row").withColumn(column, cut).select(docs.columns)
