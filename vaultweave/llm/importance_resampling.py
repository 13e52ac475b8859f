"""Documents drawn so that together they resemble a target collection.

Runs of words are hashed into buckets. How much more often a bucket occurs in
the target than in the corpus is its gain, and a document's weight is the mean
gain of its runs. Random noise added to the weights turns "take the highest"
into a weighted draw without replacement.

The highest scores are found without sorting the corpus: scores are stored, and
count jobs over them halve the interval of the cut-off until it is one number;
ties at the cut-off are settled by document in the same way. Only what is
drawn is sorted, in ranges.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.tables import numbered, stored
from vaultweave.llm.text_arrays import Texts, chunks

#: Halvings of the cut-off's interval that one count job settles together.
HALVINGS = 5
#: Bytes of a run that are hashed together with those of the other runs; the rest of longer ones follows alone.
TOGETHER = 64

_LOWER = np.arange(256).astype(np.uint8)
_LOWER[65:91] += 32
#: Words are ASCII letters and digits and everything beyond ASCII.
_APART = np.ones(256, bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``, for all spans at once."""
    order = np.argsort(starts - ends, kind="stable")
    first, lengths = starts[order], (ends - starts)[order]
    value = np.full(len(order), 0xFFFFFFFF, np.uint32)
    reach = np.searchsorted(-lengths, -np.arange(TOGETHER), "left")
    for k, n in enumerate(reach.tolist()):
        if not n:
            break
        own = value[:n]
        value[:n] = _CRC[(own ^ data[first[:n] + k]) & np.uint32(255)] ^ (own >> np.uint32(8))
    value = ~value
    for n in range(int(np.searchsorted(-lengths, -TOGETHER, "left"))):
        value[n] = zlib.crc32(data[first[n] + TOGETHER:first[n] + lengths[n]].tobytes(), int(value[n]))
    result = np.empty_like(value)
    result[order] = value
    return result


def run_buckets(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text that has it, and the words of each text.

    Words are in lower case (A-Z only); a run's words are joined by one space.
    """
    starts, ends, first = texts.words(_APART)
    lengths, n_words = ends - starts, np.diff(first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    # All words in a row, one space between them: there, a run is one span.
    places = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 32, np.uint8)
    joined[np.repeat(places - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = _LOWER[texts.data[~_APART[texts.data]]]
    found, owners = [], []
    for more in range(min(longest, len(starts))):
        whole = owner[:len(owner) - more] == owner[more:]
        found.append(crc32(joined, places[:len(owner) - more][whole], (places + lengths)[more:][whole]) % np.uint32(buckets))
        owners.append(owner[more:][whole])
    return np.concatenate(found or [np.zeros(0, np.uint32)]), np.concatenate(owners or [owner]), n_words


def bucket_counts(docs: DataFrame, column: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                total += np.bincount(run_buckets(texts, longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one more run in every bucket."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, key: str, column: str) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_features`` (runs of words) and ``weight``, their mean gain rounded down."""
    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                buckets, owner, n_words = run_buckets(texts, longest, len(gain))
                # Sums stay far below 2 ** 53, so doubles hold them exactly.
                sums = np.bincount(owner, gain[buckets], len(texts)).astype(np.int64)
                n = np.bincount(owner, minlength=len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0)[texts.rows], pa.array(n_words.astype(np.int64)), pa.array(n),
                                                  pa.array(np.where(n > 0, sums // np.maximum(n, 1), 0))], ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, column).mapInArrow(mean, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def cutoff(rows: DataFrame, column: str, wanted: int) -> int:
    """The greatest whole number that at least ``wanted`` (1 or more) values of ``column`` reach."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        # The inner points of the next few halvings; all of them are counted in one job.
        points = sorted({low + (high - low) * n // 2 ** HALVINGS for n in range(1, 2 ** HALVINGS + 1)} - {low})
        counts = rows.agg(*(F.count_if(F.col(column) >= p) for p in points)).first()
        reached = [p for p, n in zip(points, counts, strict=True) if n >= wanted]
        low, high = max(reached, default=low), min((p - 1 for p in points if p not in reached), default=high)
    return low


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank`` from 1, by falling ``score`` and then ``_row``."""
    order = [F.col("score").desc(), F.col("_row").asc()]
    placed = stored(drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    starts = placed.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "_part long, _before long")
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: str = "2024", key: str = "doc_id", column: str = "text", target_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` percent
    (rounded down) are drawn: those with the highest scores, then the smallest
    keys, nulls last. ``rank`` counts them from 1 and is null for all others. A
    null text is empty, without runs and of weight 0. Each row counts as a
    document, be its key null or repeated; the noise follows from ``seed`` and
    the key, so reruns agree. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, column, longest, buckets), bucket_counts(target, target_column, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weigh(docs, gain, longest, key, column).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = numbered(stored(scored), key)
    able = scored.where(F.col("n_words") >= least_words).select("score", "_row")
    wanted = percent * able.count() // 100
    columns = [key, "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    limit = cutoff(able, "score", wanted)
    tied = able.where(F.col("score") == limit).select((-F.col("_row")).alias("last"))
    last = -cutoff(tied, "last", wanted - able.where(F.col("score") > limit).count())
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > limit) | ((F.col("score") == limit) & (F.col("_row") <= last)))
    return _ranked(scored.where(drawn)).select(*columns, "rank").unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
