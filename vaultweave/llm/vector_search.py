"""Exact search for the vectors with the greatest inner products.

Vectors are summed up by segment: the mean and the deviation of each. By
Cauchy and Schwarz these give an upper bound on an inner product, the same as
a lower bound on the distance. Each query first meets the bounds over few long
segments, then over many short ones, and only what can still be among its
best is computed in full.

Queries and vectors meet in blocks of bounded size, spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 1_024
SEGMENTS = (4, 16)
RESULT = "query_id long, vec_id long, score long"


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment, what makes products of summaries bound inner products."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    rest = [np.sqrt(np.maximum(((p - m[:, None]) ** 2).sum(axis=1), 0)) for p, m in zip(parts, means, strict=True)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means, strict=True)] + rest, axis=1)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best (query, vector, product) of each query within one block; equal products by smaller id."""
    found = []
    if not vectors.shape[1]:
        vectors, queries = np.zeros((len(ids), 1)), np.zeros((len(query_ids), 1))
    slack = 1e-9 * (1 + np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1])
    coarse, *finer = [(_summary(queries, n), _summary(vectors, n)) for n in SEGMENTS]
    bounds = coarse[0] @ coarse[1].T + slack
    likely = np.argpartition(-bounds, min(k, len(ids) - 1), axis=1)[:, :k + 1]
    for row, query_id in enumerate(query_ids):
        tried = likely[row][ids[likely[row]] != query_id]
        known = np.sort(vectors[tried] @ queries[row])
        least = known[-k] if len(known) >= k else -np.inf
        left = np.flatnonzero((bounds[row] >= least) & (ids != query_id))
        for of_queries, of_vectors in finer:
            left = left[of_vectors[left] @ of_queries[row] + slack >= least]
        scores = vectors[left] @ queries[row]
        for at in np.lexsort((ids[left], -scores))[:k]:
            found.append((int(query_id), int(ids[left[at]]), int(scores[at])))
    return found


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by number of components."""
    column = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    flat, starts = column.values.to_numpy(zero_copy_only=False).astype(np.float64), column.offsets.to_numpy()
    return {int(d): (ids[own := np.flatnonzero(lengths == d)], flat[starts[own][:, None] + np.arange(d)]) for d in np.unique(lengths)}


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner products with each of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of whole numbers, as double).
    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go by smaller id. A vector is no candidate for the query of its own id,
    nor for queries with another number of components. Null vectors and null
    components must be left out before. Products are exact up to 2 ** 53.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    cells = max(1, -(-n_vectors // int(np.clip(n_vectors // 64, 128, 8_192))))
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = vectors.select("id", "vector", place(cells, 1).alias("cell"), every(blocks).alias("block"))
    asked = queries.select("id", "vector", place(blocks, 2).alias("block"), every(cells).alias("cell"))

    def compare(these: pa.Table, those: pa.Table) -> pa.Table:
        own, asking, found = _matrices(these), _matrices(those), []
        for d in own.keys() & asking.keys():
            found += best_of_block(*asking[d], *own[d], k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = spread.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(compare, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``embeddings`` (``vec_id``, ``embedding``) as ``id`` and ``vector`` = floor(scale * component).

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
