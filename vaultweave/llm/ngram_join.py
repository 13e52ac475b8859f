"""Documents linked by the Jaccard similarity of their 5-word n-grams.

The document by n-gram incidence matrix is sparse, and its product with its own
transpose counts the n-grams that two documents share. The product is taken in
blocks: min-hash bands put documents that may be similar into one block, and
there overlaps add up over slices of the n-grams. Pairs whose sizes or overlap
are below what the threshold asks for are dropped.

Texts with equal n-gram sets enter once. Large blocks are cut into slices that
all meet one common slice, so a family of thousands of copies costs time in
proportion to its size. What stays unlinked after that, such as pages that have
only their template in common, is put into finer blocks: two documents can be
similar only if they share one of their rarest n-grams, as many as follows from
both sizes. A template's n-grams are not among these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.components import connected_components
from vaultweave.llm.tables import matched, numbered, small
from vaultweave.llm.text_arrays import chunks, gram_sets, mix
from vaultweave.session import cut_lineage

#: Two documents at a similarity of 0.75 miss each other in all bands with a chance of 2 in a million; at 0.85, 1 in 10 ** 12.
BANDS, BAND_ROWS = 48, 5
#: Documents of one slice of a block.
SLICE = 200
COLUMNS = 4_096
#: Copies of each text in large blocks up to which comparing all of a block is cheaper than an index of rare n-grams.
MOST_COPIES = 50
#: Counters that tell frequent n-grams from rare ones; n-grams share them by hash.
COUNTERS = 1 << 16
#: The smallest size of each size class; sizes of one class differ by a tenth at most.
SIZES = np.unique((1.1 ** np.arange(400)).astype(np.int64))

_FACTORS = np.random.default_rng(975).integers(1, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(579).integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each band of min-hashes of a set; sets that share a key may be similar."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, (low[at:at + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1).astype(np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of ``sets`` have a Jaccard similarity of at least ``percent`` / 100, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    # N-grams of one document only cannot add to an overlap.
    shared = counts[columns] > 1
    numbers = np.cumsum(counts > 1) - 1
    rows, columns = rows[shared], numbers[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [first, first + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[rows[a:b], columns[a:b] - first] = 1
        overlap += block @ block.T
    overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what ``linked`` connects, one fewer than nodes."""
    unseen = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root], queue = False, [root]
        while queue:
            near = np.flatnonzero(linked[queue.pop()] & unseen)
            unseen[near] = False
            queue += near.tolist()
            yield from ((root, int(n)) for n in near)


def _links(percent: int):
    """For each block in a table of documents, edges that connect all similar ones."""
    def compare(table: pa.Table) -> pa.Table:
        keys, blocks = table.column("key").to_numpy(), table.column("block").to_numpy()
        sets = [s for texts in chunks(table.column("text")) for s in gram_sets(texts)]
        order = np.lexsort((keys, blocks))
        edges = []
        for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(own) > 1:
                edges += [(keys[own[i]], keys[own[j]]) for i, j in _forest(similar([sets[n] for n in own], percent))]
        a, b = zip(*edges, strict=True) if edges else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _summaries(docs: DataFrame) -> DataFrame:
    """Per document, the size and a 128-bit hash of its n-gram set, and its band keys."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                sets = gram_sets(texts)
                sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                bands = [band_keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[texts.rows], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                    pa.ListArray.from_arrays(offsets, np.concatenate(bands))], ["key", "size", "h1", "h2", "bands"])

    return docs.mapInArrow(summarise, "key long, size long, h1 long, h2 long, bands array<long>")


def size_class(size: int) -> int:
    return int(np.searchsorted(SIZES, size, "right"))


def rare_keys(grams: np.ndarray, often: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's rarest n-grams, and the size class that each key looks for; two similar sets share a key.

    Sets of n and m members are similar only if they share at least
    ``percent`` * (n + m) / (100 + ``percent``) of them. So in one order of all
    n-grams, they share one of the first n + 1 less that number. How many count
    depends on the other set's size, hence there are keys for each size class it may have.
    """
    n = len(grams)
    ordered = grams[np.lexsort((grams, often[grams >> np.uint64(48)]))]
    own, least = size_class(n), -(-percent * n // 100)
    keys, others = [], range(size_class(least), size_class(100 * n // percent) + 1)
    for other in others:
        shared = -(-percent * (n + max(least, int(SIZES[other - 1]))) // (100 + percent))
        classes = np.uint64(1_000 * min(own, other) + max(own, other))
        keys.append(mix(ordered[:max(0, n + 1 - shared)] + mix(np.array([classes]))))
    return np.concatenate(keys).view(np.int64), np.repeat(np.array(others), [len(k) for k in keys])


def _grams_of(table: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    sets = (s for texts in chunks(table.column("text")) for s in gram_sets(texts))
    return zip(table.column("key").to_pylist(), table.column("component").to_pylist(), sets, strict=True)


def _finer_blocks(placed: DataFrame, outside: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Blocks (``key``, ``block``) of those members of large blocks that are still of different components though they may be similar.

    ``placed`` and ``outside`` are as ``_outside`` returns them.
    """
    members = cut_lineage(placed.join(small(outside.select("block").distinct()), "block", "left_semi").select("key", "component"))
    members_texts = matched(texts, members, "key").select("key", "component", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, grams in _grams_of(batch):
                total += np.bincount((grams >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["counter", "n"])

    often = np.zeros(COUNTERS, np.int64)
    for row in members_texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        often[row["counter"]] = row["n"]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, component, grams in _grams_of(batch):
                rare, other = rare_keys(grams, often, percent)
                same = [pa.array(np.full(len(rare), v)) for v in (key, component, size_class(len(grams)))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(other), pa.array(rare)], ["key", "component", "own", "other", "rare"])

    entries = cut_lineage(members_texts.mapInArrow(keys, "key long, component long, own long, other long, rare long"))
    # A key is for documents of two size classes. Where one has none, or all are linked already, there is nothing to find.
    apart = (entries.groupBy("rare").agg(
        F.min("key").alias("b"), (F.min("component") < F.max("component")).alias("apart"),
        ((F.min("own") == F.min(F.least("own", "other"))) & (F.max("own") == F.max(F.greatest("own", "other")))).alias("both"))
        .where("apart AND both").select("rare", "b"))
    near = entries.join(apart, "rare").select(F.col("key").alias("a"), "b").distinct()
    return connected_components(near).select(F.col("node").alias("key"), F.col("component").alias("block"))


def _compared(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links among the documents (``key``) of each (``block``, ``cell``) of ``members``; cells are compared whole."""
    # Small blocks share a task's call: a call for each would cost more than the comparison.
    groups = max(1, members.count() // (2 * SLICE))
    group = F.when(F.col("cell") == 0, F.pmod(F.xxhash64("block"), F.lit(groups))).otherwise(F.xxhash64("block", "cell"))
    return (matched(texts, members, "key").select("key", "block", "text", group.alias("group"), "cell")
            .groupBy("group", "cell").applyInArrow(_links(percent), "a long, b long"))


def _slices(blocks: DataFrame) -> DataFrame:
    """Blocks (``key``, ``block``) with the number of slices each needs, and each document's slice, from 1."""
    large = blocks.groupBy("block").count().where(F.col("count") > SLICE).select("block", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    return blocks.join(small(large), "block", "left").withColumn("slice", F.pmod(F.xxhash64("key"), F.col("slices")).cast("int") + 1)


def link_similar(docs: DataFrame, percent: int = 75, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of 5-word n-grams
    (A-Z as a-z) is ``percent`` / 100 or more; ``component_id`` is the smallest
    key that links lead to. A text of fewer words has its word sequence as its
    one n-gram; a null text, or one without words, has none and is alone. Keys
    are whole numbers; rows with equal keys count as one document. Other
    columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(column).alias("text"))
    every = cut_lineage(_summaries(texts))
    sets = cut_lineage(every.where("size > 0").groupBy("h1", "h2").agg(
        F.min("key").alias("first"), F.count("*").alias("n"), F.first("bands").alias("bands")))
    entries = sets.select(F.col("first").alias("key"), F.explode("bands").alias("band"))
    heads = entries.groupBy("band").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head < last").drop("last")
    # All heads of a document, at most one a band, are of its block: so link them to the smallest, not to the document.
    near = entries.join(heads, "band").groupBy("key").agg(F.collect_set("head").alias("heads"))
    near = near.select(F.array_min("heads").alias("b"), F.explode(F.array_union("heads", F.array("key"))).alias("a")).where("a != b")
    blocks = cut_lineage(connected_components(near).select(F.col("node").alias("key"), F.col("component").alias("block")))

    links, sliced = _block_links(blocks, texts, percent)
    links = _with_stragglers(links, sliced, texts, percent)

    joined = cut_lineage(connected_components(links)).withColumnRenamed("node", "first")
    copies = cut_lineage(sets.where("n > 1").select("h1", "h2", "first"))
    result = every.drop("bands").join(copies, ["h1", "h2"], "left").withColumn("first", F.coalesce("first", "key"))
    return result.join(joined, "first", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def _block_links(blocks: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links within ``blocks`` (``key``, ``block``), and the members of large ones, of which only a common slice has met all others."""
    placed = cut_lineage(_slices(blocks))
    whole = placed.where("slices is null").select("key", "block", F.lit(0).alias("cell"))
    sliced = placed.where("slices > 1")
    common = sliced.where("slice = 1").withColumn("slice", F.explode(F.sequence(F.lit(1), F.col("slices"))))
    cells = whole.union(sliced.where("slice > 1").union(common).select("key", "block", F.col("slice").alias("cell")))
    return cut_lineage(_compared(cut_lineage(cells), texts, percent)), sliced


def _outside(links: DataFrame, sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of large blocks with the ``component`` that ``links`` give them, and those outside their block's largest one."""
    found = connected_components(links).withColumnRenamed("node", "key")
    placed = cut_lineage(sliced.join(found, "key", "left").withColumn("component", F.coalesce("component", "key")))
    largest = (placed.groupBy("block", "component").count().groupBy("block")
               .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    return placed, cut_lineage(placed.join(small(largest), "block").where("component != main").select("key", "block", "slices"))


def _with_stragglers(links: DataFrame, sliced: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``links`` and those that the common slices of large blocks cannot show.

    Whatever is outside a block's largest component is compared with all of the
    block. Where that would copy texts more than a few times, members that
    are still apart are first put into finer blocks and compared there.
    """
    if sliced.isEmpty():
        return links
    placed, outside = _outside(links, sliced)
    sizes = placed.groupBy("block").agg(F.count("*").alias("n"))
    copies = outside.groupBy("block").agg(F.count("*").alias("out"), F.first("slices").alias("slices")).join(sizes, "block").agg(
        F.sum(F.ceil(F.col("out") / SLICE) * F.col("n") + F.col("out") * F.col("slices"))).first()[0]
    if copies is None:
        return links
    if copies > MOST_COPIES * placed.count():
        more, sliced = _block_links(cut_lineage(_finer_blocks(placed, outside, texts, percent)), texts, percent)
        links = cut_lineage(links.union(more))
        if sliced.isEmpty():
            return links
        _, outside = _outside(links, sliced)
        if outside.isEmpty():
            return links
    parts = outside.groupBy("block").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("parts"))
    outside = outside.join(small(parts), "block").withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts")).cast("int"))
    everyone = sliced.join(small(parts), "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    outside = outside.withColumn("slice", F.explode(F.sequence(F.lit(1), F.col("slices"))))
    cell: Column = F.col("part") * F.col("slices") + F.col("slice")
    cells = everyone.select("key", "block", cell.alias("cell")).union(outside.select("key", "block", cell.alias("cell"))).distinct()
    return links.union(_compared(cut_lineage(cells), texts, percent))


def drop_similar(docs: DataFrame, percent: int = 75, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``docs`` with one document of each group that ``link_similar`` finds, the one with the smallest key.

    Keys may be null or repeated: each row counts as a document of its own.
    """
    rows = numbered(docs, key)
    groups = link_similar(rows, percent, "_row", column)
    extra = cut_lineage(groups.where(F.col("_row") != F.col("component_id")).select("_row"))
    return rows.join(small(extra), "_row", "left_anti").select(docs.columns)
