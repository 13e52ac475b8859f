"""Mixing sources to target weights, with a limit on repetitions.

Sources share a total by weight. A source stops at a multiple of its own size
and the excess goes to the others by their weights, until none is above its
limit (water-filling). A source's rate, its target over its size, then says
how often its documents are taken: the whole part always, the rest by a seeded
draw. Of several draws the one nearest the target is kept for each source.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.tables import WORD, small
from vaultweave.session import cut_lineage


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """A weight for each source: ``weights`` in turn, sources by code point and null last."""
    return docs.select(source).distinct().select(
        source, F.row_number().over(_by_name(source)).alias("_n")).select(
        source, F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_n") - 1) % len(weights) + 1).alias("weight"))


def _by_name(source: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(source).asc_nulls_last())


def fill_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``, their capped share of ``total``.

    No target is above ``most`` times its source's size. If all sources stop
    there, the total is not reached. A weight of null or 0 gets nothing.
    """
    cap, weight = most * F.col("source_size"), F.coalesce(F.col("weight"), F.lit(0.0))
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (weight * level >= cap)
        sums = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                           F.sum(F.when(~full, weight)).alias("open")).first()
        if sums["n"] == capped or not sums["open"]:
            break
        capped, level = sums["n"], (total - (sums["taken"] or 0.0)) / sums["open"]
    return sources.withColumn("target", F.when((weight > 0) & (weight * level >= cap), cap).otherwise(weight * level).cast("double"))


def _draw(key: str, number: Column | int, seed: int) -> Column:
    """A value in [0, 1) that depends on the document, the draw's number and the seed only."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(number) if isinstance(number, int) else number, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.5, most: float = 2.0, seed: int = 11,
                draws: int = 32, key: str = "doc_id", source: str = "source", column: str = "text") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    The mix has ``epochs`` times the words of ``docs``, shared by ``weights``
    (``source``, ``weight``), at most ``most`` times a source's own. A null
    source is a source; a null text has no words. Rows with equal keys are
    drawn alike. The result depends on the rows and the seed, not on how they
    are partitioned. Columns named like an added one are replaced.
    """
    docs = docs.withColumn("size", word_count(F.col(column)))
    sizes = cut_lineage(docs.select(key, source, "size"))
    by_source = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    weighed = by_source.join(weights.withColumnRenamed(source, "_source"), F.col(source).eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = cut_lineage(weighed)
    total = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = cut_lineage(fill_targets(sources, total, most)).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).drop("weight")

    def with_targets(rows: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed(source, "_source")
        return rows.drop("source_size", "target").join(small(plan), F.col(source).eqNullSafe(F.col("_source")), "left").drop("_source")

    part = F.col("_rate") - F.floor("_rate")
    tried = with_targets(sizes, targets).groupBy(source).agg(
        F.first("target").alias("_goal"), F.sum(F.floor("_rate") * F.col("size")).alias("_whole"),
        *(F.sum(F.when(_draw(key, n, seed) < part, F.col("size")).otherwise(0)).alias(f"_{n}") for n in range(draws)))
    misses = F.array(*(F.abs(F.col("_whole") + F.col(f"_{n}") - F.col("_goal")) for n in range(draws)))
    chosen = tried.select(F.col(source).alias("_chosen_for"), (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("_number"))
    plan = cut_lineage(targets.join(chosen, F.col(source).eqNullSafe(F.col("_chosen_for")), "left").drop("_chosen_for"))
    copies = F.floor("_rate") + F.when(_draw(key, F.col("_number"), seed) < part, 1).otherwise(0)
    return with_targets(docs, plan).withColumn("copies", copies.cast("long")).drop("_rate", "_number")


def take_copies(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy")
