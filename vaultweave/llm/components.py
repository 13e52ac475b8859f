"""Connected components of a graph given by its edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.session import cut_estimate, cut_lineage

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of ``edges`` (``a``, ``b``).

    Labels fall to the smallest among neighbours and then to their label's own
    label, so long chains shorten quickly. Nodes are whole numbers. Loops,
    repeated and two-way edges do no harm.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    # Edges are few next to the documents behind them; this keeps a round to as many tasks as they need.
    parts = 1 + both.count() // EDGES_PER_TASK
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")).coalesce(parts))
    both, total = both.coalesce(parts), _total(labels)
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        lowest = cut_lineage(labels.union(heard).groupBy("node").agg(F.min("component").alias("component")).coalesce(parts))
        theirs = lowest.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        labels = cut_estimate(lowest.join(theirs, "component").select("node", F.col("_further").alias("component")).coalesce(parts))
        # Labels never rise, so an equal sum means that none has changed.
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame) -> int | None:
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
