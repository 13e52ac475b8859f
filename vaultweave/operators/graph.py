"""Reachability over membership edges (``member`` inherits ``roleid``).

Every path leaves its start by one edge and then only visits nodes that are
themselves edge targets (roles). So the work splits in two:

1. **Role closure.** Exact least hop counts between roles, on the subgraph of
   edges that start at a role, by min-plus path doubling: each round joins
   the known distances with themselves on the middle node and keeps the
   minimum per pair, doubling the path length covered. It ends when a round
   changes nothing (cycles and self edges terminate it) after about
   log2(longest path) rounds, each checkpointed to keep plans short.
2. **Attach the starts.** One join of the edges with the role closure on the
   edge target gives every start's reachable set; a grouped ``min`` keeps the
   least hop count.

The iterative part touches only the role subgraph, which is small next to
the memberships; the memberships are read and joined once. A hot role
(many members inheriting it) makes the final join skewed on that role; the
adaptive skew-join split or, when the role closure is small at runtime, a
broadcast of it handles that without any size guess in code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.session import cut_lineage


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).where(
        F.col("_src").isNotNull() & F.col("_dst").isNotNull()).distinct()


def role_closure(e: DataFrame) -> DataFrame:
    """``(start, node, hops)``: least hops between roles (nodes that are edge targets)."""
    roles = e.select(F.col("_dst").alias("_src")).distinct()
    known = changed = cut_lineage(e.join(roles, on="_src", how="left_semi")
                                  .select(F.col("_src").alias("start"), F.col("_dst").alias("node"), F.lit(1).alias("hops")))
    while not changed.isEmpty():
        # Only pairs that the last round found or shortened can lead to something new.
        known, changed = shortened(known, _longer(changed, known).unionByName(_longer(known, changed)))
    return known


def shortened(known: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``known`` pairs (``start``, ``node``, ``hops``) with the better ones of ``offers``, and those of them that are new or shorter."""
    both = known.select("start", "node", "hops", F.col("hops").alias("_before")).unionByName(offers, allowMissingColumns=True)
    best = cut_lineage(both.groupBy("start", "node").agg(F.min("hops").alias("hops"), F.max("_before").alias("_before")))
    return best.drop("_before"), best.where("_before IS NULL OR hops < _before").drop("_before")


def _longer(a: DataFrame, b: DataFrame) -> DataFrame:
    """Paths of ``a`` continued by paths of ``b``, the shortest for each pair."""
    a, b = a.alias("a"), b.alias("b")
    return (a.join(b, F.col("a.node") == F.col("b.start"))
            .select(F.col("a.start").alias("start"), F.col("b.node").alias("node"), (F.col("a.hops") + F.col("b.hops")).alias("hops"))
            .groupBy("start", "node").agg(F.min("hops").alias("hops")))


def _attach(e: DataFrame, closure: DataFrame) -> DataFrame:
    """Least hops from each edge source, through its direct targets."""
    direct = e.select(F.col("_src").alias("start"), F.col("_dst").alias("node"), F.lit(1).alias("hops"))
    via = e.join(closure, e["_dst"] == closure["start"]).select(
        F.col("_src").alias("start"), F.col("node"), (F.col("hops") + 1).alias("hops"))
    return direct.unionByName(via).groupBy("start", "node").agg(F.min("hops").cast("int").alias("hops"))


def refreshed_closure(closure: DataFrame, edges: DataFrame, removed: DataFrame, added: DataFrame, src: str = "member",
                      dst: str = "roleid") -> tuple[DataFrame, DataFrame]:
    """What a batch of changed edges does to a ``transitive_closure`` of ``edges``.

    Returns the starts whose paths it may touch (``start``) and all their rows
    in the new closure; the rows of every other start stay as they are.
    Removing an absent edge or adding a present one changes nothing.

    A start is touched only if it led to the source of a changed edge before.
    Untouched nodes keep their distances, so new paths are followed only until
    they leave the touched part of the graph.
    """
    closure = closure.select("start", "node", "hops")
    before, removed, added = (_edges(df, src, dst) for df in (edges, removed, added))
    after = cut_lineage(before.join(removed, ["_src", "_dst"], "left_anti").union(added).distinct())
    changed = before.exceptAll(after).union(after.exceptAll(before)).select(F.col("_src").alias("node")).distinct()
    touched = cut_lineage(closure.join(changed, "node", "left_semi").select("start").union(changed).distinct())

    first = cut_lineage(after.join(touched.withColumnRenamed("start", "_src"), "_src", "left_semi"))
    ends = first.select(F.col("_dst").alias("start")).distinct()
    settled = closure.join(ends, "start", "left_semi").join(touched, "start", "left_anti")
    # Touched nodes that further touched ones lead to; most starts are led to by nothing.
    inner = cut_lineage(first.join(touched.join(ends, "start", "left_semi").withColumnRenamed("start", "_src"), "_src", "left_semi"))
    known = longer = cut_lineage(_attach(inner, settled))
    while not longer.isEmpty():
        known, longer = shortened(known, inner.join(longer, F.col("_dst") == F.col("start")).groupBy(F.col("_src").alias("start"), "node")
                                  .agg((F.min("hops") + 1).alias("hops")))
    return touched, _attach(first, settled.unionByName(known))


def transitive_closure(edges: DataFrame, src: str = "member", dst: str = "roleid") -> DataFrame:
    """``(start, node, hops)`` for every start node and every node it reaches.

    A start reaches itself only through a cycle or a self edge; repeated
    edges count once.
    """
    e = cut_lineage(_edges(edges, src, dst))
    return _attach(e, role_closure(e))


def reachable(edges: DataFrame, seeds: Iterable[int], src: str = "member", dst: str = "roleid") -> DataFrame:
    """``(node, hops)`` of every node reachable from the seeds, seeds at 0.

    Walks outward: each step takes the edges of the nodes found last and keeps
    the nodes not met before, so only what the seeds reach is ever touched.
    """
    spark = edges.sparkSession
    e = cut_lineage(_edges(edges, src, dst))
    found = last = spark.createDataFrame([(s, 0) for s in sorted({int(s) for s in seeds})], "node bigint, hops int")
    hops = 0
    while not last.isEmpty():
        hops += 1
        next_nodes = (e.join(last.select(F.col("node").alias("_src")), on="_src", how="left_semi")
                      .select(F.col("_dst").cast("bigint").alias("node")).distinct())
        last = cut_lineage(next_nodes.join(found, on="node", how="left_anti").withColumn("hops", F.lit(hops)))
        found = found.unionByName(last)
    return found


def owned_objects(objects: DataFrame, roles: DataFrame, owner: str, role_col: str = "node") -> DataFrame:
    """Objects whose owner is one of ``roles``."""
    kept = objects.join(roles.select(F.col(role_col).alias(owner)).distinct(), on=owner, how="left_semi")
    return kept.select(*objects.columns)
