"""Groups of nodes that reach one another: the cycles of a directed graph.

Nodes without a way in or out are no part of a cycle, so they go first, and in
a membership graph almost all do. In what is left, each node learns the least
node that leads to it. A node that is its own least is the least of its
group, and the group is what leads back to it among the nodes that learned it.
Groups found are taken out and the rest is searched again.

All steps are joins and grouped minimums on the edges. Their number follows the
longest way within the graph, not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.session import cut_lineage


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lead from or to a dead end."""
    n = edges.count()
    while n:
        starts, ends = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
        edges = cut_lineage(edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst"))
        before, n = n, edges.count()
        if n == before:
            break
    return edges


def _least_origins(edges: DataFrame) -> DataFrame:
    """``node`` and ``least``, the least node that leads to it or itself."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    known = changed = cut_lineage(nodes.select("node", F.col("node").alias("least"), F.lit(None).cast(nodes.schema["node"].dataType).alias("before")))
    while not changed.isEmpty():
        heard = edges.join(changed.select(F.col("node").alias("src"), "least"), "src").select(F.col("dst").alias("node"), "least")
        known = cut_lineage(known.select("node", "least", F.col("least").alias("before")).unionByName(heard, allowMissingColumns=True)
                            .groupBy("node").agg(F.min("least").alias("least"), F.max("before").alias("before")))
        changed = known.where("least < before")
    return known.select("node", "least")


def _leading_back(edges: DataFrame) -> DataFrame:
    """``node`` and ``least`` of the nodes from which edges (with their ``least``) lead to that least node."""
    last = found = edges.where("dst = least").select(F.col("dst").alias("node"), "least").distinct()
    while not last.isEmpty():
        further = edges.join(last.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), "least").distinct()
        last = cut_lineage(further.join(found, "node", "left_anti"))
        found = found.union(last)
    return found


def cycle_groups(edges: DataFrame, src: str = "member", dst: str = "roleid") -> DataFrame:
    """One row per node on a cycle: ``node``, ``group_id`` (the least node of its group) and ``n_nodes``.

    Two nodes are of one group when each reaches the other. A node with an edge
    to itself is on a cycle. Repeated edges and edges with a null end change nothing.
    """
    all_edges = cut_lineage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL").distinct())
    groups = all_edges.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("least"))
    rest = _trimmed(all_edges.where("src != dst"))
    while not rest.isEmpty():
        origins = _least_origins(rest)
        within = (rest.join(origins.select(F.col("node").alias("src"), "least"), "src")
                  .join(origins.select(F.col("node").alias("dst"), F.col("least").alias("other")), "dst").where("least = other"))
        within = cut_lineage(within.select("src", "dst", "least"))
        found = cut_lineage(_leading_back(within))
        groups = groups.union(found)
        gone = found.select("node")
        rest = _trimmed(within.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
                        .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"))
    # A node with an edge to itself may be in a larger group, whose least node is not above it.
    named = groups.groupBy("node").agg(F.min("least").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("n_nodes"))
    return named.join(sizes, "group_id").select("node", "group_id", "n_nodes")
