"""Hub rows that stand for one thing, tied together by the keys they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.keys import NULL_KEY
from vaultweave.session import cut_lineage

#: Surrogate of a missing key.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"


def least_connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``head``, the least node it is connected with, for each node of ``edges`` (``a``, ``b``).

    Nodes may be of any type that has an order. In each round a node takes the
    least head among its neighbours and then its head's own head, so long
    chains shorten quickly.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    heads = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("head")))
    changed = heads
    while not changed.isEmpty():
        heard = both.join(heads.select(F.col("node").alias("b"), "head"), "b").select(F.col("a").alias("node"), "head")
        lowest = cut_lineage(heads.select("node", "head", F.col("head").alias("before")).unionByName(heard, allowMissingColumns=True)
                             .groupBy("node").agg(F.min("head").alias("head"), F.max("before").alias("before")))
        further = lowest.select(F.col("node").alias("head"), F.col("head").alias("further"))
        heads = cut_lineage(lowest.join(further, "head").select("node", F.col("further").alias("head"), "before"))
        changed = heads.where("head != before")
    return heads.select("node", "head")


def _ties(rows: DataFrame, scope: Sequence[str], column: str, ties: Column) -> DataFrame:
    """Edges from each row to the least row with the same value of ``column``; a hot value makes a star, not pairs."""
    tied = rows.where(ties)
    heads = tied.groupBy(*scope, column).agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return tied.join(heads, [*scope, column]).select(F.col("row").alias("a"), "b").where("a != b")


def master_keys(hub: DataFrame, scope: Sequence[str] = ("src_stm_id",)) -> DataFrame:
    """One row per distinct hub key: ``scope``, ``bk``, ``gk``, ``master_bk``, ``master_gk`` and ``n_keys``.

    Within one ``scope``, rows with the same ``bk`` or the same ``gk`` mean one
    thing, also through further rows. Its master is the row loaded first, then
    the least ``bk``, then the least ``gk``, null last. The keys of a missing
    reference (``'-1'``, a null or all-zero surrogate) tie nothing. Only rows
    that share a key take part in the search; most hub rows don't.
    """
    rows = hub.groupBy(*scope, "bk", "gk").agg(F.min("upd_dttm").alias("upd_dttm"))
    # In this order, the least row of a group is its master.
    rows = rows.select(*scope, "bk", "gk", F.struct(*scope, "upd_dttm", "bk", F.col("gk").isNull().alias("no_gk"), F.coalesce("gk", F.lit("")).alias("gk")).alias("row"))
    edges = _ties(rows, scope, "bk", F.col("bk") != NULL_KEY).union(_ties(rows, scope, "gk", F.col("gk") != ZERO_UUID))
    groups = least_connected(edges)
    sizes = groups.groupBy("head").agg(F.count("*").alias("n_keys"))
    found = rows.join(cut_lineage(groups.join(sizes, "head")).withColumnRenamed("node", "row"), "row", "left")
    head = F.coalesce("head", "row")
    return found.select(*scope, "bk", "gk", head.bk.alias("master_bk"), F.when(~head.no_gk, head.gk).alias("master_gk"),
                        F.coalesce("n_keys", F.lit(1).cast("bigint")).alias("n_keys"))
