"""The stored closure of role membership, kept up to date as roles are granted and revoked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.graph import refreshed_closure, transitive_closure
from vaultweave.session import cut_lineage
from vaultweave.sources import history_store

TABLE = "closure"
#: The closure is stored in so many parts by member; a change rewrites the parts of the members it touches.
PARTS = 32


def _in_parts(closure: DataFrame) -> DataFrame:
    return closure.withColumn(history_store.SPLIT[TABLE], F.pmod(F.xxhash64("start"), F.lit(PARTS)).cast("string"))


def _gathered(closure: DataFrame) -> DataFrame:
    """Rows of a part next to each other, so that it is written as few files, large parts as several."""
    return closure.hint("rebalance", history_store.SPLIT[TABLE])


def store_role_closure(spark: SparkSession, root: str, members: DataFrame) -> int:
    """Publish the closure of ``members`` (``member``, ``roleid``) as the first version under ``root``."""
    return history_store.initialise(spark, root, {TABLE: _gathered(_in_parts(transitive_closure(members)))})


def read_role_closure(spark: SparkSession, root: str) -> DataFrame:
    """``member``, ``role_id`` and ``hops`` of the published closure."""
    stored = history_store.read_current(spark, root, TABLE)
    return stored.select(F.col("start").alias("member"), F.col("node").alias("role_id"), "hops")


def change_role_closure(spark: SparkSession, root: str, members: DataFrame, granted: DataFrame, revoked: DataFrame) -> DataFrame:
    """Apply a batch of changes to the stored closure of ``members`` and report whose roles changed.

    Revocations take away all repeats of an edge and come before grants. The
    next version is published with the changed parts alone written anew. One row
    per ``member`` and ``role_id`` that was gained, lost or moved to another
    distance, with ``old_hops`` and ``new_hops``.
    """
    base = history_store.current_version(spark, root)
    touched, rows = refreshed_closure(history_store.read_version(spark, root, base, TABLE), members, revoked, granted)
    rows = cut_lineage(_in_parts(rows))
    part = history_store.SPLIT[TABLE]
    parts = [r[part] for r in _in_parts(touched).select(part).distinct().collect()]
    stored = history_store.read_version(spark, root, base, TABLE, parts)
    old = cut_lineage(stored.join(touched, "start", "left_semi").select("start", "node", F.col("hops").alias("old_hops")))
    if parts:
        kept = stored.join(touched, "start", "left_anti")
        history_store.publish(spark, root, {TABLE: _gathered(kept.unionByName(rows))}, after=base, changed={TABLE: parts})
    both = old.join(rows.select("start", "node", F.col("hops").alias("new_hops")), ["start", "node"], "full")
    change = (F.when(F.col("old_hops").isNull(), "gained").when(F.col("new_hops").isNull(), "lost")
              .when(F.col("old_hops") != F.col("new_hops"), "moved"))
    return both.select(F.col("start").alias("member"), F.col("node").alias("role_id"), change.alias("change"), "old_hops",
                       "new_hops").where("change IS NOT NULL")
