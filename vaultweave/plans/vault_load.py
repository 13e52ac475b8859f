"""Loads of satellites and links into versioned stores that survive a stop and accept late sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.links import LINK_KEY, mark_missing_ends
from vaultweave.operators.satellites import satellite_versions, session_states
from vaultweave.sources import history_store

STATES, PART = "states", history_store.SPLIT["states"]


def load_satellite(spark: SparkSession, root: str, rows: DataFrame, key: str, session: str, changed_at: str,
                   attributes: Sequence[str], rule: Column | None = None) -> int:
    """Store the states of all sessions in ``rows``, of which those that pass ``rule`` count, and publish them.

    States are kept by session, as a late session can split a version that
    others seemed to continue. A session loaded again replaces itself; all
    others stay where they are.
    """
    base = history_store.current_version(spark, root)
    kept = rows if rule is None else rows.where(rule)
    states = session_states(kept, key, session, changed_at, attributes).withColumn(PART, F.col(session).cast("string"))
    sessions = [r[0] for r in rows.select(F.col(session).cast("string")).distinct().collect()]
    return history_store.publish(spark, root, {STATES: states.hint("rebalance", PART)}, after=base,
                                 changed=None if base is None else {STATES: sessions})


def read_satellite(spark: SparkSession, root: str, key: str, session: str, attributes: Sequence[str]) -> DataFrame:
    """The versions that follow from all stored sessions, in whatever order they were loaded."""
    return satellite_versions(history_store.read_current(spark, root, STATES), key, session, attributes)


def satellite_report(spark: SparkSession, root: str, key: str, session: str, attributes: Sequence[str]) -> DataFrame:
    """Per stored session, the keys it delivered, the versions it opened and the keys set aside as ambiguous."""
    states = history_store.read_current(spark, root, STATES)
    opened = satellite_versions(states, key, session, attributes).groupBy(F.col(f"from_{session}").alias(session)).agg(F.count("*").alias("opened"))
    counts = states.groupBy(session).agg(F.count("*").alias("delivered"), F.count("rival").alias("set_aside"))
    return counts.join(opened, session, "left").select(session, "delivered", F.coalesce("opened", F.lit(0)).alias("opened"), "set_aside")


def ambiguous_rows(spark: SparkSession, root: str, rows: DataFrame, key: str, session: str) -> DataFrame:
    """The ``rows`` of keys whose state in a session is ambiguous, for a look at the source."""
    clashes = history_store.read_current(spark, root, STATES).where("rival IS NOT NULL").select(key, session)
    return rows.join(clashes, [key, session], "left_semi").select(rows.columns)


def load_links(spark: SparkSession, root: str, found: DataFrame, from_keys: DataFrame | None, to_keys: DataFrame | None) -> int:
    """Add ``found`` to the links stored under ``root``; those with an unknown end are set aside and tried again by each load.

    A link keeps the first session that has it, also if that one comes late.
    """
    base = history_store.current_version(spark, root)
    if base is not None:
        stored = read_links(spark, root).drop("missing_end")
        found = found.unionByName(stored).groupBy(*LINK_KEY).agg(F.min("first_ssn").alias("first_ssn"))
    links = mark_missing_ends(found, from_keys, to_keys)
    known = F.col("missing_end").isNull()
    return history_store.publish(spark, root, {"links": links.where(known), "links_set_aside": links.where(~known)}, after=base)


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links and those set aside; the latter have a ``missing_end``."""
    return history_store.read_current(spark, root, "links").unionByName(history_store.read_current(spark, root, "links_set_aside"))
