"""Hub loads: new business keys of a batch that a hub does not hold yet.

A hub row's identity is ``(bk, gk, src_stm_id)``. Candidate keys are
deduplicated with a partial (map-side) aggregate, so a hot business key of a
skewed source collapses before the shuffle, and then matched with the hub's
partitions of the target source ids by a join on ``bk`` and ``gk``; keys with a
match are dropped. A null surrogate equals another null surrogate, so a
rerun never re-inserts it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.keys import (
    business_key, composite_key, null_safe_key_columns, restore_null_safe,
)
from vaultweave.operators.sessions import choose_sessions

HUB_COLUMNS = ["bk", "gk", "src_stm_id", "upd_dttm"]


def load_time(load_ts) -> Column:
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    return F.lit(load_ts).cast("timestamp_ntz")


def reference_candidates(df: DataFrame, column: str, gk_column: str | None = None) -> DataFrame:
    """``(bk, gk)`` per row for a referencing column and its ``gk_<column>``."""
    gk = gk_column or f"gk_{column}"
    return df.select(business_key(column, df).alias("bk"), F.col(gk).cast("string").alias("gk"))


def dedup_keys(candidates: DataFrame, group: Sequence[str] = (), aggregates: Sequence[Column] = ()) -> DataFrame:
    """Distinct ``(group..., bk, gk)`` candidates in null-safe key form.

    A map-side partial aggregate runs before the shuffle, so a hot key of a
    skewed batch collapses where it is read. Optional ``aggregates`` are
    computed per key (e.g. the first session a key appeared in).
    """
    keys = [*group, "bk", "gk_v", "gk_n"]
    cand = null_safe_key_columns(candidates, "gk")
    if aggregates:
        return cand.groupBy(*keys).agg(*aggregates)
    return cand.select(*keys).distinct()


def drop_known(deduped: DataFrame, hub: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Deduplicated candidates with no hub row equal on ``group``, ``bk`` and ``gk``.

    The join is keyed on ``bk`` and ``gk``, so a business key with many
    surrogates costs no more than as many business keys, and a hub stored
    bucketed by both is read in place. Group columns are compared within the
    join. Hub rows without a surrogate, one per business key at most once
    deduplicated, are matched on their own. Returns rows with ``gk`` restored.
    """
    rows = restore_null_safe(deduped, "gk")
    known = hub.select(*[F.col(c).alias(f"_hub_{c}") for c in [*group, "bk", "gk"]])

    def unknown(rows: DataFrame, known: DataFrame, match: Column, mark: str) -> DataFrame:
        for c in group:
            # Within coalesce, so that the planner takes no further join key from it and the hub's buckets still fit.
            match = match & F.coalesce(F.col(c) == F.col(f"_hub_{c}"), F.lit(False))
        joined = rows.join(known.withColumn(mark, F.lit(True)), match, "left")
        return joined.where(F.col(mark).isNull()).select(*rows.columns)

    same_bk = F.col("bk") == F.col("_hub_bk")
    rows = unknown(rows, known.where(F.col("_hub_gk").isNotNull()), same_bk & (F.col("gk") == F.col("_hub_gk")), "_known")
    without = known.where(F.col("_hub_gk").isNull()).drop("_hub_gk").distinct()
    return unknown(rows, without, same_bk & F.col("gk").isNull(), "_known")


def new_hub_keys(candidates: DataFrame, hub: DataFrame, group: Sequence[str] = ("src_stm_id",),
                 aggregates: Sequence[Column] = ()) -> DataFrame:
    """Distinct candidate keys with no hub row equal on ``group``, ``bk`` and ``gk``.

    ``candidates`` holds ``group`` columns, ``bk`` and ``gk``; ``hub`` holds the
    same columns and should already be filtered to the target partitions so
    the filter prunes the scan. Equality is exact text; ``gk`` is null-safe.
    See :func:`dedup_keys` and :func:`drop_known` for the plan. Leave
    constant columns (a single target source id) out of ``group`` and add
    them afterwards.
    """
    return drop_known(dedup_keys(candidates, group, aggregates), hub, group)


def _finish(rows: DataFrame, load_ts, hub_name: str | None = None) -> DataFrame:
    lead = [] if hub_name is None else [F.lit(hub_name).alias("hub")]
    if "hub" in rows.columns:
        lead = [F.col("hub")]
    return rows.select(*lead, "bk", "gk", F.col("src_stm_id").cast("bigint").alias("src_stm_id"),
                       load_time(load_ts).alias("upd_dttm"))


def load_reference_hub(src: DataFrame, hub: DataFrame, column: str, src_stm_id: int,
                       load_ts, sessions=None, gk_column: str | None = None,
                       hub_name: str | None = None) -> DataFrame:
    """New hub rows for one direct reference column.

    Takes the latest session (or the listed ``sessions``), the column's key
    text and surrogate, and keeps the pairs the hub lacks under the
    referenced source's id ``src_stm_id``.
    """
    rows = choose_sessions(src, sessions)
    cand = reference_candidates(rows, column, gk_column)
    known = hub.where(F.col("src_stm_id") == F.lit(src_stm_id))
    fresh = new_hub_keys(cand, known, group=()).withColumn("src_stm_id", F.lit(src_stm_id).cast("bigint"))
    return _finish(fresh, load_ts, hub_name)


def load_own_hub(src: DataFrame, hub: DataFrame, key_columns: Sequence[str], src_stm_id: int,
                 load_ts, rule: Column | None = None, sessions=None,
                 gk_column: str = "gk_pk", hub_name: str | None = None) -> DataFrame:
    """New hub rows for a table's own (possibly composite) key.

    The row rule, when given, applies inside the chosen sessions; a row
    passes only when the rule is true (null counts as false).
    """
    rows = choose_sessions(src, sessions)
    if rule is not None:
        rows = rows.where(rule)
    cand = rows.select(composite_key(key_columns, rows).alias("bk"),
                       F.col(gk_column).cast("string").alias("gk"))
    known = hub.where(F.col("src_stm_id") == F.lit(src_stm_id))
    fresh = new_hub_keys(cand, known, group=()).withColumn("src_stm_id", F.lit(src_stm_id).cast("bigint"))
    return _finish(fresh, load_ts, hub_name)


def load_routed_hubs(src: DataFrame, hub: DataFrame | dict[str, DataFrame], column: str, routes, load_ts,
                     sessions=None, gk_column: str | None = None) -> DataFrame:
    """New hub rows of a polymorphic reference.

    ``routes`` are :class:`vaultweave.operators.routes.Route` objects with a
    resolved ``src_stm_id``; ``hub`` holds the rows of the routes' hub table, or
    is a dict of such frames by hub name for routes to several. Each row feeds every route whose discriminator
    values contain it (routes may overlap); each route's keys are matched
    against the hub under that route's source id.
    """
    from vaultweave.operators.routes import route_rows

    rows = choose_sessions(src, sessions)
    tagged = route_rows(rows, routes)
    gk = gk_column or f"gk_{column}"
    cand = tagged.select(F.col("route_ref_to_hub").alias("hub"),
                         business_key(column, rows).alias("bk"), F.col(gk).cast("string").alias("gk"),
                         F.col("route_src_stm_id").cast("bigint").alias("src_stm_id"))
    known = None
    for hub_name in sorted({r.ref_to_hub for r in routes}):
        ids = sorted({r.src_stm_id for r in routes if r.ref_to_hub == hub_name})
        stored = hub[hub_name] if isinstance(hub, dict) else hub
        part = stored.where(F.col("src_stm_id").isin(ids)).select(
            F.lit(hub_name).alias("hub"), "bk", "gk", "src_stm_id")
        known = part if known is None else known.unionByName(part)
    return _finish(new_hub_keys(cand, known, group=("hub", "src_stm_id")), load_ts)


def half_matches(incoming: DataFrame, hub: DataFrame, group: Sequence[str]) -> DataFrame:
    """Incoming keys that share only ``bk`` or only ``gk`` with a stored row of their ``group``.

    Returns the columns of ``incoming``, with its keys as ``new_bk`` and
    ``new_gk``, and the stored ``bk`` and ``gk``. Keys without a surrogate take
    no part; repeated rows count once.
    """
    new = incoming.where("gk IS NOT NULL").withColumnsRenamed({"bk": "new_bk", "gk": "new_gk"}).distinct()
    stored = hub.where("gk IS NOT NULL").select(*group, "bk", "gk").distinct()
    same_bk = new.join(stored.withColumn("new_bk", F.col("bk")), [*group, "new_bk"]).where("new_gk <> gk")
    same_gk = new.join(stored.withColumn("new_gk", F.col("gk")), [*group, "new_gk"]).where("new_bk <> bk")
    return same_bk.unionByName(same_gk)


def identity_violations(hub: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hub identities ``(bk, gk, src_stm_id)`` stored more than once (null ``gk`` equal)."""
    return (hub.groupBy(*by, "bk", "gk", "src_stm_id").agg(F.count(F.lit(1)).alias("n_rows"))
               .where(F.col("n_rows") >= 2))


def key_collisions(hub: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Business keys with more than one surrogate within one source partition.

    A null surrogate counts as one value; deduplicating first makes the count
    null-aware without a separate null flag.
    """
    return (hub.select(*by, "src_stm_id", "bk", "gk").distinct()
               .groupBy(*by, "src_stm_id", "bk").agg(F.count(F.lit(1)).alias("n_gk"))
               .where(F.col("n_gk") >= 2))
