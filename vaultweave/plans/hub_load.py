"""Metadata-driven hub load of one source (all its hub targets in one run).

The current mappings of the source decide the loads:

* a direct reference (``ref_to_stg`` naming a ``stg_<system>.<table>``) loads
  the referencing column's keys into ``ref_to_hub`` under the referenced
  source's id;
* a routed reference (a JSON route list) sends each row to the routes whose
  discriminator values contain it, each under its own source id;
* an own-key target loads the table's composite primary key, filtered by the
  target's current row rule, under the source's own id.

All metadata is resolved (and every referenced name checked) before any row
is read or written. Each row of the batch yields an array of candidate
``(hub, src_stm_id, bk, gk)`` structs that is exploded and deduplicated with
a map-side partial aggregate; each target hub then drops the keys it already
holds through a ``bk``-keyed join (see :mod:`vaultweave.operators.hubs`).
Writes go hub by hub from a checkpointed result, so a stopped run can simply
be rerun: keys already appended are recognised and skipped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.dates import valid_at
from vaultweave.functions.keys import business_key, composite_key
from vaultweave.operators.hubs import dedup_keys, drop_known, half_matches, load_time
from vaultweave.operators.mappings import (
    expand_routes, key_columns, own_key_targets, read_keyed_source, reference_targets, resolve_source_ids,
)
from vaultweave.operators.rules import rule_condition, terms_from_json
from vaultweave.operators.sessions import choose_sessions
from vaultweave.session import cut_lineage
from vaultweave.sources.tables import Catalog

log = logging.getLogger("vaultweave")

LOAD_COLUMNS = ["hub", "bk", "gk", "src_stm_id", "upd_dttm"]


@dataclass(frozen=True)
class HubTarget:
    hub: str
    src_stm_id: int
    kind: str            # direct | routed | own
    column: str | None = None


@dataclass
class HubLoadPlan:
    src_stm_id: int
    keyed_table: str | None
    targets: list[HubTarget] = field(default_factory=list)
    rows: DataFrame | None = None

    def target_pairs(self) -> list[tuple[str, int]]:
        return sorted({(t.hub, t.src_stm_id) for t in self.targets})


def _single(rows, what: str):
    if len(rows) > 1:
        raise ValueError(f"{what}: {len(rows)} matches where one is required")
    return rows[0] if rows else None


def _candidate(hub: str, src_stm_id: int, column: str, bk: Column, gk: Column) -> Column:
    return F.struct(F.lit(hub).alias("hub"), F.lit(src_stm_id).cast("bigint").alias("src_stm_id"), F.lit(column).alias("column"),
                    bk.alias("bk"), gk.cast("string").alias("gk"))


def load_spec(mapping: DataFrame, rules: DataFrame, columns_catalog: DataFrame, registry: DataFrame,
              as_of) -> DataFrame:
    """Everything one source's hub load needs, as one small DataFrame.

    Rows of kind ``keyed`` (candidate keyed tables), ``direct`` and ``routed``
    (references with their resolved source ids) and ``own`` (own-key targets
    with key columns and current rules). ``mapping`` should already be limited
    to the source; the result has one row per mapped target, so collecting it
    is bounded by the source's column count, and it is gathered in one action.
    """
    keyed = read_keyed_source(mapping, columns_catalog, as_of).select(
        F.lit("keyed").alias("kind"), "sdv_table", "qualifies")
    refs = reference_targets(mapping, as_of)
    direct = (refs.where(F.col("ref_kind") == "direct")
              .select(F.lit("direct").alias("kind"), F.col("column_name_stg").alias("column"),
                      F.col("ref_to_stg").alias("name"), F.col("ref_to_hub").alias("hub")).distinct())
    routed = (expand_routes(refs.where(F.col("ref_kind") == "routed"))
              .select(F.lit("routed").alias("kind"), F.col("column_name_stg").alias("column"), "route_no",
                      F.col("tbl_nm").alias("name"), "fld_nm", "vals", F.col("ref_to_hub").alias("hub")))
    references = direct.unionByName(routed, allowMissingColumns=True)
    names = references.select("name").where(F.col("name").isNotNull()).distinct()
    resolved = resolve_source_ids(names, registry).withColumnRenamed("src_stm_id", "target_src")
    references = references.join(resolved, on="name", how="left")
    target = ["src_stm_id", "schema_rdv", "table_name_rdv"]
    current_rules = (rules.where(valid_at(as_of)).groupBy(*target)
                     .agg(F.count(F.lit(1)).alias("n_rules"),
                          F.collect_list(F.struct("where_json")).alias("rules")))
    own = (own_key_targets(mapping, rules, columns_catalog, as_of)
           .join(key_columns(mapping, as_of), on=target, how="left")
           .join(current_rules, on=target, how="left")
           .select(F.lit("own").alias("kind"), "hub", "table_name_rdv", "key_columns", "n_rules", "rules",
                   F.col("src_stm_id").alias("target_src")))
    return (keyed.unionByName(references, allowMissingColumns=True)
                 .unionByName(own, allowMissingColumns=True))


def _own_columns(table: DataFrame, name: str) -> DataFrame:
    """The columns of a table as the column catalog lists them."""
    schema, _, table_name = name.partition(".")
    return table.sparkSession.createDataFrame([(schema, table_name, c) for c in table.columns],
                                              "table_schema string, table_name string, column_name string")


def _resolve_targets(catalog: Catalog, src_stm_id: int, as_of, keyed_table: str | None) -> tuple[HubLoadPlan, DataFrame | None, list[Column]]:
    """A source's hub targets, its keyed table and, per target, the key that a row of the table gives.

    The keyed table is found from the source's current mappings; when they
    name several staging tables the load fails unless ``keyed_table`` says
    which of them to read. Every referenced source name must resolve to
    exactly one registry id before any row is read. A table named by the caller
    need not be in the column catalog.
    """
    columns = catalog.table("information_schema.columns")
    mapping = catalog.table("prm_s2t_rdv").where(F.col("src_stm_id") == F.lit(src_stm_id))
    if keyed_table is not None:
        # Mappings of the source's other staged tables are not about this one.
        schema, _, name = keyed_table.partition(".")
        mapping = mapping.where((F.col("schema_stg") == "stg_" + schema.removeprefix("sdv_")) & (F.col("table_name_stg") == name))
        columns = columns.unionByName(_own_columns(catalog.table(keyed_table), keyed_table), allowMissingColumns=True)
    spec = load_spec(mapping, catalog.table("prm_s2t_rdv_rule"), columns,
                     catalog.table("prm_src_stm"), as_of).collect()
    by_kind: dict[str, list] = {}
    for row in spec:
        by_kind.setdefault(row["kind"], []).append(row)

    found = by_kind.get("keyed", [])
    if keyed_table is not None:
        found = [r for r in found if r["sdv_table"] == keyed_table]
        if not found:
            raise ValueError(f"{keyed_table} is not a keyed table of source {src_stm_id}")
    keyed = _single(found, f"keyed table of source {src_stm_id}")
    plan = HubLoadPlan(src_stm_id, None if keyed is None else keyed["sdv_table"])
    if keyed is None or not keyed["qualifies"]:
        log.warning("source %s has no current reference or own key; nothing to load", src_stm_id)
        return plan, None, []

    unresolved = sorted(f"{r['name']} ({r['status'] or 'unknown'})"
                        for r in by_kind.get("direct", []) + by_kind.get("routed", []) if r["status"] != "ok")
    if unresolved:
        raise ValueError("cannot resolve source ids: " + ", ".join(unresolved))

    src = catalog.table(keyed["sdv_table"])
    items: list[Column] = []
    for d in sorted(by_kind.get("direct", []), key=lambda r: (r["column"], r["name"])):
        col = d["column"]
        if d["hub"] is None:
            raise ValueError(f"reference {col} -> {d['name']} names no hub")
        _require_columns(src, [col, f"gk_{col}"])
        plan.targets.append(HubTarget(d["hub"], int(d["target_src"]), "direct", col))
        items.append(_candidate(d["hub"], int(d["target_src"]), col, business_key(col, src), F.col(f"gk_{col}")))
    for r in sorted(by_kind.get("routed", []), key=lambda r: (r["column"], r["route_no"])):
        col = r["column"]
        _require_columns(src, [col, f"gk_{col}", r["fld_nm"]])
        if r["hub"] is None:
            raise ValueError(f"route {r['route_no']} of {col} names no hub")
        plan.targets.append(HubTarget(r["hub"], int(r["target_src"]), "routed", col))
        items.append(F.when(F.col(r["fld_nm"]).isin(list(r["vals"] or [])),
                            _candidate(r["hub"], int(r["target_src"]), col, business_key(col, src), F.col(f"gk_{col}"))))
    for t in sorted(by_kind.get("own", []), key=lambda r: r["table_name_rdv"]):
        cols = list(t["key_columns"] or [])
        _require_columns(src, cols + ["gk_pk"])
        if (t["n_rules"] or 0) > 1:
            raise ValueError(f"several current rules for {t['table_name_rdv']}")
        where_json = t["rules"][0]["where_json"] if t["rules"] else None
        cond = rule_condition(terms_from_json(where_json), src.columns)
        plan.targets.append(HubTarget(t["hub"], src_stm_id, "own"))
        cand = _candidate(t["hub"], src_stm_id, "gk_pk", composite_key(cols, src), F.col("gk_pk"))
        items.append(cand if cond is None else F.when(cond, cand))

    if not items:
        log.warning("source %s has no hub targets; nothing to load", src_stm_id)
    return plan, src, items


def _keys(rows: DataFrame, items: list[Column]) -> DataFrame:
    return rows.select(F.explode(F.array_compact(F.array(*items))).alias("c")).select("c.*")


def plan_hub_load(catalog: Catalog, src_stm_id: int, as_of, load_ts, sessions=None,
                  keyed_table: str | None = None) -> HubLoadPlan:
    """Resolve the loads of one source and build the DataFrame of new hub rows.

    See :func:`_resolve_targets` for what is checked first. The deduplicated
    candidates are checkpointed, so the batch is read once however many hubs it
    feeds.
    """
    plan, src, items = _resolve_targets(catalog, src_stm_id, as_of, keyed_table)
    if not items:
        return plan
    candidates = _keys(choose_sessions(src, sessions), items)

    # Deduplicate once, then match each hub table on its own: a union of the
    # hubs would hide a hub's bucketing from the join.
    deduped = cut_lineage(dedup_keys(candidates, group=("hub", "src_stm_id")))
    fresh = None
    for hub in sorted({t.hub for t in plan.targets}):
        hub_ids = sorted({t.src_stm_id for t in plan.targets if t.hub == hub})
        known = catalog.table(hub).where(F.col("src_stm_id").isin(hub_ids)).select(
            "bk", "gk", F.col("src_stm_id").cast("bigint"))
        part = drop_known(deduped.where(F.col("hub") == hub).drop("hub"), known, group=("src_stm_id",)) \
            .withColumn("hub", F.lit(hub))
        fresh = part if fresh is None else fresh.unionByName(part)
    plan.rows = fresh.select("hub", "bk", "gk", "src_stm_id", load_time(load_ts).alias("upd_dttm"))
    return plan


def plan_hub_loads(catalog: Catalog, keyed_tables: dict[str, int], as_of, load_ts) -> HubLoadPlan:
    """One load of the latest sessions of several keyed tables, given with their source ids.

    A key that several tables bring is loaded once.
    """
    plans = [plan_hub_load(catalog, source, as_of, load_ts, keyed_table=table) for table, source in keyed_tables.items()]
    rows = [p.rows for p in plans if p.rows is not None]
    return HubLoadPlan(min(keyed_tables.values()), ", ".join(keyed_tables), [t for p in plans for t in p.targets],
                       reduce(DataFrame.unionByName, rows).distinct() if rows else None)


def colliding_keys(catalog: Catalog, src_stm_id: int, as_of, load_ts, keyed_table: str | None = None) -> DataFrame:
    """Keys of all sessions of a source that share only ``bk`` or only ``gk`` with a stored hub row."""
    plan, src, items = _resolve_targets(catalog, src_stm_id, as_of, keyed_table)
    columns = ["bk", "gk", F.lit(src_stm_id).cast("bigint").alias("src_stm_id"), load_time(load_ts).alias("upd_dttm"), "new_bk", "new_gk",
               F.col("column").alias("s2t_col_nm"), F.col("hub").alias("hub_nm"), F.col("hub_src").alias("hub_src_stm_id")]
    if not items:
        return catalog.spark.createDataFrame([], "bk string, gk string, new_bk string, new_gk string, column string, hub string, hub_src bigint").select(*columns)
    incoming = _keys(src, items).withColumnRenamed("src_stm_id", "hub_src")
    stored = reduce(DataFrame.unionByName, [
        catalog.table(hub).select(F.lit(hub).alias("hub"), F.col("src_stm_id").cast("bigint").alias("hub_src"), "bk", "gk")
        for hub in sorted({t.hub for t in plan.targets})])
    return half_matches(incoming, stored, ("hub", "hub_src")).select(*columns)


def _require_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n is None or n not in df.columns]
    if missing:
        raise ValueError(f"keyed table lacks columns {missing}")


def empty_load(spark) -> DataFrame:
    return spark.createDataFrame([], "hub string, bk string, gk string, src_stm_id bigint, upd_dttm timestamp_ntz")


def load_rows(plan: HubLoadPlan, spark) -> DataFrame:
    return plan.rows if plan.rows is not None else empty_load(spark)


def load_report(plan: HubLoadPlan, spark, rows: DataFrame | None = None) -> DataFrame:
    """Inserted rows per targeted (hub, source id); untouched targets show 0."""
    targets = spark.createDataFrame(plan.target_pairs(), "hub string, src_stm_id bigint")
    rows = load_rows(plan, spark) if rows is None else rows
    counts = rows.groupBy("hub", "src_stm_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (targets.join(counts, on=["hub", "src_stm_id"], how="left")
                   .select("hub", "src_stm_id", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted")))


def run_hub_load(plan: HubLoadPlan, spark, hub_paths: dict[str, str] | None = None,
                 hub_tables: dict[str, str] | None = None, analyze: bool = False) -> DataFrame:
    """Append the planned rows to each hub and return the load report.

    Each hub is given either as a storage path (``hub_paths``) or as a
    catalog table (``hub_tables``, e.g. one bucketed by ``bk``); with
    ``analyze`` a table's statistics are refreshed after its append. The new
    rows are checkpointed first so that every append and the report see one
    consistent result even though the appends change the hubs the plan
    reads. A stopped run can simply be run again: keys already appended are
    skipped by the next plan.
    """
    from vaultweave.sources.hub_store import append_hub

    hub_paths, hub_tables = hub_paths or {}, hub_tables or {}
    if plan.rows is None:
        return load_report(plan, spark)
    missing = sorted({h for h, _ in plan.target_pairs()} - set(hub_paths) - set(hub_tables))
    if missing:
        raise KeyError(f"no storage given for hubs {missing}")
    fixed = cut_lineage(plan.rows)
    counts = []
    for hub in sorted({h for h, _ in plan.target_pairs()}):
        rows = fixed.where(F.col("hub") == hub).drop("hub")
        n = append_hub(rows, hub_paths.get(hub), table=hub_tables.get(hub), analyze=analyze)
        counts.append((hub, n))
    log.info("hub load of source %s: %s", plan.src_stm_id, counts)
    return load_report(plan, spark, fixed)


def read_source(catalog: Catalog, src_stm_id: int, as_of, keyed_table: str | None = None) -> DataFrame:
    """The keyed staging table of a source, read with its declared schema.

    It is found from the source's current mappings (schema ``stg_*`` becomes
    ``sdv_*``); the source must qualify (a current reference or a ``gk_pk``
    column) and name one table unless ``keyed_table`` picks one.
    """
    mapping = catalog.table("prm_s2t_rdv").where(F.col("src_stm_id") == F.lit(src_stm_id))
    found = read_keyed_source(mapping, catalog.table("information_schema.columns"), as_of).collect()
    if keyed_table is not None:
        found = [r for r in found if r["sdv_table"] == keyed_table]
    keyed = _single(found, f"keyed table of source {src_stm_id}")
    if keyed is None or not keyed["qualifies"]:
        raise ValueError(f"source {src_stm_id} has no qualifying keyed table on {as_of}")
    return catalog.table(keyed["sdv_table"])


def load_hubs(catalog: Catalog, src_stm_id: int, as_of, load_ts, sessions=None, keyed_table: str | None = None,
              hub_paths: dict[str, str] | None = None, hub_tables: dict[str, str] | None = None,
              analyze: bool = False) -> DataFrame:
    """Full hub load of one source.

    Without storage it returns the planned new rows ``(hub, bk, gk,
    src_stm_id, upd_dttm)``; with ``hub_paths`` or ``hub_tables`` it appends
    them and returns the report of inserted rows per hub partition.
    """
    writes = hub_paths is not None or hub_tables is not None
    plan = plan_hub_load(catalog, src_stm_id, as_of, load_ts, sessions=sessions, keyed_table=keyed_table)
    if not writes:
        return load_rows(plan, catalog.spark)
    return run_hub_load(plan, catalog.spark, hub_paths, hub_tables, analyze=analyze)
