"""What the column mapping says a load must do.

The mapping (``prm_s2t_rdv``) is a dated table with one row per staged column
and vault target. These operators read its current rows and derive the hub
loads: direct and routed references, own-key targets, key column order and
the keyed staging table of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.functions.dates import valid_at
from vaultweave.operators.routes import expand_routes


def current_mappings(mapping: DataFrame, as_of) -> DataFrame:
    return mapping.where(valid_at(as_of))


def sdv_schema(schema_col: str = "schema_stg"):
    """Schema of the keyed copy: a leading ``stg`` becomes ``sdv``."""
    return F.regexp_replace(F.col(schema_col), "^stg", "sdv")


def reference_targets(mapping: DataFrame, as_of) -> DataFrame:
    """Current mappings that reference another source.

    ``ref_to_stg`` is trimmed of spaces; blank or null references are dropped.
    ``ref_kind`` is ``direct`` for a ``stg...`` source name and ``routed`` for a
    ``[...`` route list; anything else is not a reference. Distinct rows.
    """
    ref = F.trim(F.col("ref_to_stg"))
    kind = (F.when(ref.startswith("stg"), F.lit("direct"))
             .when(ref.startswith("["), F.lit("routed")))
    return (current_mappings(mapping, as_of)
            .select("src_stm_id", "schema_stg", "table_name_stg", "column_name_stg",
                    ref.alias("ref_to_stg"), "ref_to_hub", kind.alias("ref_kind"))
            .where(F.col("ref_kind").isNotNull())
            .distinct())


def route_definitions(mapping: DataFrame, as_of) -> DataFrame:
    """One row per route of each current routed reference."""
    routed = reference_targets(mapping, as_of).where(F.col("ref_kind") == "routed")
    return expand_routes(routed)


def referenced_names(mapping: DataFrame, as_of) -> DataFrame:
    """Every source name a load may need: direct references and route tables."""
    refs = reference_targets(mapping, as_of)
    direct = refs.where(F.col("ref_kind") == "direct").select(F.col("ref_to_stg").alias("name"))
    routed = route_definitions(mapping, as_of).select(F.col("tbl_nm").alias("name"))
    return direct.unionByName(routed).where(F.col("name").isNotNull()).distinct()


def registry_tables(registry: DataFrame) -> DataFrame:
    """``(system, table, src_stm_id)`` of every registry row with a parent.

    Validity dates are ignored: a name resolves even when its row expired.
    """
    child = registry.select(F.col("src_stm_id"), F.col("prn_src_stm_id"), F.col("nm").alias("table"))
    parent = registry.select(F.col("src_stm_id").alias("prn_src_stm_id"), F.col("nm").alias("system"))
    return child.join(parent, on="prn_src_stm_id", how="inner").select("system", "table", "src_stm_id")


def split_source_name(name_col: str = "name") -> tuple:
    """``stg_<system>.<table>`` -> (system, table), splitting at the first dot."""
    name = F.col(name_col)
    system = F.regexp_replace(F.regexp_extract(name, r"^([^.]*)", 1), "^stg_", "")
    table = F.when(F.instr(name, ".") > 0, F.expr(f"substr({name_col}, instr({name_col}, '.') + 1)"))
    return system, table


def resolve_source_ids(names: DataFrame, registry: DataFrame, name_col: str = "name") -> DataFrame:
    """Resolve source names to registry ids.

    ``status`` is ``ok`` for exactly one match, ``unknown`` for none and
    ``ambiguous`` for several; ``src_stm_id`` is set only when ``ok``.
    Comparison is exact (case and blanks count).
    """
    system, table = split_source_name(name_col)
    wanted = names.select(F.col(name_col).alias("name")).distinct() \
        .withColumn("system", system).withColumn("table", table)
    tables = registry_tables(registry)
    matched = (wanted.join(tables, on=["system", "table"], how="left")
                     .groupBy("name")
                     .agg(F.count("src_stm_id").alias("n"), F.max("src_stm_id").alias("id")))
    status = (F.when(F.col("n") == 1, F.lit("ok"))
               .when(F.col("n") == 0, F.lit("unknown")).otherwise(F.lit("ambiguous")))
    return matched.select("name", F.when(F.col("n") == 1, F.col("id")).cast("bigint").alias("src_stm_id"),
                          status.alias("status"))


def resolved_id_map(resolved: DataFrame, needed: list[str]) -> dict[str, int]:
    """Collect resolutions for the names a load needs; fail on any not ``ok``.

    The list holds only the names referenced by one source's mappings, so it
    is small by construction.
    """
    rows = {r["name"]: r for r in resolved.where(F.col("name").isin(needed)).collect()}
    bad = [f"{n} ({rows[n]['status'] if n in rows else 'unknown'})" for n in needed
           if n not in rows or rows[n]["status"] != "ok"]
    if bad:
        raise ValueError("cannot resolve source ids: " + ", ".join(sorted(bad)))
    return {n: int(rows[n]["src_stm_id"]) for n in needed}


def pk_mappings(mapping: DataFrame, as_of) -> DataFrame:
    """Current rows whose trimmed ``key_type_src`` contains ``PK`` (case-sensitive)."""
    return current_mappings(mapping, as_of).where(F.trim(F.col("key_type_src")).contains("PK"))


def key_columns(mapping: DataFrame, as_of) -> DataFrame:
    """Per target, the distinct primary-key columns sorted by UTF-8 bytes.

    This order fixes the composite business key. Null names are skipped.
    """
    return (pk_mappings(mapping, as_of)
            .groupBy("src_stm_id", "schema_rdv", "table_name_rdv")
            .agg(F.sort_array(F.collect_set("column_name_stg")).alias("key_columns"))
            .withColumn("n_key_columns", F.size("key_columns").cast("int")))


def tables_with_column(catalog_columns: DataFrame, column: str = "gk_pk") -> DataFrame:
    return (catalog_columns.where(F.col("column_name") == column)
            .select("table_schema", "table_name").distinct())


def own_key_targets(mapping: DataFrame, rules: DataFrame, catalog_columns: DataFrame, as_of) -> DataFrame:
    """Vault targets that get an own-key hub load, with the hub each feeds.

    A target qualifies when a current primary-key column is mapped to it, it
    is not a link (``l_``), its keyed table has a ``gk_pk`` column, and it has
    a current rule row (an empty or null rule counts). The hub is ``rdv.h_``
    plus characters 3-4 of the target name.
    """
    target_cols = ["src_stm_id", "schema_stg", "table_name_stg", "schema_rdv", "table_name_rdv"]
    targets = (pk_mappings(mapping, as_of)
               .where(~F.coalesce(F.trim(F.col("table_name_rdv")).startswith("l_"), F.lit(False)))
               .select(*target_cols).distinct())
    with_gk = tables_with_column(catalog_columns)
    targets = targets.join(
        with_gk, (sdv_schema() == with_gk["table_schema"]) & (targets["table_name_stg"] == with_gk["table_name"]),
        "left_semi")
    current_rules = rules.where(valid_at(as_of)).select("src_stm_id", "schema_rdv", "table_name_rdv").distinct()
    targets = targets.join(current_rules, on=["src_stm_id", "schema_rdv", "table_name_rdv"], how="left_semi")
    return targets.select(*target_cols, F.concat(F.lit("rdv.h_"), F.substring("table_name_rdv", 3, 2)).alias("hub"))


def read_keyed_source(mapping: DataFrame, catalog_columns: DataFrame, as_of) -> DataFrame:
    """Each source's keyed staging table and whether it qualifies for hub loading."""
    cur = current_mappings(mapping, as_of)
    refs = (cur.groupBy("src_stm_id")
               .agg(F.max(F.coalesce(F.trim(F.col("ref_to_stg")) != "", F.lit(False))).alias("has_reference")))
    tables = cur.select("src_stm_id", F.concat(sdv_schema(), F.lit("."), F.col("table_name_stg")).alias("sdv_table")) \
                .distinct()
    gk = tables_with_column(catalog_columns).select(
        F.concat(F.col("table_schema"), F.lit("."), F.col("table_name")).alias("sdv_table"),
        F.lit(True).alias("has_gk_pk"))
    out = (tables.join(refs, on="src_stm_id", how="left")
                 .join(gk, on="sdv_table", how="left")
                 .select("src_stm_id", "sdv_table",
                         F.coalesce("has_reference", F.lit(False)).alias("has_reference"),
                         F.coalesce("has_gk_pk", F.lit(False)).alias("has_gk_pk")))
    return out.withColumn("qualifies", F.col("has_reference") | F.col("has_gk_pk"))
