"""Mapping-history queries: point-in-time reads, checks, and the merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions.dates import valid_at
from vaultweave.functions.keys import hash_diff
from vaultweave.operators import history as H
from vaultweave.operators.periods import join_valid, overlap_periods
from vaultweave.plans.mapping_sync import read_results, run_mapping_sync
from vaultweave.plans.parameters import AS_OF
from vaultweave.session import work_dir
from vaultweave.sources import history_store
from vaultweave.sources.tables import MAPPING_KEYS, MAPPING_TRACKED, read_table

# Earlier business date of the mapping comparison report.
COMPARE_FROM = dt.date(2026, 6, 1)
# Source schema whose staged snapshot the scoped jobs address.
STAGED_SOURCE = "stg_erp"


def _history(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "s2t_mapping")


def _staged(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "s2t_staged")


def first_table_scope(staged: DataFrame, source: str = STAGED_SOURCE) -> str:
    """``'<source>.<table>'`` for the staged table that sorts first by bytes."""
    table = staged.agg(F.min("table_name_stg").alias("t")).first()["t"]
    return f"{source}.{table}"


def mapping_valid_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping versions valid on the run date, all columns as stored."""
    return _history(spark, base_dir).where(valid_at(AS_OF))


def current_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions per mapping key; more than one means overlap."""
    return H.current_version_counts(_history(spark, base_dir), AS_OF)


def history_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health counts of the mapping history."""
    return H.integrity_report(_history(spark, base_dir), AS_OF)


def mapping_changes_between_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys added, removed, changed or ambiguous between two business dates."""
    return H.changes_between(_history(spark, base_dir), COMPARE_FROM, AS_OF)


def purge_inverted_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapping history without rows whose range is inverted."""
    return H.purge_inverted(_history(spark, base_dir))


def mapping_hash_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-detection hash of each staged mapping row."""
    staged = _staged(spark, base_dir)
    return staged.select(*MAPPING_KEYS, "apply_f", hash_diff(MAPPING_TRACKED).alias("hash_diff"))


def check_single_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the staged snapshot comes from exactly one non-null source."""
    return H.check_single_source(_staged(spark, base_dir))


def pending_staged_in_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending staged rows of the first staged table."""
    staged = _staged(spark, base_dir)
    return H.pending_in_scope(staged, first_table_scope(staged))


def staged_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with null key parts or conflicting duplicate keys."""
    return H.staged_key_violations(_staged(spark, base_dir))


def quarantined_staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged mapping rows a merge sets aside, with the reason."""
    return H.quarantined_rows(_staged(spark, base_dir))


def classify_mapping_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every key of the staged source against the current history."""
    staged = _staged(spark, base_dir)
    source = H.require_single_source(staged)
    return H.public_classes(H.classify_changes(_history(spark, base_dir), staged, AS_OF, source))


def _merge(spark, base_dir, scoped: bool = False) -> H.MergeResult:
    staged = _staged(spark, base_dir)
    scope = first_table_scope(staged) if scoped else None
    return H.merge_history(_history(spark, base_dir), staged, read_table(spark, base_dir, "src_registry"),
                           AS_OF, scope=scope)


def sync_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next mapping history after merging the staged snapshot."""
    return _merge(spark, base_dir).next_history


def sync_mappings_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next mapping history after a merge limited to the first staged table."""
    return _merge(spark, base_dir, scoped=True).next_history


def scd2_merge_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the merge inserts, closes or purges."""
    return _merge(spark, base_dir).delta


def mark_staged_applied(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged snapshot with inserted and changed keys flagged as applied."""
    return _merge(spark, base_dir).staged


def merge_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, updated and deleted counts of the merge."""
    return _merge(spark, base_dir).report


def close_missing_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current versions of the first staged table whose key is no longer staged."""
    staged = _staged(spark, base_dir)
    return H.close_missing(_history(spark, base_dir), staged, AS_OF, first_table_scope(staged))


def backdated_merge_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged keys that a merge made up one day late would put beneath later versions."""
    return H.backdated_conflicts(_history(spark, base_dir), _staged(spark, base_dir), AS_OF - dt.timedelta(days=1))


def merge_quarantine_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows set aside by a merge of the shop's order lines only."""
    staged = read_table(spark, base_dir, "s2t_staged_shop")
    H.require_single_source(staged)
    return H.quarantined_rows(staged.where(H.in_scope("stg_shop.order_line")))


def mapping_column_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged changes column by column, with those that the merge's hash does not see."""
    history, staged = _history(spark, base_dir), _staged(spark, base_dir)
    classified = H.classify_changes(history, staged, AS_OF, H.require_single_source(staged))
    return H.column_changes(classified, history, AS_OF)


def mapping_overlap_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a mapping key has two or more valid versions."""
    return overlap_periods(_history(spark, base_dir))


def order_mapping_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order row with the column mappings valid on the day it was created."""
    orders = read_table(spark, base_dir, "sdv_orders").select("ssn", "gk_pk", "order_no", "shop_code", "created_at")
    versions = _history(spark, base_dir).where("schema_stg = 'stg_shop' AND table_name_stg = 'orders'").select(
        "column_name_stg", "schema_rdv", "table_name_rdv", "column_name_rdv", "ref_to_stg", "eff_dt", "end_dt")
    return join_valid(orders, versions, F.to_date("created_at"))


def publish_shop_mappings(spark: SparkSession, base_dir: str) -> str:
    """Run the shop's mapping sync in a new store and return the store's folder."""
    root = work_dir(spark, "mapping")
    history_store.initialise(spark, root, {"history": _history(spark, base_dir), "staged": read_table(spark, base_dir, "s2t_staged_shop")})
    run_mapping_sync(spark, root, read_table(spark, base_dir, "src_registry"), AS_OF)
    return root


def publish_mapping_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop's mapping sync as stored: next history, marked snapshot and quarantine."""
    return read_results(spark, publish_shop_mappings(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views under their export names).
# Each states what its query returns, independently of the DataFrame plan.

_K = "schema_stg, table_name_stg, column_name_stg, table_name_rdv, column_name_rdv"
_KEY_NAMES = _K.split(", ")
_HISTORY_COLS = ("schema_stg, table_name_stg, table_comment_stg, column_name_stg, column_comment_stg, "
                 "datatype_stg, algorithm, schema_rdv, table_name_rdv, column_name_rdv, column_comment_rdv, "
                 "datatype_rdv, key_type_src, ref_to_hub, ref_to_stg, src_stm_id, eff_dt, end_dt, "
                 "datatype_stg_transform, upd_user, table_comment_rdv")
_STAGED_COLS = [c for c in _HISTORY_COLS.split(", ") if c not in ("src_stm_id", "eff_dt", "end_dt")]
_HASH = "md5(" + " || ".join(f"coalesce({c}, '-1')" for c in MAPPING_TRACKED) + ")"
_NO_NULL_KEY = " AND ".join(f"{k} IS NOT NULL" for k in _KEY_NAMES)
_ANY_NULL_KEY = " OR ".join(f"{k} IS NULL" for k in _KEY_NAMES)


def _cur(day: str, alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return f"({a}eff_dt <= DATE '{day}' AND DATE '{day}' <= {a}end_dt)"


def _same_key(a: str, b: str, null_safe: bool = True) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f"{a}.{k} {op} {b}.{k}" for k in _KEY_NAMES)


_SOURCE = "(SELECT max(schema_stg) FROM s2t_staged)"
_FIRST_TABLE = "(SELECT min(table_name_stg) FROM s2t_staged)"


def _scope_filter(scoped: bool) -> str:
    return f" AND table_name_stg = {_FIRST_TABLE}" if scoped else ""


def _classes_ctes(scoped: bool = False) -> str:
    """CTEs st (distinct complete staged rows), cls (one row per key with its class)."""
    day = "2026-10-01"
    return (
        f"st AS (SELECT DISTINCT * FROM s2t_staged WHERE {_NO_NULL_KEY}{_scope_filter(scoped)}), "
        f"sk AS (SELECT {_K}, count(*) FILTER (WHERE apply_f = 0) AS n_pend, "
        f"max({_HASH}) FILTER (WHERE apply_f = 0) AS h FROM st GROUP BY ALL), "
        f"hc AS (SELECT {_K}, count(*) AS n_cur, max({_HASH}) AS hh, max(src_stm_id) AS old_src "
        f"FROM s2t_mapping WHERE {_cur(day)} AND schema_stg = {_SOURCE}{_scope_filter(scoped)} GROUP BY ALL), "
        f"ks AS (SELECT {_K} FROM sk UNION SELECT {_K} FROM hc), "
        f"cls AS (SELECT ks.*, CASE WHEN sk.n_pend IS NULL THEN 'missing' WHEN sk.n_pend >= 2 THEN 'conflict' "
        "WHEN sk.n_pend = 0 THEN 'applied' WHEN coalesce(hc.n_cur, 0) >= 2 THEN 'overlap' "
        "WHEN coalesce(hc.n_cur, 0) = 0 THEN 'new' WHEN sk.h <> hc.hh THEN 'changed' ELSE 'unchanged' END "
        "AS change, hc.old_src "
        f"FROM ks LEFT JOIN sk ON {_same_key('ks', 'sk', False)} LEFT JOIN hc ON {_same_key('ks', 'hc')})")


def _merge_ctes(scoped: bool = False) -> str:
    day, closed = "2026-10-01", "DATE '2026-09-30'"
    touched = f"{_cur(day)} AND schema_stg = {_SOURCE}{_scope_filter(scoped)}"
    cols = _HISTORY_COLS.split(", ")
    closed_cols = ", ".join(f"{closed} AS end_dt" if c == "end_dt" else f"m.{c}" for c in cols)
    kept_cols = ", ".join(f"m.{c}" for c in cols)
    new_src = ("CASE WHEN c.change = 'new' THEN (SELECT r.src_stm_id FROM src_registry r JOIN src_registry p "
               "ON r.prn_src_stm_id = p.src_stm_id WHERE p.nm = substr(s.schema_stg, 5) "
               "AND r.nm = s.table_name_stg) ELSE c.old_src END")
    insert_cols = []
    for c in cols:
        if c == "src_stm_id":
            insert_cols.append(f"CAST({new_src} AS BIGINT) AS src_stm_id")
        elif c == "eff_dt":
            insert_cols.append(f"DATE '{day}' AS eff_dt")
        elif c == "end_dt":
            insert_cols.append("DATE '9999-12-31' AS end_dt")
        else:
            insert_cols.append(f"s.{c}")
    return (
        f"{_classes_ctes(scoped)}, "
        f"rest AS (SELECT * FROM s2t_mapping WHERE NOT coalesce({touched}, false)), "
        f"touch AS (SELECT * FROM s2t_mapping WHERE coalesce({touched}, false)), "
        f"closed AS (SELECT {closed_cols}, c.change FROM touch m JOIN cls c ON {_same_key('m', 'c')} "
        "AND c.change IN ('changed', 'missing')), "
        f"kept AS (SELECT {kept_cols} FROM touch m WHERE NOT EXISTS (SELECT 1 FROM cls c "
        f"WHERE {_same_key('m', 'c')} AND c.change IN ('changed', 'missing'))), "
        f"ins AS (SELECT {', '.join(insert_cols)} FROM cls c JOIN st s ON {_same_key('c', 's', False)} "
        "AND s.apply_f = 0 WHERE c.change IN ('new', 'changed')), "
        f"pre AS (SELECT * FROM rest UNION ALL SELECT * FROM kept UNION ALL "
        f"SELECT {_HISTORY_COLS} FROM closed UNION ALL SELECT * FROM ins)")


def _next_history_sql(scoped: bool) -> str:
    return f"WITH {_merge_ctes(scoped)} SELECT * FROM pre WHERE NOT coalesce(eff_dt > end_dt, false)"


VALID_MAPPINGS_SQL = f"SELECT * FROM s2t_mapping WHERE {_cur('2026-10-01')}"
CURRENT_VERSION_COUNTS_SQL = (f"SELECT {_K}, count(*) AS n_current FROM s2t_mapping "
                              f"WHERE {_cur('2026-10-01')} GROUP BY ALL")
HISTORY_HEALTH_SQL = (
    "SELECT 'inverted_range' AS \"check\", count(*) FILTER (WHERE eff_dt > end_dt) AS n FROM s2t_mapping "
    "UNION ALL SELECT 'null_dates', count(*) FILTER (WHERE eff_dt IS NULL OR end_dt IS NULL) FROM s2t_mapping "
    f"UNION ALL SELECT 'overlapping_current', count(*) FROM (SELECT {_K} FROM s2t_mapping "
    f"WHERE {_cur('2026-10-01')} GROUP BY ALL HAVING count(*) >= 2) "
    f"UNION ALL SELECT 'null_key_part', count(*) FILTER (WHERE {_ANY_NULL_KEY}) FROM s2t_mapping")
MAPPING_CHANGES_SQL = (
    f"SELECT * FROM (SELECT {_K}, CASE WHEN a > 1 OR b > 1 THEN 'ambiguous' "
    "WHEN a = 0 AND b = 1 THEN 'added' WHEN a = 1 AND b = 0 THEN 'removed' "
    "WHEN a = 1 AND b = 1 AND h1 <> h2 THEN 'changed' END AS change "
    f"FROM (SELECT {_K}, count(*) FILTER (WHERE {_cur('2026-06-01')}) AS a, "
    f"count(*) FILTER (WHERE {_cur('2026-10-01')}) AS b, max({_HASH}) FILTER (WHERE {_cur('2026-06-01')}) AS h1, "
    f"max({_HASH}) FILTER (WHERE {_cur('2026-10-01')}) AS h2 FROM s2t_mapping GROUP BY ALL)) "
    "WHERE change IS NOT NULL")
PURGED_HISTORY_SQL = "SELECT * FROM s2t_mapping WHERE NOT coalesce(eff_dt > end_dt, false)"
STAGED_HASH_SQL = f"SELECT {_K}, apply_f, {_HASH} AS hash_diff FROM s2t_staged"
SINGLE_SOURCE_SQL = (
    "WITH v AS (SELECT DISTINCT schema_stg FROM s2t_staged), n AS (SELECT count(*) AS n, max(schema_stg) AS s "
    "FROM v) SELECT CASE WHEN n = 1 AND s IS NOT NULL THEN s END AS schema_stg, "
    "CASE WHEN n >= 2 THEN 'too many sources' WHEN n = 0 OR s IS NULL THEN 'source is null' ELSE 'ok' END "
    "AS status, CAST(n AS BIGINT) AS n_values FROM n")
PENDING_FIRST_TABLE_SQL = (f"SELECT * FROM s2t_staged WHERE apply_f = 0 AND schema_stg = 'stg_erp' "
                           f"AND table_name_stg = {_FIRST_TABLE}")
STAGED_VIOLATIONS_SQL = (
    f"SELECT {_K}, 'null_key_part' AS problem, count(*) AS n_rows FROM s2t_staged WHERE {_ANY_NULL_KEY} "
    "GROUP BY ALL UNION ALL "
    f"SELECT x.{_K.replace(', ', ', x.')}, 'conflicting_duplicate', p.n_rows FROM "
    f"(SELECT {_K} FROM (SELECT DISTINCT * FROM s2t_staged WHERE apply_f = 0 AND {_NO_NULL_KEY}) "
    "GROUP BY ALL HAVING count(*) >= 2) x JOIN "
    f"(SELECT {_K}, count(*) AS n_rows FROM s2t_staged WHERE apply_f = 0 AND {_NO_NULL_KEY} GROUP BY ALL) p "
    f"ON {_same_key('x', 'p', False)}")
QUARANTINED_STAGED_SQL = (
    f"SELECT *, 'null_key_part' AS reason FROM s2t_staged WHERE {_ANY_NULL_KEY} UNION ALL "
    f"SELECT s.*, 'conflicting_duplicate' FROM s2t_staged s WHERE s.apply_f = 0 AND "
    f"{_NO_NULL_KEY.replace('schema_stg', 's.schema_stg').replace('table_name_stg', 's.table_name_stg')} "
    f"AND EXISTS (SELECT 1 FROM (SELECT {_K} FROM (SELECT DISTINCT * FROM s2t_staged WHERE apply_f = 0 "
    f"AND {_NO_NULL_KEY}) GROUP BY ALL HAVING count(*) >= 2) x WHERE {_same_key('x', 's', False)})")
MAPPING_CLASSES_SQL = f"WITH {_classes_ctes()} SELECT {_K}, change FROM cls"
NEXT_HISTORY_SQL = _next_history_sql(False)
NEXT_HISTORY_SCOPED_SQL = _next_history_sql(True)
MERGE_CHANGE_SET_SQL = (
    f"WITH {_merge_ctes()} SELECT 'insert' AS action, * FROM ins "
    f"UNION ALL SELECT 'close', {_HISTORY_COLS} FROM closed "
    "UNION ALL SELECT 'purge', * FROM pre WHERE eff_dt > end_dt")
MARKED_STAGED_SQL = (
    f"WITH {_classes_ctes()} SELECT {', '.join('g.' + c for c in _STAGED_COLS)}, "
    "CASE WHEN g.apply_f = 0 AND EXISTS (SELECT 1 FROM cls c WHERE c.change IN ('new', 'changed') AND "
    f"{_same_key('c', 'g', False)}) THEN 1 ELSE g.apply_f END AS apply_f FROM s2t_staged g")
MERGE_REPORT_SQL = (
    f"WITH {_merge_ctes()} SELECT {_SOURCE} AS schema_stg, "
    "(SELECT count(*) FROM cls WHERE change = 'new') AS inserted, "
    "(SELECT count(*) FROM cls WHERE change = 'changed') AS updated, "
    "(SELECT count(*) FROM closed WHERE change = 'missing') AS deleted")
CLOSED_MISSING_SQL = (
    "SELECT " + ", ".join("DATE '2026-09-30' AS end_dt" if c == "end_dt" else f"m.{c}"
                          for c in _HISTORY_COLS.split(", ")) +
    f" FROM s2t_mapping m WHERE {_cur('2026-10-01', 'm')} AND m.schema_stg = 'stg_erp' "
    f"AND m.table_name_stg = {_FIRST_TABLE} AND NOT EXISTS (SELECT 1 FROM s2t_staged s "
    f"WHERE {_same_key('m', 's', False)})")
COLUMN_CHANGES_SQL = f"WITH {_classes_ctes()} " + " UNION ALL ".join(
    f"SELECT {', '.join(f'c.{k}' for k in _KEY_NAMES)}, '{column}' AS changed_column, m.{column} AS old_value, s.{column} AS new_value, "
    f"c.change = 'changed' AS seen_by_hash FROM cls c JOIN s2t_mapping m ON {_same_key('c', 'm')} AND {_cur('2026-10-01', 'm')} "
    f"JOIN st s ON {_same_key('c', 's')} AND s.apply_f = 0 "
    f"WHERE c.change IN ('changed', 'unchanged') AND m.{column} IS DISTINCT FROM s.{column}" for column in MAPPING_TRACKED)
# Counts the valid versions at every day on which their number may change.
OVERLAP_PERIODS_SQL = (
    f"WITH v AS (SELECT {_K}, eff_dt - DATE '1970-01-01' AS a, end_dt - DATE '1970-01-01' + 1 AS b FROM s2t_mapping WHERE eff_dt <= end_dt), "
    f"p AS (SELECT {_K}, a AS d FROM v UNION SELECT {_K}, b FROM v), "
    f"c AS (SELECT {', '.join(f'p.{k}' for k in _KEY_NAMES)}, p.d, count(v.a) AS n FROM p LEFT JOIN v ON {_same_key('p', 'v')} AND v.a <= p.d AND p.d < v.b GROUP BY ALL), "
    f"s AS (SELECT *, lead(d) OVER k AS until, count(*) FILTER (n < 2) OVER (PARTITION BY {_K} ORDER BY d) AS run FROM c WINDOW k AS (PARTITION BY {_K} ORDER BY d)) "
    f"SELECT {_K}, DATE '1970-01-01' + CAST(min(d) AS INTEGER) AS from_dt, DATE '1970-01-01' + CAST(max(until) - 1 AS INTEGER) AS to_dt, "
    f"max(n) AS max_versions FROM s WHERE n >= 2 GROUP BY {_K}, run")
ORDER_VERSIONS_SQL = (
    "SELECT o.ssn, o.gk_pk, o.order_no, o.shop_code, o.created_at, m.column_name_stg, m.schema_rdv, m.table_name_rdv, m.column_name_rdv, m.ref_to_stg, "
    "m.eff_dt, m.end_dt FROM sdv_orders o JOIN s2t_mapping m ON CAST(o.created_at AS DATE) BETWEEN m.eff_dt AND m.end_dt "
    "WHERE m.schema_stg = 'stg_shop' AND m.table_name_stg = 'orders'")
_COMPLETE = f"SELECT DISTINCT * FROM s2t_mapping WHERE {_NO_NULL_KEY} AND eff_dt <= end_dt"
SETTLED_HISTORY_SQL = (
    f"WITH u AS (SELECT * FROM ({_COMPLETE}) QUALIFY count(*) OVER (PARTITION BY {_K}, eff_dt) = 1) SELECT * REPLACE (CAST(least(end_dt, "
    f"coalesce(lead(eff_dt) OVER (PARTITION BY {_K} ORDER BY eff_dt) - 1, DATE '9999-12-31')) AS DATE) AS end_dt) FROM u")
