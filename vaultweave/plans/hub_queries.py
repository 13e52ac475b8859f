"""Hub-load queries over a warehouse export directory.

Each function takes ``(spark, base_dir)``, reads the exported tables it needs
with their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions.keys import business_key, composite_key
from vaultweave.operators.clusters import master_keys
from vaultweave.operators.hubs import (
    identity_violations, key_collisions, load_own_hub, load_reference_hub, load_routed_hubs, new_hub_keys,
)
from vaultweave.operators.mappings import (
    key_columns, resolve_source_ids, resolved_id_map, route_definitions,
)
from vaultweave.operators.routes import route_rows, routes_from_rows
from vaultweave.operators.rules import rule_condition, terms_from_json
from vaultweave.operators.sessions import latest_session, select_sessions
from vaultweave.operators.summaries import distinct_over_time, key_summaries
from vaultweave.operators.unique_keys import key_report
from vaultweave.functions.dates import valid_at
from vaultweave.plans.hub_load import colliding_keys, load_report, load_rows, plan_hub_load
from vaultweave.plans.parameters import (
    AS_OF, CUSTOMER_SOURCE_ID, LOAD_TS, ORDERS_SOURCE_ID, REPLAY_SESSIONS,
)
from vaultweave.session import work_dir
from vaultweave.sources.tables import HUB_TABLES, Catalog, read_table

ORDER_TARGET = ("rdv", "s_order")
ORDER_HUB = "rdv.h_or"
ORDERS_KEYED_TABLE = "sdv_shop.orders"
PAYER_COLUMN = "payer_id"


def _orders(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "sdv_orders")


def latest_session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest load session of the keyed orders source."""
    return latest_session(_orders(spark, base_dir))


def selected_session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the sessions in a JSON session list (late or replayed batches)."""
    return select_sessions(_orders(spark, base_dir), '[{"ssn": 45}, {"ssn": 46}, {"ssn": 200}]')


def customer_business_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business key text and surrogate of the customer reference per order row."""
    df = _orders(spark, base_dir)
    return df.select("ssn", "customer_id", business_key("customer_id", df).alias("bk"),
                     F.col("gk_customer_id").alias("gk"))


def order_composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite business key ``order_no||shop_code`` of each order row."""
    df = _orders(spark, base_dir)
    return df.select("ssn", "order_no", "shop_code",
                     composite_key(["order_no", "shop_code"], df).alias("bk"), "gk_pk")


def load_customer_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """New customer hub rows from the latest order session (source 1101)."""
    return load_reference_hub(_orders(spark, base_dir), read_table(spark, base_dir, "hub_customer"),
                              "customer_id", CUSTOMER_SOURCE_ID, LOAD_TS)


def load_customer_hub_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """New customer hub rows from the replayed sessions 45 and 46."""
    return load_reference_hub(_orders(spark, base_dir), read_table(spark, base_dir, "hub_customer"),
                              "customer_id", CUSTOMER_SOURCE_ID, LOAD_TS, sessions=REPLAY_SESSIONS)


def hub_backlog_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys of all sessions the hub lacks, with the first session seen."""
    df = _orders(spark, base_dir)
    cand = df.select(business_key("customer_id", df).alias("bk"), F.col("gk_customer_id").alias("gk"), "ssn")
    hub = read_table(spark, base_dir, "hub_customer").where(F.col("src_stm_id") == CUSTOMER_SOURCE_ID)
    fresh = new_hub_keys(cand, hub, group=(), aggregates=[F.min("ssn").alias("first_ssn")])
    return fresh.select("bk", "gk", F.col("first_ssn").cast("int"))


def session_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: rows, distinct customer keys, and keys the hub lacks."""
    df = _orders(spark, base_dir)
    pairs = (df.select("ssn", business_key("customer_id", df).alias("bk"),
                       F.coalesce("gk_customer_id", F.lit("")).alias("gk_v"),
                       F.col("gk_customer_id").isNull().alias("gk_n"))
               .groupBy("ssn", "bk", "gk_v", "gk_n").agg(F.count(F.lit(1)).alias("n")))
    hub = (read_table(spark, base_dir, "hub_customer").where(F.col("src_stm_id") == CUSTOMER_SOURCE_ID)
           .select("bk", F.coalesce("gk", F.lit("")).alias("gk_v"), F.col("gk").isNull().alias("gk_n"))
           .distinct().withColumn("in_hub", F.lit(True)))
    marked = pairs.join(hub, on=["bk", "gk_v", "gk_n"], how="left")
    return (marked.groupBy("ssn")
                  .agg(F.sum("n").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("n_keys"),
                       F.count_if(F.col("in_hub").isNull()).cast("bigint").alias("n_new_keys")))


def _payer_routes(spark, base_dir, with_ids: bool):
    mapping = read_table(spark, base_dir, "s2t_mapping")
    defs = (route_definitions(mapping, AS_OF)
            .where((F.col("src_stm_id") == ORDERS_SOURCE_ID) & (F.col("column_name_stg") == PAYER_COLUMN)))
    routes = routes_from_rows(defs.collect())
    if with_ids and routes:
        names = sorted({r.tbl_nm for r in routes})
        resolved = resolve_source_ids(spark.createDataFrame([(n,) for n in names], "name string"),
                                      read_table(spark, base_dir, "src_registry"))
        ids = resolved_id_map(resolved, names)
        routes = [r.with_source(ids[r.tbl_nm]) for r in routes]
    return routes


def route_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order row tagged with every payer route its payer_kind selects."""
    tagged = route_rows(_orders(spark, base_dir), _payer_routes(spark, base_dir, with_ids=False))
    return tagged.select("route_no", F.col("route_tbl_nm").alias("tbl_nm"),
                         F.col("route_ref_to_hub").alias("ref_to_hub"),
                         "ssn", "order_no", "payer_kind", "payer_id", "gk_payer_id")


def load_party_hubs_routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """New party hub rows of the latest session, routed by payer_kind."""
    routes = _payer_routes(spark, base_dir, with_ids=True)
    return load_routed_hubs(_orders(spark, base_dir), read_table(spark, base_dir, "hub_party"),
                            PAYER_COLUMN, routes, LOAD_TS)


def order_rule(spark, base_dir, columns):
    """Condition of the current rule of target s_order; None if it has no rule."""
    rules = read_table(spark, base_dir, "s2t_rules").where(
        valid_at(AS_OF) & (F.col("src_stm_id") == ORDERS_SOURCE_ID)
        & (F.col("schema_rdv") == ORDER_TARGET[0]) & (F.col("table_name_rdv") == ORDER_TARGET[1])).collect()
    if len(rules) > 1:
        raise ValueError("several current rules for target s_order")
    return rule_condition(terms_from_json(rules[0]["where_json"]), columns) if rules else None


def rule_filtered_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-session order rows kept by the current rule of target s_order."""
    df = _orders(spark, base_dir)
    rows = latest_session(df)
    cond = order_rule(spark, base_dir, df.columns)
    return rows if cond is None else rows.where(cond)


def load_order_own_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """New order hub rows: composite keys of rule-passing latest-session orders."""
    df = _orders(spark, base_dir)
    mapping = read_table(spark, base_dir, "s2t_mapping")
    keys = (key_columns(mapping, AS_OF)
            .where((F.col("src_stm_id") == ORDERS_SOURCE_ID) & (F.col("schema_rdv") == ORDER_TARGET[0])
                   & (F.col("table_name_rdv") == ORDER_TARGET[1])).collect())
    if len(keys) != 1:
        raise ValueError("order target has no primary-key columns")
    return load_own_hub(df, read_table(spark, base_dir, "hub_order"), keys[0]["key_columns"],
                        ORDERS_SOURCE_ID, LOAD_TS, rule=order_rule(spark, base_dir, df.columns),
                        hub_name=ORDER_HUB)


def _source_plan(spark, base_dir, sessions=None):
    return plan_hub_load(Catalog(spark, base_dir), ORDERS_SOURCE_ID, AS_OF, LOAD_TS, sessions=sessions,
                         keyed_table=ORDERS_KEYED_TABLE)


def load_hubs_for_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """All hub rows the full load of source 1001 appends (latest session)."""
    return load_rows(_source_plan(spark, base_dir), spark)


def load_hubs_for_source_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All hub rows the full load of source 1001 appends for sessions 45 and 46."""
    return load_rows(_source_plan(spark, base_dir, REPLAY_SESSIONS), spark)


def hub_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted row counts per targeted hub partition of the full source load."""
    return load_report(_source_plan(spark, base_dir), spark)


def hub_load_report_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted row counts per targeted hub partition of the replayed-session load."""
    return load_report(_source_plan(spark, base_dir, REPLAY_SESSIONS), spark)


def _all_hubs(spark, base_dir) -> DataFrame:
    out = None
    for hub, table in HUB_TABLES.items():
        part = read_table(spark, base_dir, table).withColumn("hub", F.lit(hub))
        out = part if out is None else out.unionByName(part)
    return out


def hub_identity_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub identities stored more than once, per hub."""
    return identity_violations(_all_hubs(spark, base_dir), by=("hub",)).select(
        "hub", "bk", "gk", "src_stm_id", "n_rows")


def hub_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business keys with several surrogates within one hub partition."""
    return key_collisions(_all_hubs(spark, base_dir), by=("hub",))


def order_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """All minimal keys of the order lines, and whether their declared key is one."""
    return key_report(read_table(spark, base_dir, "sdv_order_lines"), ("order_no", "line_no"))


def customer_counts_across_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer keys of the last seven sessions and of all so far, answered from stored summaries."""
    orders, path = read_table(spark, base_dir, "sdv_orders"), work_dir(spark, "key-summaries")
    key_summaries(orders.select("ssn", business_key("customer_id").alias("bk"), F.col("gk_customer_id").alias("gk"))).write.parquet(path)
    counts = distinct_over_time(spark.read.parquet(path))
    return counts.select("ssn", F.col("n_keys_recent").alias("n_keys_week"), "n_keys_to_date")


def hub_master_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master row of each group of hub rows that mean one thing."""
    return master_keys(_all_hubs(spark, base_dir), ("hub", "src_stm_id"))


def record_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored collision history after the orders' keys are checked against the hubs."""
    path = work_dir(spark, "collisions")
    found = colliding_keys(Catalog(spark, base_dir), ORDERS_SOURCE_ID, AS_OF, LOAD_TS, keyed_table=ORDERS_KEYED_TABLE)
    found.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect, tables as views under their export names).
# Each states what its query returns, independently of the DataFrame plan.

_LATEST = "(SELECT max(ssn) FROM sdv_orders)"
_CUSTOMER_KEYS = "coalesce(CAST(customer_id AS VARCHAR), '-1')"
_ORDER_KEY = ("CASE WHEN order_no IS NULL AND shop_code IS NULL THEN '-1' "
              "ELSE coalesce(CAST(order_no AS VARCHAR), '') || '||' || coalesce(shop_code, '') END")
_ORDER_RULE = "((order_status = 'F' AND total_amount > 2500) OR upper(order_priority) = '1-URGENT')"
_PAYER_ROUTES = ("(VALUES (1, 'stg_crm.person', 'rdv.h_pa', 1102, 'person'), "
                 "(1, 'stg_crm.person', 'rdv.h_pa', 1102, 'customer'), "
                 "(2, 'stg_crm.company', 'rdv.h_pa', 1103, 'company'), "
                 "(2, 'stg_crm.company', 'rdv.h_pa', 1103, 'customer')) "
                 "AS r(route_no, tbl_nm, ref_to_hub, src, v)")


def _new_keys_sql(keys_sql: str, hub: str) -> str:
    return (f"SELECT k.* FROM ({keys_sql}) k WHERE NOT EXISTS (SELECT 1 FROM {hub} h "
            "WHERE h.src_stm_id = k.src_stm_id AND h.bk = k.bk AND h.gk IS NOT DISTINCT FROM k.gk)")


def _customer_load_sql(session_filter: str) -> str:
    keys = (f"SELECT DISTINCT {_CUSTOMER_KEYS} AS bk, gk_customer_id AS gk, CAST(1101 AS BIGINT) AS src_stm_id "
            f"FROM sdv_orders WHERE {session_filter}")
    return (f"SELECT bk, gk, src_stm_id, TIMESTAMP '2026-10-01 00:00:00' AS upd_dttm "
            f"FROM ({_new_keys_sql(keys, 'hub_customer')})")


def _party_load_sql(session_filter: str) -> str:
    keys = (f"SELECT DISTINCT coalesce(CAST(payer_id AS VARCHAR), '-1') AS bk, gk_payer_id AS gk, "
            f"CAST(r.src AS BIGINT) AS src_stm_id FROM sdv_orders o JOIN {_PAYER_ROUTES} ON o.payer_kind = r.v "
            f"WHERE {session_filter}")
    return (f"SELECT 'rdv.h_pa' AS hub, bk, gk, src_stm_id, TIMESTAMP '2026-10-01 00:00:00' AS upd_dttm "
            f"FROM ({_new_keys_sql(keys, 'hub_party')})")


def _order_load_sql(session_filter: str) -> str:
    keys = (f"SELECT DISTINCT {_ORDER_KEY} AS bk, gk_pk AS gk, CAST(1001 AS BIGINT) AS src_stm_id "
            f"FROM sdv_orders WHERE {session_filter} AND {_ORDER_RULE}")
    return (f"SELECT 'rdv.h_or' AS hub, bk, gk, src_stm_id, TIMESTAMP '2026-10-01 00:00:00' AS upd_dttm "
            f"FROM ({_new_keys_sql(keys, 'hub_order')})")


def _source_load_sql(session_filter: str) -> str:
    return (f"SELECT DISTINCT * FROM (SELECT 'rdv.h_cu' AS hub, * FROM ({_customer_load_sql(session_filter)}) "
            f"UNION ALL {_party_load_sql(session_filter)} UNION ALL {_order_load_sql(session_filter)})")


LATEST_SESSION_ROWS_SQL = f"SELECT * FROM sdv_orders WHERE ssn = {_LATEST}"
SELECTED_SESSION_ROWS_SQL = "SELECT * FROM sdv_orders WHERE ssn IN (45, 46, 200)"
CUSTOMER_BUSINESS_KEYS_SQL = f"SELECT ssn, customer_id, {_CUSTOMER_KEYS} AS bk, gk_customer_id AS gk FROM sdv_orders"
ORDER_COMPOSITE_KEYS_SQL = f"SELECT ssn, order_no, shop_code, {_ORDER_KEY} AS bk, gk_pk FROM sdv_orders"
NEW_CUSTOMER_KEYS_LATEST_SQL = _customer_load_sql(f"ssn = {_LATEST}")
NEW_CUSTOMER_KEYS_REPLAY_SQL = _customer_load_sql("ssn IN (45, 46)")
CUSTOMER_BACKLOG_SQL = (
    f"SELECT bk, gk, first_ssn FROM (SELECT {_CUSTOMER_KEYS} AS bk, gk_customer_id AS gk, "
    "CAST(1101 AS BIGINT) AS src_stm_id, min(ssn) AS first_ssn FROM sdv_orders GROUP BY ALL) k "
    "WHERE NOT EXISTS (SELECT 1 FROM hub_customer h WHERE h.src_stm_id = 1101 AND h.bk = k.bk "
    "AND h.gk IS NOT DISTINCT FROM k.gk)")
SESSION_PROFILE_SQL = (
    f"WITH p AS (SELECT ssn, {_CUSTOMER_KEYS} AS bk, gk_customer_id AS gk FROM sdv_orders), "
    "r AS (SELECT ssn, count(*) AS n_rows FROM p GROUP BY ssn), "
    "k AS (SELECT DISTINCT ssn, bk, gk FROM p), "
    "kk AS (SELECT ssn, count(*) AS n_keys, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hub_customer h "
    "WHERE h.src_stm_id = 1101 AND h.bk = k.bk AND h.gk IS NOT DISTINCT FROM k.gk)) AS n_new_keys "
    "FROM k GROUP BY ssn) "
    "SELECT r.ssn, r.n_rows, kk.n_keys, kk.n_new_keys FROM r JOIN kk USING (ssn)")
ROUTED_ORDER_ROWS_SQL = (
    "SELECT r.route_no, r.tbl_nm, r.ref_to_hub, o.ssn, o.order_no, o.payer_kind, o.payer_id, o.gk_payer_id "
    f"FROM sdv_orders o JOIN {_PAYER_ROUTES} ON o.payer_kind = r.v")
NEW_PARTY_KEYS_SQL = _party_load_sql(f"ssn = {_LATEST}")
RULE_FILTERED_ORDERS_SQL = f"SELECT * FROM sdv_orders WHERE ssn = {_LATEST} AND {_ORDER_RULE}"
NEW_ORDER_KEYS_SQL = _order_load_sql(f"ssn = {_LATEST}")
SOURCE_LOAD_LATEST_SQL = _source_load_sql(f"ssn = {_LATEST}")
SOURCE_LOAD_REPLAY_SQL = _source_load_sql("ssn IN (45, 46)")


def _load_report_sql(load_sql: str) -> str:
    return ("SELECT t.hub, CAST(t.src_stm_id AS BIGINT) AS src_stm_id, CAST(count(l.bk) AS BIGINT) AS inserted "
            "FROM (VALUES ('rdv.h_cu', 1101), ('rdv.h_pa', 1102), ('rdv.h_pa', 1103), ('rdv.h_or', 1001)) "
            f"AS t(hub, src_stm_id) LEFT JOIN ({load_sql}) l "
            "ON l.hub = t.hub AND l.src_stm_id = t.src_stm_id GROUP BY t.hub, t.src_stm_id")


SOURCE_LOAD_REPORT_SQL = _load_report_sql(SOURCE_LOAD_LATEST_SQL)
REPLAY_LOAD_REPORT_SQL = _load_report_sql(SOURCE_LOAD_REPLAY_SQL)
_ALL_HUBS = ("(SELECT 'rdv.h_cu' AS hub, * FROM hub_customer UNION ALL SELECT 'rdv.h_pa', * FROM hub_party "
             "UNION ALL SELECT 'rdv.h_or', * FROM hub_order)")
HUB_IDENTITY_VIOLATIONS_SQL = (
    f"SELECT hub, bk, gk, src_stm_id, count(*) AS n_rows FROM {_ALL_HUBS} GROUP BY hub, bk, gk, src_stm_id "
    "HAVING count(*) >= 2")
HUB_KEY_COLLISIONS_SQL = (
    f"SELECT hub, src_stm_id, bk, count(DISTINCT gk) + max(CASE WHEN gk IS NULL THEN 1 ELSE 0 END) AS n_gk "
    f"FROM {_ALL_HUBS} GROUP BY hub, src_stm_id, bk "
    "HAVING count(DISTINCT gk) + max(CASE WHEN gk IS NULL THEN 1 ELSE 0 END) >= 2")
HUB_AFTER_CUSTOMER_APPEND_SQL = (f"SELECT bk, gk, src_stm_id, upd_dttm FROM hub_customer "
                                 f"UNION ALL {NEW_CUSTOMER_KEYS_LATEST_SQL}")
_INCOMING_KEYS = (
    f"(SELECT 'rdv.h_cu' AS hub, 1101 AS hub_src, 'customer_id' AS col, {_CUSTOMER_KEYS} AS bk, gk_customer_id AS gk FROM sdv_orders "
    f"UNION SELECT r.ref_to_hub, r.src, 'payer_id', coalesce(CAST(payer_id AS VARCHAR), '-1'), gk_payer_id FROM sdv_orders o "
    f"JOIN {_PAYER_ROUTES} ON o.payer_kind = r.v UNION SELECT 'rdv.h_or', 1001, 'gk_pk', {_ORDER_KEY}, gk_pk FROM sdv_orders WHERE {_ORDER_RULE})")
COLLIDING_KEYS_SQL = (
    "SELECT DISTINCT h.bk, h.gk, CAST(1001 AS BIGINT) AS src_stm_id, TIMESTAMP '2026-10-01 00:00:00' AS upd_dttm, k.bk AS new_bk, k.gk AS new_gk, "
    f"k.col AS s2t_col_nm, h.hub AS hub_nm, CAST(h.src_stm_id AS BIGINT) AS hub_src_stm_id FROM {_INCOMING_KEYS} k JOIN {_ALL_HUBS} h "
    "ON h.hub = k.hub AND h.src_stm_id = k.hub_src AND (h.bk = k.bk) <> (h.gk = k.gk)")
# Groups by repeated joins: each row of a shared key leads to all rows that keys of its rows lead to.
MASTER_KEYS_SQL = (
    "WITH RECURSIVE h AS (SELECT hub, src_stm_id, bk, gk, min(upd_dttm) AS t FROM (SELECT 'rdv.h_cu' AS hub, * FROM hub_customer "
    "UNION ALL SELECT 'rdv.h_pa', * FROM hub_party UNION ALL SELECT 'rdv.h_or', * FROM hub_order) GROUP BY ALL), "
    "n AS (SELECT *, row_number() OVER (ORDER BY t, bk, gk NULLS LAST) AS n FROM h), "
    "e AS (SELECT a.n AS a, b.n AS b FROM n a JOIN n b ON a.hub = b.hub AND a.src_stm_id = b.src_stm_id AND a.bk = b.bk WHERE a.bk <> '-1' AND a.n <> b.n "
    "UNION SELECT a.n, b.n FROM n a JOIN n b ON a.hub = b.hub AND a.src_stm_id = b.src_stm_id AND a.gk = b.gk "
    "WHERE a.gk <> '00000000-0000-0000-0000-000000000000' AND a.n <> b.n), "
    "r(a, b) AS (SELECT n, n FROM n UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b), "
    "m AS (SELECT a, min(b) AS master, count(*) AS n_keys FROM r GROUP BY a) "
    "SELECT n.hub, n.src_stm_id, n.bk, n.gk, x.bk AS master_bk, x.gk AS master_gk, m.n_keys FROM n JOIN m ON m.a = n.n JOIN n x ON x.n = m.master")
#: The exact numbers that the summaries estimate.
SESSION_KEY_COUNTS_SQL = (
    "WITH k AS (SELECT DISTINCT ssn, coalesce(CAST(customer_id AS VARCHAR), '-1') AS bk, gk_customer_id AS gk FROM sdv_orders), s AS (SELECT DISTINCT ssn FROM k) "
    "SELECT s.ssn, (SELECT count(*) FROM (SELECT DISTINCT bk, gk FROM k WHERE k.ssn BETWEEN s.ssn - 6 AND s.ssn)) AS n_keys_week, "
    "(SELECT count(*) FROM (SELECT DISTINCT bk, gk FROM k WHERE k.ssn <= s.ssn)) AS n_keys_to_date FROM s")
