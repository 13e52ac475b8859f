"""Satellite and link queries over a warehouse export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.clusters import ZERO_UUID
from vaultweave.operators.links import found_links
from vaultweave.plans.hub_queries import RULE_FILTERED_ORDERS_SQL, order_rule
from vaultweave.plans.parameters import CUSTOMER_SOURCE_ID, ORDERS_SOURCE_ID
from vaultweave.plans.vault_load import load_links, load_satellite, read_links, read_satellite, satellite_report
from vaultweave.session import work_dir
from vaultweave.sources.tables import read_table

ORDER_ATTRIBUTES = ["order_no", "shop_code", "customer_id", "payer_kind", "payer_id", "order_status", "order_priority", "total_amount",
                    "created_at", "note"]


def _stored_order_states(spark: SparkSession, base_dir: str) -> str:
    root = work_dir(spark, "satellite")
    orders = read_table(spark, base_dir, "sdv_orders").withColumnRenamed("gk_pk", "gk")
    load_satellite(spark, root, orders, "gk", "ssn", "created_at", ORDER_ATTRIBUTES, order_rule(spark, base_dir, orders.columns))
    return root


def load_order_satellite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored versions of each order's attributes, from the rows of all sessions that pass the current rule."""
    return read_satellite(spark, _stored_order_states(spark, base_dir), "gk", "ssn", ORDER_ATTRIBUTES)


def order_satellite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, how many orders it delivered, how many versions it opened and how many orders were ambiguous."""
    return satellite_report(spark, _stored_order_states(spark, base_dir), "gk", "ssn", ORDER_ATTRIBUTES)


def load_shop_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of orders to customers and of order lines to orders, as stored or set aside for an unknown end."""
    def hub(name: str, source: int) -> DataFrame:
        return read_table(spark, base_dir, name).where(F.col("src_stm_id") == source)

    orders, customers = hub("hub_order", ORDERS_SOURCE_ID), hub("hub_customer", CUSTOMER_SOURCE_ID)
    loads = [("sdv_orders", "l_order_customer", "gk_customer_id", orders, customers),
             ("sdv_order_lines", "l_order_line_order", "gk_order_key", None, orders)]
    stored = []
    for table, link, gk_to, from_keys, to_keys in loads:
        root = work_dir(spark, link)
        load_links(spark, root, found_links(read_table(spark, base_dir, table), link, "gk_pk", gk_to), from_keys, to_keys)
        stored.append(read_links(spark, root))
    return stored[0].unionByName(stored[1])


# Reference SQL (DuckDB dialect, tables as views under their export names).

_ATTRIBUTES = ", ".join(ORDER_ATTRIBUTES)
_RULE_ROWS = RULE_FILTERED_ORDERS_SQL.replace("ssn = (SELECT max(ssn) FROM sdv_orders) AND ", "")
_ORDER_VERSIONS = f"""
WITH latest AS (
    SELECT DISTINCT gk_pk AS gk, ssn, {_ATTRIBUTES} FROM ({_RULE_ROWS})
    QUALIFY rank() OVER (PARTITION BY gk_pk, ssn ORDER BY created_at DESC NULLS LAST) = 1),
counted AS (SELECT *, count(*) OVER (PARTITION BY gk, ssn) AS n FROM latest),
before AS (
    SELECT *, row_number() OVER w AS place, {", ".join(f"lag({a}) OVER w AS old_{a}" for a in ORDER_ATTRIBUTES)}
    FROM counted WHERE n = 1 WINDOW w AS (PARTITION BY gk ORDER BY ssn)),
opened AS (
    SELECT * FROM before WHERE place = 1 OR {" OR ".join(f"{a} IS DISTINCT FROM old_{a}" for a in ORDER_ATTRIBUTES)}),
versions AS (
    SELECT gk, ssn AS from_ssn, CAST(lead(ssn) OVER (PARTITION BY gk ORDER BY ssn) - 1 AS INTEGER) AS to_ssn, {_ATTRIBUTES} FROM opened)
"""
ORDER_SATELLITE_SQL = f"{_ORDER_VERSIONS} SELECT * FROM versions"
SATELLITE_REPORT_SQL = f"""{_ORDER_VERSIONS}
SELECT ssn, count(DISTINCT gk) AS delivered,
       (SELECT count(*) FROM versions WHERE from_ssn = counted.ssn) AS opened, count(DISTINCT gk) FILTER (n > 1) AS set_aside
FROM counted GROUP BY ssn"""


def _links_sql(table: str, link: str, gk_to: str, lost_from: str, hub: str, source: int) -> str:
    return f"""
SELECT link, gk_from, gk_to, first_ssn,
       CASE WHEN lost_from AND lost_to THEN 'both' WHEN lost_from THEN 'from' WHEN lost_to THEN 'to' END AS missing_end
FROM (SELECT *, {lost_from} AS lost_from, NOT EXISTS (SELECT 1 FROM {hub} h WHERE h.gk = gk_to AND h.src_stm_id = {source}) AS lost_to
      FROM (SELECT '{link}' AS link, gk_pk AS gk_from, {gk_to} AS gk_to, min(ssn) AS first_ssn FROM {table}
            WHERE {gk_to} <> '{ZERO_UUID}' GROUP BY ALL))"""


SHOP_LINKS_SQL = " UNION ALL ".join([
    _links_sql("sdv_orders", "l_order_customer", "gk_customer_id",
               f"NOT EXISTS (SELECT 1 FROM hub_order o WHERE o.gk = gk_from AND o.src_stm_id = {ORDERS_SOURCE_ID})", "hub_customer", CUSTOMER_SOURCE_ID),
    _links_sql("sdv_order_lines", "l_order_line_order", "gk_order_key", "false", "hub_order", ORDERS_SOURCE_ID)])
