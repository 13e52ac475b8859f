"""Declared layouts of the warehouse tables and schema-on-read loading.

Every table is read with its declared schema rather than an inferred one, so
a file with a drifting type fails loudly instead of changing key text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAPPING_KEYS = ["schema_stg", "table_name_stg", "column_name_stg",
                "table_name_rdv", "column_name_rdv"]

# Tracked mapping columns in the order the change hash concatenates them.
MAPPING_TRACKED = ["schema_rdv", "table_comment_stg", "column_comment_stg",
                   "datatype_stg", "algorithm", "column_comment_rdv",
                   "datatype_rdv", "key_type_src", "ref_to_hub", "ref_to_stg",
                   "datatype_stg_transform", "table_comment_rdv"]

_MAPPING_DDL = (
    "schema_stg STRING, table_name_stg STRING, table_comment_stg STRING, "
    "column_name_stg STRING, column_comment_stg STRING, datatype_stg STRING, "
    "algorithm STRING, schema_rdv STRING, table_name_rdv STRING, "
    "column_name_rdv STRING, column_comment_rdv STRING, datatype_rdv STRING, "
    "key_type_src STRING, ref_to_hub STRING, ref_to_stg STRING, "
    "src_stm_id BIGINT, eff_dt DATE, end_dt DATE, "
    "datatype_stg_transform STRING, upd_user STRING, table_comment_rdv STRING")

_STAGED_DDL = (
    "schema_stg STRING, table_name_stg STRING, table_comment_stg STRING, "
    "column_name_stg STRING, column_comment_stg STRING, datatype_stg STRING, "
    "algorithm STRING, schema_rdv STRING, table_name_rdv STRING, "
    "column_name_rdv STRING, column_comment_rdv STRING, datatype_rdv STRING, "
    "key_type_src STRING, ref_to_hub STRING, ref_to_stg STRING, "
    "datatype_stg_transform STRING, upd_user STRING, table_comment_rdv STRING, "
    "apply_f INT")

_HUB_DDL = "bk STRING, gk STRING, src_stm_id BIGINT, upd_dttm TIMESTAMP_NTZ"

SCHEMAS: dict[str, str] = {
    "sdv_orders": (
        "ssn INT, order_no BIGINT, shop_code STRING, customer_id BIGINT, "
        "gk_customer_id STRING, payer_kind STRING, payer_id BIGINT, "
        "gk_payer_id STRING, order_status STRING, order_priority STRING, "
        "total_amount DECIMAL(18,2), created_at TIMESTAMP_NTZ, note STRING, "
        "gk_pk STRING"),
    "sdv_order_lines": (
        "ssn INT, order_no BIGINT, line_no BIGINT, order_key STRING, "
        "gk_order_key STRING, recipient_id BIGINT, gk_recipient_id STRING, "
        "seller_kind STRING, seller_id BIGINT, gk_seller_id STRING, qty INT, "
        "unit_price DECIMAL(18,2), item STRING, gk_pk STRING"),
    "hub_customer": _HUB_DDL,
    "hub_party": _HUB_DDL,
    "hub_order": _HUB_DDL,
    "src_registry": (
        "src_stm_id BIGINT, prn_src_stm_id BIGINT, nm STRING, load_mode INT, "
        "eff_dt DATE, end_dt DATE, upd_dttm TIMESTAMP_NTZ, load_mode_trgt INT, "
        "src_jetlag INT"),
    "s2t_mapping": _MAPPING_DDL,
    "s2t_staged": _STAGED_DDL,
    "s2t_staged_shop": _STAGED_DDL,
    "s2t_rules": (
        "schema_stg STRING, table_name_stg STRING, schema_rdv STRING, "
        "table_name_rdv STRING, where_json STRING, src_stm_id BIGINT, "
        "eff_dt DATE, end_dt DATE, is_distinct INT, upd_user STRING, "
        "stm_ext_upload STRING"),
    "catalog_columns": (
        "table_schema STRING, table_name STRING, column_name STRING, "
        "ordinal_position INT, data_type STRING, table_owner BIGINT"),
    "request_history": (
        "request_history_gid BIGINT, object_ref_id BIGINT, properties STRING"),
    "persons": "name STRING, age INT, gender INT",
    "role_members": "member BIGINT, roleid BIGINT, admin_option BOOLEAN",
}

# Warehouse names of the exported tables: keyed sources, hubs and control
# tables, as the loaders refer to them.
WAREHOUSE_NAMES: dict[str, str] = {
    "sdv_shop.orders": "sdv_orders",
    "sdv_shop.order_line": "sdv_order_lines",
    "rdv.h_cu": "hub_customer",
    "rdv.h_pa": "hub_party",
    "rdv.h_or": "hub_order",
    "prm_src_stm": "src_registry",
    "prm_s2t_rdv": "s2t_mapping",
    "prm_s2t_rdv_rule": "s2t_rules",
    "information_schema.columns": "catalog_columns",
}

# Hub tables by warehouse name, in the order reports list them.
HUB_TABLES = {"rdv.h_cu": "hub_customer", "rdv.h_pa": "hub_party",
              "rdv.h_or": "hub_order"}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


class Catalog:
    """Name-to-table lookup over a warehouse export directory.

    Accepts both export names (``sdv_orders``) and warehouse names
    (``sdv_shop.orders``); DataFrames registered with :meth:`register` take
    precedence, which is how a job is pointed at a staged copy of a table. Other
    names are looked up in the session's own catalog first.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 names: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.names = dict(WAREHOUSE_NAMES if names is None else names)
        self._frames: dict[str, DataFrame] = {}

    def register(self, name: str, df: DataFrame) -> "Catalog":
        self._frames[self.names.get(name, name)] = df
        return self

    def export_name(self, name: str) -> str:
        return self.names.get(name, name)

    def table(self, name: str) -> DataFrame:
        export = self.export_name(name)
        if export in self._frames:
            return self._frames[export]
        if export not in SCHEMAS and self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        if self.base_dir is None:
            raise KeyError(f"table {name!r} is not registered")
        return read_table(self.spark, self.base_dir, export)
