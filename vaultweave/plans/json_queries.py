"""Flattening queries over the request history documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.operators import kv_json as K
from vaultweave.operators.json_structure import document_structure
from vaultweave.operators.xml_text import explode_xml, invalid_xml
from vaultweave.sources.tables import read_table

REQUEST_COLUMNS = ["request_history_gid", "object_ref_id", "properties"]


def _requests(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "request_history")


def explode_request_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of each request document's valueList."""
    return K.explode_kv(_requests(spark, base_dir), "properties")


def explode_request_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/value rows held in the 'message' entries of each document."""
    return K.explode_nested_kv(explode_request_properties(spark, base_dir))


def invalid_message_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of 'message' entries that are not JSON arrays."""
    return K.invalid_nested(explode_request_properties(spark, base_dir))


def search_answer_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose key contains 'ANSWER', with the value's length."""
    return K.search_kv(explode_request_properties(spark, base_dir))


def _answers(spark, base_dir) -> DataFrame:
    return search_answer_values(spark, base_dir).select("request_history_gid", "object_ref_id", "jkey", "jvalue")


def explode_answer_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per XML element of the request answers."""
    return explode_xml(_answers(spark, base_dir), "jvalue").drop("jvalue")


def invalid_answer_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the request answers that are not well-formed XML."""
    return invalid_xml(_answers(spark, base_dir), "jvalue")


def request_document_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths and value types of the request documents, with their counts."""
    return document_structure(_requests(spark, base_dir), "properties")


def invalid_request_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that are not key/value lists, with the reason."""
    return K.invalid_documents(_requests(spark, base_dir), "properties",
                               keep=("request_history_gid", "object_ref_id"))


# Reference SQL (DuckDB dialect, tables as views under their export names).
# Non-string JSON values come back as JSON text; equal JSON values count as equal.

_VALID_DOCS = ("(SELECT request_history_gid, object_ref_id, properties, "
               "CASE WHEN json_valid(properties) THEN properties END AS p FROM request_history)")
FLATTENED_PROPERTIES_SQL = (
    "SELECT request_history_gid, object_ref_id, properties, e->>'key' AS jkey, e->>'value' AS jvalue "
    "FROM (SELECT *, unnest(CAST(json_extract(lst, '$') AS JSON[])) AS e FROM "
    f"(SELECT *, CASE WHEN json_type(p, '$.valueList') = 'ARRAY' THEN json_extract(p, '$.valueList') END AS lst "
    f"FROM {_VALID_DOCS}) WHERE lst IS NOT NULL)")
FLATTENED_MESSAGES_SQL = (
    "SELECT request_history_gid, object_ref_id, properties, jkey, jvalue, m->>'key' AS msg_key, "
    "m->>'value' AS msg_value FROM (SELECT *, unnest(CAST(json_extract(arr, '$') AS JSON[])) AS m FROM "
    "(SELECT *, CASE WHEN json_valid(jvalue) AND json_type(CASE WHEN json_valid(jvalue) THEN jvalue END) = 'ARRAY' "
    f"THEN jvalue END AS arr FROM ({FLATTENED_PROPERTIES_SQL}) WHERE jkey = 'message') WHERE arr IS NOT NULL)")
ANSWER_VALUES_SQL = (f"SELECT *, CAST(length(jvalue) AS INTEGER) AS jvalue_length "
                     f"FROM ({FLATTENED_PROPERTIES_SQL}) WHERE jkey LIKE '%ANSWER%'")
INVALID_DOCUMENTS_SQL = (
    "SELECT request_history_gid, object_ref_id, reason FROM (SELECT *, CASE "
    "WHEN properties IS NULL THEN 'null' WHEN p IS NULL THEN 'not_json' "
    "WHEN json_type(p) <> 'OBJECT' OR json_type(p, '$.valueList') IS NULL "
    "OR json_type(p, '$.valueList') = 'NULL' THEN 'no_value_list' "
    "WHEN json_type(p, '$.valueList') <> 'ARRAY' THEN 'value_list_not_array' END AS reason "
    f"FROM {_VALID_DOCS}) WHERE reason IS NOT NULL")
INVALID_MESSAGES_SQL = (
    "SELECT request_history_gid, reason FROM (SELECT request_history_gid, CASE WHEN jvalue IS NULL THEN 'null' "
    "WHEN NOT json_valid(jvalue) THEN 'not_json' "
    "WHEN json_type(CASE WHEN json_valid(jvalue) THEN jvalue END) <> 'ARRAY' THEN 'not_array' END AS reason "
    f"FROM ({FLATTENED_PROPERTIES_SQL}) WHERE jkey = 'message') WHERE reason IS NOT NULL")
