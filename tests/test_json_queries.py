import pytest

from tests.helpers import assert_same_rows
from vaultweave.plans import json_queries as Q

CASES = [
    (Q.explode_request_properties, Q.FLATTENED_PROPERTIES_SQL),
    (Q.explode_request_messages, Q.FLATTENED_MESSAGES_SQL),
    (Q.search_answer_values, Q.ANSWER_VALUES_SQL),
    (Q.invalid_request_documents, Q.INVALID_DOCUMENTS_SQL),
    (Q.invalid_message_values, Q.INVALID_MESSAGES_SQL),
]
JSON_TEXT = ("jvalue", "msg_value", "msg_key", "jkey")


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same_rows(query(spark, base_dir), sql, base_dir, json_columns=JSON_TEXT)
