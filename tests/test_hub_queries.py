import pytest

from tests.helpers import assert_same_rows
from vaultweave.plans import hub_queries as Q

CASES = [
    (Q.latest_session_rows, Q.LATEST_SESSION_ROWS_SQL),
    (Q.selected_session_rows, Q.SELECTED_SESSION_ROWS_SQL),
    (Q.customer_business_keys, Q.CUSTOMER_BUSINESS_KEYS_SQL),
    (Q.order_composite_keys, Q.ORDER_COMPOSITE_KEYS_SQL),
    (Q.load_customer_hub, Q.NEW_CUSTOMER_KEYS_LATEST_SQL),
    (Q.load_customer_hub_sessions, Q.NEW_CUSTOMER_KEYS_REPLAY_SQL),
    (Q.hub_backlog_customer_keys, Q.CUSTOMER_BACKLOG_SQL),
    (Q.session_load_profile, Q.SESSION_PROFILE_SQL),
    (Q.route_order_rows, Q.ROUTED_ORDER_ROWS_SQL),
    (Q.load_party_hubs_routed, Q.NEW_PARTY_KEYS_SQL),
    (Q.rule_filtered_orders, Q.RULE_FILTERED_ORDERS_SQL),
    (Q.load_order_own_hub, Q.NEW_ORDER_KEYS_SQL),
    (Q.load_hubs_for_source, Q.SOURCE_LOAD_LATEST_SQL),
    (Q.load_hubs_for_source_sessions, Q.SOURCE_LOAD_REPLAY_SQL),
    (Q.hub_load_report, Q.SOURCE_LOAD_REPORT_SQL),
    (Q.hub_load_report_sessions, Q.REPLAY_LOAD_REPORT_SQL),
    (Q.hub_identity_violations, Q.HUB_IDENTITY_VIOLATIONS_SQL),
    (Q.hub_key_collisions, Q.HUB_KEY_COLLISIONS_SQL),
    (Q.record_key_collisions, Q.COLLIDING_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same_rows(query(spark, base_dir), sql, base_dir)
