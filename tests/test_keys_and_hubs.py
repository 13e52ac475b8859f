import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultweave.functions.keys import composite_key, hash_diff
from vaultweave.operators.hubs import load_own_hub, load_reference_hub, load_routed_hubs
from vaultweave.operators.routes import Route, route_rows
from vaultweave.operators.sessions import parse_session_list, select_sessions

HUB = "bk string, gk string, src_stm_id bigint, upd_dttm timestamp_ntz"
TS = dt.datetime(2026, 10, 1)


def test_reference_hub_keys(spark):
    hub = spark.createDataFrame([("1", "g1", 11, TS), ("2", "g2", 12, TS)], HUB)
    src = spark.createDataFrame(
        [(1, 9, "g9"), (2, 1, "g1"), (2, 1, "gx"), (2, 2, "g2"), (2, 2, "g2"), (2, None, "g0")],
        "ssn int, c bigint, gk_c string")
    got = {(r.bk, r.gk) for r in load_reference_hub(src, hub, "c", 11, TS).collect()}
    # older session skipped, known pair skipped, other gk new, other source new, duplicate once, null -> '-1'
    assert got == {("1", "gx"), ("2", "g2"), ("-1", "g0")}


def test_null_surrogate_matches_null(spark):
    hub = spark.createDataFrame([("7", None, 11, TS)], HUB)
    src = spark.createDataFrame([(1, 7, None), (1, 8, None)], "ssn int, c bigint, gk_c string")
    got = {(r.bk, r.gk) for r in load_reference_hub(src, hub, "c", 11, TS).collect()}
    assert got == {("8", None)}


def test_rerun_after_append_adds_nothing(spark):
    hub = spark.createDataFrame([], HUB)
    src = spark.createDataFrame([(1, 5, "a"), (1, 6, None)], "ssn int, c bigint, gk_c string")
    first = load_reference_hub(src, hub, "c", 11, TS)
    assert load_reference_hub(src, hub.unionByName(first), "c", 11, TS).count() == 0


def test_composite_key_name_order_and_nulls(spark):
    df = spark.createDataFrame([("x", "1"), (None, "1"), ("", "1"), ("x", None), (None, None)], "a string, b string")
    got = [r.k for r in df.select(composite_key(["b", "a"], df).alias("k")).collect()]
    assert got == ["x||1", "||1", "||1", "x||", "-1"]


def test_float_key_is_rejected(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(TypeError):
        composite_key(["x"], df)


def test_hash_vectors(spark):
    cols = [f"c{i}" for i in range(12)]
    df = spark.createDataFrame([tuple([None] * 12)], ", ".join(f"{c} string" for c in cols))
    assert df.select(hash_diff(cols)).first()[0] == "4d3895ea479500518d78d3eb89a7396c"
    pair = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    assert {r[0] for r in pair.select(hash_diff(["x", "y"])).collect()} == {"900150983cd24fb0d6963f7d28e17f72"}


def test_session_list_parsing():
    assert parse_session_list('[{"ssn": 1}, {"ssn": 2, "other": "x"}]') == [1, 2]
    assert parse_session_list("[]") == []
    with pytest.raises(ValueError):
        parse_session_list('[{"ssn": 1}, {"batch": 2}]')


def test_empty_session_list_selects_nothing(spark):
    src = spark.createDataFrame([(1, 5)], "ssn int, c bigint")
    assert select_sessions(src, "[]").count() == 0


def test_latest_session_of_empty_table_loads_nothing(spark):
    hub = spark.createDataFrame([], HUB)
    src = spark.createDataFrame([], "ssn int, c bigint, gk_c string")
    assert load_reference_hub(src, hub, "c", 11, TS).count() == 0


def test_overlapping_routes_feed_both(spark):
    routes = [Route(1, "stg_crm.person", "kind", ("person", "customer"), "rdv.h_pa", 1102),
              Route(2, "stg_crm.company", "kind", ("company", "customer"), "rdv.h_pa", 1103)]
    src = spark.createDataFrame([(1, "customer", 5, "g5"), (1, "Person", 6, "g6"), (1, None, 7, "g7"),
                                 (1, "company", 8, "g8")], "ssn int, kind string, p bigint, gk_p string")
    tagged = route_rows(src, routes)
    assert sorted((r.p, r.route_no) for r in tagged.collect()) == [(5, 1), (5, 2), (8, 2)]
    hub = spark.createDataFrame([("5", "g5", 1103, TS)], HUB)
    got = {(r.src_stm_id, r.bk) for r in load_routed_hubs(src, hub, "p", routes, TS).collect()}
    assert got == {(1102, "5"), (1103, "8")}


def test_own_hub_rule_applies_inside_session(spark):
    src = spark.createDataFrame([(1, 1, "A", "F", "g1"), (2, 2, "B", "F", "g2"), (2, 3, "C", "O", "g3"),
                                 (2, 4, None, None, "g4")],
                                "ssn int, order_no bigint, shop_code string, st string, gk_pk string")
    hub = spark.createDataFrame([], HUB)
    rule = F.expr("true or st = 'F'")
    got = {r.bk for r in load_own_hub(src, hub, ["shop_code", "order_no"], 1001, TS, rule=rule).collect()}
    # an OR rule still cannot reach the older session
    assert got == {"2||B", "3||C", "4||"}
