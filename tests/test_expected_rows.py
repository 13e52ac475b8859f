"""Small inputs with their results written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_history_merge import history_rows, staged_rows
from vaultweave.operators import history as H
from vaultweave.operators.graph import reachable, transitive_closure
from vaultweave.operators.hubs import half_matches, load_routed_hubs, new_hub_keys
from vaultweave.operators.kv_json import explode_kv, invalid_documents, json_records
from vaultweave.operators.routes import Route, expand_routes
from vaultweave.operators.xml_text import explode_xml, invalid_xml
from vaultweave.plans.mapping_sync import run_mapping_sync
from vaultweave.sources import history_store

OPEN = dt.date(9999, 12, 31)
DAY = dt.date(2024, 3, 1)


def documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, doc string")


def test_documents_of_any_length_and_with_repeated_fields(spark):
    long = "x" * 30_000_000
    docs = documents(spark, '{"valueList": [{"key": "a", "value": "%s"}]}' % long,
                     '{"valueList": [], "valueList": [{"key": "k", "value": 1, "value": 2}]}')
    rows = explode_kv(docs, "doc").selectExpr("id", "jkey", "length(jvalue) AS n", "left(jvalue, 1) AS first").collect()
    assert sorted(map(tuple, rows)) == [(0, "a", 30_000_000, "x"), (1, "k", 1, "2")]
    assert invalid_documents(docs, "doc", keep=["id"]).count() == 0


@pytest.mark.parametrize("text", ['{"valueList": []} more', "", "[1", '{"valueList": []}, 2', '{"valueList": []}], [1'])
def test_text_that_is_not_one_json_value(spark, text):
    docs = documents(spark, text)
    assert explode_kv(docs, "doc").count() == 0
    assert [r.reason for r in invalid_documents(docs, "doc").collect()] == ["not_json"]


def test_elements_of_xml(spark):
    docs = documents(spark, "<r>a<b>c</b>d</r>", '<?xml version="1.0" encoding="utf-16"?><x:R k="v"> &#233;<!-- no --><![CDATA[<b>]]><e/>\n</x:R>',
                     "<a><b></a>", "", None, "<a/><a/>", "text")
    assert sorted(map(tuple, explode_xml(docs, "doc").drop("doc").collect())) == [
        (0, 1, "r", "ad"), (0, 2, "r/b", "c"), (1, 1, "x:R", " é<b>\n"), (1, 2, "x:R/e", "")]
    assert sorted(r.id for r in invalid_xml(docs, "doc").collect()) == [2, 3, 4, 5, 6]


def test_keys_that_match_by_half(spark):
    keys = "hub string, bk string, gk string"
    incoming = spark.createDataFrame([("h", "1", "a"), ("h", "1", "a"), ("h", "2", "b"), ("h", "3", None), ("i", "1", "z")], keys)
    stored = spark.createDataFrame([("h", "1", "a"), ("h", "1", "x"), ("h", "9", "b"), ("h", "3", "c"), ("h", "2", None)], keys)
    found = half_matches(incoming, stored, ["hub"]).select("new_bk", "new_gk", "bk", "gk").collect()
    assert sorted(map(tuple, found)) == [("1", "a", "1", "x"), ("2", "b", "9", "b")]


def test_malformed_lists_are_errors(spark):
    refs = spark.createDataFrame([(1, "t", "c", '[{"tbl_nm": "x"')], "src_stm_id int, table_name_stg string, column_name_stg string, ref_to_stg string")
    with pytest.raises(Exception, match="malformed JSON list"):
        expand_routes(refs).collect()
    with pytest.raises(Exception, match="malformed JSON list"):
        json_records(documents(spark, '[{"a": '), "doc", "a int").collect()


def test_many_surrogates_of_one_key(spark):
    pairs = spark.range(30_000).selectExpr("'-1' AS bk", "cast(id AS string) AS gk", "7L AS src_stm_id")
    null = spark.createDataFrame([("-1", None, 7), ("-1", None, 8)], "bk string, gk string, src_stm_id long")
    fresh = new_hub_keys(pairs.union(null), pairs.where("gk % 3 > 0").union(null.where("src_stm_id = 7")))
    assert [tuple(r) for r in fresh.where("gk IS NULL").select("bk", "gk", "src_stm_id").collect()] == [("-1", None, 8)]
    assert fresh.where("gk IS NOT NULL").count() == 10_000


def test_routes_to_two_hubs(spark):
    rows = spark.createDataFrame([(1, "p", 5, "g5"), (1, "c", 6, "g6")], "ssn int, kind string, id long, gk_id string")
    hub = "bk string, gk string, src_stm_id long, upd_dttm timestamp_ntz"
    routes = [Route(1, "stg_a.p", "kind", ("p",), "rdv.h_p", 11), Route(2, "stg_a.c", "kind", ("c",), "rdv.h_c", 12)]
    hubs = {"rdv.h_p": spark.createDataFrame([("6", "g6", 12, None)], hub), "rdv.h_c": spark.createDataFrame([("6", "g6", 12, None)], hub)}
    assert [(r.hub, r.bk, r.src_stm_id) for r in load_routed_hubs(rows, hubs, "id", routes, "2024-03-01").collect()] == [("rdv.h_p", "5", 11)]


def test_only_the_staged_source_can_miss_keys(spark):
    history = history_rows(spark, [("a", "v", dt.date(2024, 1, 1), OPEN, "stg_x"), ("b", "v", dt.date(2024, 1, 1), OPEN, "stg_x"),
                                   ("c", "v", dt.date(2024, 1, 1), OPEN, "stg_other")])
    staged = staged_rows(spark, [("a", "v", 0)])
    assert [(r.column_name_stg, r.end_dt) for r in H.close_missing(history, staged, DAY).collect()] == [("b", dt.date(2024, 2, 29))]
    with pytest.raises(ValueError, match="empty"):
        H.close_missing(history, staged.limit(0), DAY)


def test_merge_before_later_versions(spark):
    history = history_rows(spark, [("a", "v", dt.date(2024, 3, 2), OPEN, "stg_x"), ("b", "v", DAY, OPEN, "stg_x"), ("c", "v", None, OPEN, "stg_x")])
    staged = staged_rows(spark, [("a", "w", 0), ("a", "w", 0), ("b", "w", 0), ("c", "w", 0)])
    found = H.backdated_conflicts(history, staged, DAY).collect()
    assert [(r.column_name_stg, r.latest_eff_dt, r.n_later) for r in found] == [("a", dt.date(2024, 3, 2), 1)]


def test_exact_comparison_sees_what_the_hash_hides(spark):
    start = dt.date(2024, 1, 1)
    history = history_rows(spark, [(k, v, start, OPEN, "stg_x") for k, v in (("a", "ab"), ("b", None), ("c", None), ("d", "w"))])
    history = history.withColumn("key_type_src", F.when(F.col("column_name_stg") == "a", "c"))
    staged = staged_rows(spark, [("a", "a", 0), ("b", "-1", 0), ("c", None, 0), ("d", "v", 0)])
    staged = staged.withColumn("key_type_src", F.when(F.col("column_name_stg") == "a", "bc"))
    tracked = ["algorithm", "key_type_src"]
    for exact, changed in ((False, {"d"}), (True, {"a", "b", "d"})):
        found = H.classify_changes(history, staged, DAY, "stg_x", tracked=tracked, exact=exact).collect()
        assert {r.column_name_stg for r in found if r.change == "changed"} == changed and len(found) == 4


def test_a_merge_writes_only_the_sources_it_changes(spark, scratch_dir):
    start = dt.date(2024, 1, 1)
    history = history_rows(spark, [("b", "v1", start, OPEN, "stg_x"), ("o", "v1", start, OPEN, "stg_other"), ("n", "v1", start, OPEN, None),
                                   ("e", "v1", start, OPEN, ""), ("i", "v1", OPEN, start, "stg_bad"), ("k", "v1", start, OPEN, "stg_bad")])
    registry = spark.createDataFrame([(100, None, "x"), (101, 100, "t")], "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    root = f"{scratch_dir}/parts"
    history_store.initialise(spark, root, {"history": history, "staged": staged_rows(spark, [("b", "v2", 0)])})
    run_mapping_sync(spark, root, registry, DAY)
    rows = history_store.read_current(spark, root, "history").select("schema_stg", "column_name_stg", "algorithm", "end_dt").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("stg_x", "b", "v1", dt.date(2024, 2, 29)), ("stg_x", "b", "v2", OPEN), ("stg_other", "o", "v1", OPEN), (None, "n", "v1", OPEN),
        ("", "e", "v1", OPEN), ("stg_bad", "k", "v1", OPEN)], key=str)
    files = [f.rpartition("/history/")[0].rpartition("/")[2][:7] for f in history_store.read_current(spark, root, "history").inputFiles()]
    assert files.count("v000001") == 3 and set(files) == {"v000001", "v000002"}


def test_second_writer_fails_and_harms_nothing(spark, scratch_dir):
    root = f"{scratch_dir}/store"
    history_store.initialise(spark, root, {"t": spark.range(1)})
    assert history_store.publish(spark, root, {"t": spark.range(2)}, after=1) == 2
    with pytest.raises(FileExistsError):
        history_store.publish(spark, root, {"t": spark.range(3)}, after=1)
    with pytest.raises(FileExistsError):
        history_store.initialise(spark, root, {"t": spark.range(3)})
    assert history_store.read_current(spark, root, "t").count() == 2


def test_walk_and_closure_agree_on_cycles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3), (3, 4), (9, 4), (1, 2), (None, 5)], "member long, roleid long")
    assert {r.node: r.hops for r in reachable(edges, [1, 7]).collect()} == {1: 0, 7: 0, 2: 1, 3: 2, 4: 3}
    closure = {(r.start, r.node): r.hops for r in transitive_closure(edges).collect()}
    assert closure == {(1, 2): 1, (1, 3): 2, (1, 1): 3, (1, 4): 3, (2, 3): 1, (2, 1): 2, (2, 4): 2, (2, 2): 3,
                       (3, 1): 1, (3, 3): 1, (3, 4): 1, (3, 2): 2, (9, 4): 1}
