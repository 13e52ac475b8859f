"""Physical-plan checks: filters reach the scan, hub loads shuffle once per side."""

import re

import pytest

from vaultweave.plans import history_queries, hub_queries, json_queries

NEVER = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_hub_load_prunes_and_dedups_before_shuffling(spark, data_root, no_broadcast):
    base = f"{data_root}/sf0.001"
    plan = plan_of(hub_queries.load_customer_hub(spark, base))
    assert "PushedFilters: [IsNotNull(ssn), EqualTo(ssn," in plan
    assert "EqualTo(src_stm_id,1101)" in plan
    assert "ReadSchema: struct<ssn:int,customer_id:bigint,gk_customer_id:string>" in plan
    # Keys: deduplicated, moved to the hub's (bk, gk), then to bk for its rows without a surrogate. Hub: each part once.
    assert plan.count("Exchange hashpartitioning") == 5
    assert "LeftAnti" not in plan and "SortMergeJoin [bk" in plan
    # a partial aggregate runs between the scan and the dedup shuffle (map-side combine)
    dedup = re.search(r"Exchange hashpartitioning\(bk#\d+, gk_v", plan).start()
    assert plan.index("HashAggregate", dedup) < plan.index("FileScan", dedup)


def test_bucketed_hub_is_not_shuffled(spark, data_root, scratch_dir, no_broadcast):
    from vaultweave.operators.hubs import load_reference_hub
    from vaultweave.sources.hub_store import create_hub_store
    from vaultweave.sources.tables import read_table

    base = f"{data_root}/sf0.001"
    create_hub_store(read_table(spark, base, "hub_customer"), f"{scratch_dir}/hub", table="hub_bucketed_test",
                     buckets=8)
    try:
        hub = spark.table("hub_bucketed_test")
        rows = load_reference_hub(read_table(spark, base, "sdv_orders"), hub, "customer_id", 1101, "2026-10-01")
        plan = plan_of(rows)
        assert "Bucketed: true" in plan
        # One fewer than for a plain hub: its rows stay where they are.
        assert plan.count("Exchange hashpartitioning") == 4
        plain = load_reference_hub(read_table(spark, base, "sdv_orders"), read_table(spark, base, "hub_customer"),
                                   "customer_id", 1101, "2026-10-01")
        assert sorted(map(str, rows.collect())) == sorted(map(str, plain.collect()))
    finally:
        spark.sql("DROP TABLE IF EXISTS hub_bucketed_test")


def test_source_load_matches_stored_keys(spark, data_root, no_broadcast):
    plan = plan_of(hub_queries.load_hubs_for_source(spark, f"{data_root}/sf0.001"))
    # The batch has been read and its keys stored before the three hubs are matched.
    assert "sdv_orders.parquet" not in plan
    assert plan.count("SortMergeJoin [bk") == 6


@pytest.mark.parametrize("query", [hub_queries.load_hubs_for_source, history_queries.sync_mappings,
                                   history_queries.scd2_merge_delta, json_queries.explode_request_messages])
def test_no_cartesian_or_python(spark, data_root, query):
    plan = plan_of(query(spark, f"{data_root}/sf0.001"))
    assert not [n for n in NEVER if n in plan]


def test_flatten_needs_no_shuffle(spark, data_root):
    plan = plan_of(json_queries.explode_request_messages(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan
