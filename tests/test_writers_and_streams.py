import pytest
import datetime as dt
import os

from pyspark.sql import functions as F

from vaultweave.operators.hubs import load_reference_hub
from vaultweave.plans.hub_load import load_report, plan_hub_load, run_hub_load
from vaultweave.sources.hub_store import append_hub, create_hub_store, read_hub
from vaultweave.sources.tables import Catalog, read_table
from vaultweave.streaming.hub_stream import append_batch, start_hub_stream
from vaultweave.streaming.kv_stream import read_sink, start_kv_stream, write_batch

HUB = "bk string, gk string, src_stm_id bigint, upd_dttm timestamp_ntz"
TS = dt.datetime(2026, 10, 1)
ORDERS = "ssn int, customer_id bigint, gk_customer_id string"


def test_append_partitions_and_rerun(spark, scratch_dir):
    path = f"{scratch_dir}/hub"
    create_hub_store(spark.createDataFrame([("1", "g1", 11, TS), ("1", "g1", 11, TS)], HUB), path)
    src = spark.createDataFrame([(1, 1, "g1"), (1, 2, "g2"), (1, None, None)], ORDERS)
    load = lambda: load_reference_hub(src, read_hub(spark, path), "customer_id", 11, TS, gk_column="gk_customer_id")
    assert append_hub(load(), path) == 2
    assert append_hub(load(), path) == 0
    stored = sorted((r.bk, r.gk) for r in read_hub(spark, path).collect())
    assert stored == [("-1", None), ("1", "g1"), ("1", "g1"), ("2", "g2")]
    assert os.path.isdir(f"{path}/src_stm_id=11")


def test_stopped_source_load_resumes_without_duplicates(spark, base_dir, scratch_dir):
    if not base_dir.endswith("sf0.001"):
        pytest.skip("this data has nothing for it")
    paths = {}
    for hub, table in (("rdv.h_cu", "hub_customer"), ("rdv.h_pa", "hub_party"), ("rdv.h_or", "hub_order")):
        paths[hub] = f"{scratch_dir}/{table}"
        create_hub_store(read_table(spark, base_dir, table), paths[hub])

    def plan(ts):
        c = Catalog(spark, base_dir)
        for hub, p in paths.items():
            c.register(hub, read_hub(spark, p))
        return plan_hub_load(c, 1001, dt.date(2026, 10, 1), ts, keyed_table="sdv_shop.orders")

    full = {(r.hub, r.src_stm_id, r.bk, r.gk) for r in plan(TS).rows.collect()}
    first = plan(TS)
    partial = first.rows.where((F.col("hub") == "rdv.h_cu") & (F.xxhash64("bk") % 2 == 0)).drop("hub")
    done = append_hub(partial, paths["rdv.h_cu"])
    report = {(r.hub, r.src_stm_id): r.inserted for r in run_hub_load(plan(TS), spark, paths).collect()}
    assert sum(report.values()) + done == len(full)
    again = plan(TS)
    assert again.rows.count() == 0
    assert {r.inserted for r in load_report(again, spark).collect()} == {0}


def test_stream_batch_replay_appends_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/hub"
    batch = spark.createDataFrame([(1, 5, "g5"), (1, 5, "g5"), (2, 6, None)], ORDERS)
    assert append_batch(batch, 0, path, "customer_id", 11) == 2
    assert append_batch(batch, 0, path, "customer_id", 11) == 0


def test_stream_batch_into_bucketed_table(spark, scratch_dir):
    create_hub_store(spark.createDataFrame([("5", "g5", 11, TS)], HUB), f"{scratch_dir}/hub", table="hub_stream_t",
                     buckets=4)
    try:
        batch = spark.createDataFrame([(1, 5, "g5"), (1, 7, "g7")], ORDERS)
        assert append_batch(batch, 0, None, "customer_id", 11, hub_table="hub_stream_t") == 1
        assert append_batch(batch, 0, None, "customer_id", 11, hub_table="hub_stream_t") == 0
    finally:
        spark.sql("DROP TABLE IF EXISTS hub_stream_t")


def test_hub_stream_restarts_from_checkpoint(spark, scratch_dir):
    incoming, hub, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/hub", f"{scratch_dir}/ckpt"
    create_hub_store(spark.createDataFrame([("1", "g1", 11, TS)], HUB), hub)
    schema = read_table.__globals__["schema_of"]("sdv_orders")
    rows = lambda ids: spark.createDataFrame(
        [(i % 3, 1000 + i, None, i, f"g{i}", None, None, None, None, None, None, None, None, f"pk{i}") for i in ids],
        schema)
    rows(range(1, 4)).write.parquet(f"{incoming}/a")
    start_hub_stream(spark, f"{incoming}/*", hub, ckpt, "customer_id", 11, max_files_per_trigger=1).awaitTermination()
    rows(range(3, 7)).write.parquet(f"{incoming}/b")
    start_hub_stream(spark, f"{incoming}/*", hub, ckpt, "customer_id", 11, max_files_per_trigger=1).awaitTermination()
    stored = sorted(r.bk for r in read_hub(spark, hub).collect())
    assert stored == ["1", "2", "3", "4", "5", "6"]


def test_kv_stream_once_per_row(spark, scratch_dir):
    incoming, sink, bad, ckpt = (f"{scratch_dir}/in", f"{scratch_dir}/flat", f"{scratch_dir}/bad",
                                 f"{scratch_dir}/ckpt")
    # Made-up request documents for the test.
    docs = spark.createDataFrame([(1, 10, '{"valueList": [{"key": "a", "value": "x"}, {"key": "b"}]}'),
                                  (2, None, "not json"), (3, 30, '{"valueList": []}')],
                                 "request_history_gid bigint, object_ref_id bigint, properties string")
    docs.where("request_history_gid < 3").write.parquet(f"{incoming}/a")
    start_kv_stream(spark, f"{incoming}/*", sink, bad, ckpt).awaitTermination()
    docs.where("request_history_gid = 3").write.parquet(f"{incoming}/b")
    start_kv_stream(spark, f"{incoming}/*", sink, bad, ckpt).awaitTermination()
    schema = "request_history_gid BIGINT, object_ref_id BIGINT, properties STRING, jkey STRING, jvalue STRING"
    assert sorted((r.jkey, r.jvalue) for r in read_sink(spark, sink, schema).collect()) == [("a", "x"), ("b", None)]
    # A replayed batch rewrites its own folder instead of adding rows.
    [query_id] = {r.query_id for r in spark.read.parquet(sink).select("query_id").collect()}
    write_batch(docs.where("request_history_gid < 3"), 0, sink, bad, query_id=query_id)
    assert read_sink(spark, sink, schema).count() == 2
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["not_json"]


def test_source_load_into_bucketed_tables(spark, base_dir, scratch_dir):
    if not base_dir.endswith("sf0.001"):
        pytest.skip("this data has nothing for it")
    tables = {}
    for hub, table in (("rdv.h_cu", "hub_customer"), ("rdv.h_pa", "hub_party"), ("rdv.h_or", "hub_order")):
        name = f"{table}_bucketed_job"
        create_hub_store(read_table(spark, base_dir, table), f"{scratch_dir}/{table}", table=name, buckets=4)
        tables[hub] = name
    try:
        def plan(ts):
            c = Catalog(spark, base_dir)
            for hub, name in tables.items():
                c.register(hub, spark.table(name).select("bk", "gk", "src_stm_id", "upd_dttm"))
            return plan_hub_load(c, 1001, dt.date(2026, 10, 1), ts, keyed_table="sdv_shop.orders")

        expected = plan(TS).rows.count()
        report = run_hub_load(plan(TS), spark, hub_tables=tables, analyze=True)
        assert sum(r.inserted for r in report.collect()) == expected
        spark.catalog.refreshTable(tables["rdv.h_cu"])
        assert plan(TS).rows.count() == 0
    finally:
        for name in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_read_source_and_load_hubs(spark, base_dir, scratch_dir):
    from vaultweave.plans.hub_load import load_hubs, read_source

    if not base_dir.endswith("sf0.001"):
        pytest.skip("this data has nothing for it")
    catalog = Catalog(spark, base_dir)
    assert "gk_pk" in read_source(catalog, 1001, dt.date(2026, 10, 1)).columns
    rows = load_hubs(catalog, 1001, dt.date(2026, 10, 1), TS, keyed_table="sdv_shop.orders")
    assert set(rows.columns) == {"hub", "bk", "gk", "src_stm_id", "upd_dttm"}
    paths = {}
    for hub, table in (("rdv.h_cu", "hub_customer"), ("rdv.h_pa", "hub_party"), ("rdv.h_or", "hub_order")):
        paths[hub] = f"{scratch_dir}/{table}"
        create_hub_store(read_table(spark, base_dir, table), paths[hub])
        catalog.register(hub, read_hub(spark, paths[hub]))
    report = load_hubs(catalog, 1001, dt.date(2026, 10, 1), TS, keyed_table="sdv_shop.orders", hub_paths=paths)
    assert sum(r.inserted for r in report.collect()) == rows.count()


def test_two_keyed_tables_need_an_explicit_choice(spark, data_root):
    import pytest

    from vaultweave.plans.hub_load import load_hubs

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("this data has nothing for it")
    with pytest.raises(ValueError, match="keyed table of source 1001"):
        load_hubs(Catalog(spark, odd), 1001, dt.date(2026, 10, 1), TS)
    rows = load_hubs(Catalog(spark, odd), 1001, dt.date(2026, 10, 1), TS, keyed_table="sdv_shop.orders")
    assert set(rows.columns) == {"hub", "bk", "gk", "src_stm_id", "upd_dttm"}
