"""Laws of the loaders, checked on the exported tables."""

import pytest
import datetime as dt

from pyspark.sql import functions as F

from vaultweave.operators import history as H
from vaultweave.operators.hubs import load_reference_hub
from vaultweave.sources.tables import read_table

TS = dt.datetime(2026, 10, 1)
AS_OF = dt.date(2026, 10, 1)


def _pairs(df):
    return {(r.bk, r.gk) for r in df.collect()}


def test_sessions_together_equal_sessions_one_by_one(spark, base_dir):
    orders = read_table(spark, base_dir, "sdv_orders")
    hub = read_table(spark, base_dir, "hub_customer")
    together = load_reference_hub(orders, hub, "customer_id", 1101, TS, sessions="[45, 46]")
    first = load_reference_hub(orders, hub, "customer_id", 1101, TS, sessions="[45]")
    second = load_reference_hub(orders, hub.unionByName(first), "customer_id", 1101, TS, sessions="[46]")
    assert _pairs(together) == _pairs(first) | _pairs(second)
    assert not (_pairs(first) & _pairs(second))


def test_merge_adds_no_overlap_and_is_a_fixed_point(spark, base_dir):
    staged = read_table(spark, base_dir, "s2t_staged")
    if H.check_single_source(staged).first().status != "ok":
        pytest.skip("this data has nothing for it")
    history = read_table(spark, base_dir, "s2t_mapping")
    registry = read_table(spark, base_dir, "src_registry")
    result = H.merge_history(history, staged, registry, AS_OF)

    def overlapping(df):
        counts = H.current_version_counts(df, AS_OF).where(F.col("n_current") >= 2)
        return {tuple(r)[:5] for r in counts.collect()}

    assert overlapping(result.next_history) <= overlapping(history)
    again = H.merge_history(result.next_history, result.staged, registry, AS_OF)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(again.next_history) == key(result.next_history)
    assert again.report.first().inserted == 0 and again.report.first().updated == 0


def test_source_load_does_not_depend_on_session_split(spark, base_dir):
    from vaultweave.plans.hub_load import load_hubs
    from vaultweave.sources.tables import HUB_TABLES, Catalog

    def load(sessions, extra=None):
        catalog = Catalog(spark, base_dir)
        if extra is not None:
            for hub, table in HUB_TABLES.items():
                added = extra.where(F.col("hub") == hub).drop("hub")
                catalog.register(hub, read_table(spark, base_dir, table).unionByName(added))
        return load_hubs(catalog, 1001, AS_OF, TS, sessions=sessions, keyed_table="sdv_shop.orders")

    ids = lambda df: {(r.hub, r.src_stm_id, r.bk, r.gk) for r in df.collect()}
    together = ids(load("[45, 46]"))
    first = load("[45]")
    second = load("[46]", extra=first)
    assert together == ids(first) | ids(second)
