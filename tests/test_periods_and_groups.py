"""Validity periods, cycles, key groups and closures: small inputs with their results written out, and comparisons with SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from vaultweave.operators.clusters import ZERO_UUID, master_keys
from vaultweave.operators.cycles import cycle_groups
from vaultweave.operators.graph import transitive_closure
from vaultweave.operators.periods import join_valid, overlap_periods
from vaultweave.plans import graph_queries, history_queries, hub_queries
from vaultweave.plans.role_closure import change_role_closure, read_role_closure, store_role_closure
from vaultweave.sources import history_store

CASES = [
    (history_queries.mapping_overlap_periods, history_queries.OVERLAP_PERIODS_SQL),
    (history_queries.order_mapping_versions, history_queries.ORDER_VERSIONS_SQL),
    (graph_queries.role_cycle_groups, graph_queries.ROLE_CYCLES_SQL),
    (hub_queries.hub_master_keys, hub_queries.MASTER_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same_rows(query(spark, base_dir), sql, base_dir)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_runs_of_overlapping_versions(spark):
    versions = [
        ("a", "2024-01-01", "2024-01-10"), ("a", "2024-01-05", "2024-01-20"), ("a", "2024-01-08", "9999-12-31"),   # three at once, then two
        ("a", "2024-01-21", "2024-01-21"), ("a", "2024-02-01", "9999-12-31"),                                       # follows at once; then a gap
        (None, "2024-01-01", "2024-01-02"), (None, "2024-01-02", "2024-01-03"), ("b", "2024-01-01", "2024-01-01"), ("b", "2024-01-02", None),
        ("c", "2024-01-09", "2024-01-01"), ("c", "2024-01-01", "2024-01-09"), ("d", "2024-05-05", "2024-05-05"), ("d", "2024-05-05", "2024-05-05"),
    ]
    table = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in versions], "k string, eff_dt date, end_dt date")
    found = {(r.k, str(r.from_dt), str(r.to_dt), r.max_versions) for r in overlap_periods(table, ["k"]).collect()}
    assert found == {("a", "2024-01-05", "2024-01-21", 3), ("a", "2024-02-01", "9999-12-31", 2), (None, "2024-01-02", "2024-01-02", 2),
                     ("d", "2024-05-05", "2024-05-05", 2)}


def test_versions_valid_on_a_rows_own_day(spark):
    rows = spark.createDataFrame([(1, day("2023-12-31")), (2, day("2024-01-01")), (2, day("2024-01-01")), (3, None), (4, day("1990-05-05"))], "id int, at date")
    versions = spark.createDataFrame([("old", day("2001-01-01"), day("2023-12-31")), ("new", day("2024-01-01"), day("9999-12-31")), ("never", None, day("9999-12-31")),
                                      ("turned", day("2024-01-02"), day("2023-12-30"))], "v string, eff_dt date, end_dt date")
    for bins in (1, 64, 100_000):
        assert sorted((r.id, r.v) for r in join_valid(rows, versions, F.col("at"), bins=bins).collect()) == [(1, "old"), (2, "new"), (2, "new")]
    assert join_valid(rows.limit(0), versions, F.col("at")).count() == 0


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "member long, roleid long")


def test_groups_of_cycles(spark):
    chain = [(n, n + 1) for n in range(100, 112)]
    pairs = [(1, 2), (2, 3), (3, 1), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (6, 7), (5, 6), (9, 1), (4, 4), (8, None), *chain]
    found = {tuple(r) for r in cycle_groups(edges_of(spark, pairs)).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 1)}
    assert cycle_groups(edges_of(spark, [(1, 2), (2, 3)])).count() == 0 and cycle_groups(edges_of(spark, []).limit(0)).count() == 0


def test_cycles_are_the_roles_that_reach_themselves(spark):
    rng = random.Random(11)
    pairs = edges_of(spark, [(rng.randrange(40), rng.randrange(40)) for _ in range(55)])
    closure = {(r.start, r.node) for r in transitive_closure(pairs).collect()}
    groups = {r.node: r.group_id for r in cycle_groups(pairs).collect()}
    assert groups == {a: min(b for x, b in closure if x == a and (b, a) in closure) for a, b in closure if a == b}


def test_masters_of_tied_keys(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "a", "x", late), (1, "a", "x", early), (1, "a", "y", early), (1, "b", "y", early), (1, "b", None, early), (1, "c", None, early),
        (2, "a", "y", early), (1, "-1", "z", early), (1, "-1", "w", early), (1, "d", ZERO_UUID, early), (1, "e", ZERO_UUID, early), (1, "a ", "v", early),
    ]
    hub = spark.createDataFrame(rows, "src_stm_id long, bk string, gk string, upd_dttm timestamp_ntz")
    found = {tuple(r) for r in master_keys(hub).collect()}
    alone = [(1, "c", None), (2, "a", "y"), (1, "-1", "z"), (1, "-1", "w"), (1, "d", ZERO_UUID), (1, "e", ZERO_UUID), (1, "a ", "v")]
    assert found == {(1, bk, gk, "a", "x", 4) for bk, gk in (("a", "x"), ("a", "y"), ("b", "y"), ("b", None))} | {(*k, *k[1:], 1) for k in alone}


def test_long_chains_of_keys(spark):
    rows = [(1, f"b{n // 2:03}", f"g{(n + 1) // 2:03}", dt.datetime(2024, 1, 1)) for n in range(301)]
    hub = spark.createDataFrame(rows, "src_stm_id long, bk string, gk string, upd_dttm timestamp_ntz")
    assert {tuple(r)[3:] for r in master_keys(hub).collect()} == {("b000", "g000", 301)}


def test_stored_closure_follows_changes(spark, scratch_dir):
    root, rng = f"{scratch_dir}/closure", random.Random(7)
    members = [(rng.randrange(30), rng.randrange(15)) for _ in range(40)] + [(50, 1), (51, 50)]
    store_role_closure(spark, root, edges_of(spark, members))
    for step in range(3):
        before = {(r.member, r.role_id): r.hops for r in read_role_closure(spark, root).collect()}
        revoked = rng.sample(members, 3) + [(1_000, 1)] if step < 2 else [(1_000, 1)]
        granted = [(rng.randrange(30), rng.randrange(15)) for _ in range(2)] if step < 2 else members[:1]
        changes = change_role_closure(spark, root, edges_of(spark, members), edges_of(spark, granted), edges_of(spark, revoked)).collect()
        members = [m for m in members if m not in revoked] + granted
        after = {(r.member, r.role_id): r.hops for r in read_role_closure(spark, root).collect()}
        assert after == {(r.start, r.node): r.hops for r in transitive_closure(edges_of(spark, members)).collect()}
        assert {tuple(r) for r in changes} == {
            (*k, "gained" if k not in before else "lost" if k not in after else "moved", before.get(k), after.get(k))
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    # A batch without effect publishes nothing.
    assert history_store.current_version(spark, root) == 3
