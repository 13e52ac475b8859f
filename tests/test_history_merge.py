import datetime as dt

import pytest

from vaultweave.operators import history as H
from vaultweave.sources.tables import SCHEMAS

D = dt.date
OPEN = D(9999, 12, 31)
AS_OF = D(2024, 6, 1)


def history_rows(spark, rows):
    """rows: (key, value, eff, end, schema)"""
    out = []
    for key, value, eff, end, schema in rows:
        r = {c: None for c in H.HISTORY_COLUMNS}
        r.update(schema_stg=schema, table_name_stg="t", column_name_stg=key, table_name_rdv="s_t",
                 column_name_rdv=key, algorithm=value, src_stm_id=7, eff_dt=eff, end_dt=end)
        out.append(tuple(r[c] for c in H.HISTORY_COLUMNS))
    return spark.createDataFrame(out, SCHEMAS["s2t_mapping"])


def staged_rows(spark, rows):
    """rows: (key, value, apply_f)"""
    cols = H.STAGED_VALUES + ["apply_f"]
    out = []
    for key, value, flag in rows:
        r = {c: None for c in cols}
        r.update(schema_stg="stg_x", table_name_stg="t", column_name_stg=key, table_name_rdv="s_t",
                 column_name_rdv=key, algorithm=value, apply_f=flag)
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, SCHEMAS["s2t_staged"])


@pytest.fixture
def worked_example(spark):
    history = history_rows(spark, [
        ("b", "v1", D(2024, 1, 1), OPEN, "stg_x"), ("c", "v1", D(2024, 1, 1), OPEN, "stg_x"),
        ("d", "v1", D(2024, 1, 1), OPEN, "stg_x"), ("e", "v1", D(2024, 6, 1), OPEN, "stg_x"),
        ("f", "v1", D(2024, 1, 1), OPEN, "stg_x"), ("g", "v1", D(2024, 1, 1), D(2024, 3, 31), "stg_x"),
        ("h", "v1", D(2024, 1, 1), OPEN, "stg_other")])
    staged = staged_rows(spark, [("a", "v1", 0), ("b", "v2", 0), ("c", "v1", 0), ("e", "v2", 0),
                                 ("f", "v2", 1), ("g", "v1", 0)])
    registry = spark.createDataFrame([(100, None, "x"), (101, 100, "t")],
                                     "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    return H.merge_history(history, staged, registry, AS_OF)


def test_worked_example_history(worked_example):
    got = sorted((r.column_name_stg, r.algorithm, r.eff_dt, r.end_dt, r.src_stm_id)
                 for r in worked_example.next_history.collect())
    assert got == [
        ("a", "v1", AS_OF, OPEN, 101),
        ("b", "v1", D(2024, 1, 1), D(2024, 5, 31), 7), ("b", "v2", AS_OF, OPEN, 7),
        ("c", "v1", D(2024, 1, 1), OPEN, 7),
        ("d", "v1", D(2024, 1, 1), D(2024, 5, 31), 7),
        ("e", "v2", AS_OF, OPEN, 7),
        ("f", "v1", D(2024, 1, 1), OPEN, 7),
        ("g", "v1", D(2024, 1, 1), D(2024, 3, 31), 7), ("g", "v1", AS_OF, OPEN, 101),
        ("h", "v1", D(2024, 1, 1), OPEN, 7),
    ]


def test_worked_example_flags_and_report(worked_example):
    flags = {r.column_name_stg: r.apply_f for r in worked_example.staged.collect()}
    assert flags == {"a": 1, "b": 1, "c": 0, "e": 1, "f": 1, "g": 1}
    rep = worked_example.report.first()
    assert (rep.inserted, rep.updated, rep.deleted) == (2, 2, 1)
    classes = {r.column_name_stg: r.change for r in H.public_classes(worked_example.classified).collect()}
    assert classes == {"a": "new", "b": "changed", "c": "unchanged", "d": "missing", "e": "changed",
                       "f": "applied", "g": "new"}


def test_second_run_changes_nothing(spark, worked_example):
    registry = spark.createDataFrame([(100, None, "x"), (101, 100, "t")],
                                     "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    first = worked_example.next_history
    again = H.merge_history(first, worked_example.staged, registry, AS_OF)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(again.next_history) == key(first)


def test_conflicts_and_null_keys_are_left_alone(spark):
    history = history_rows(spark, [("k", "v1", D(2024, 1, 1), OPEN, "stg_x")])
    staged = staged_rows(spark, [("k", "v2", 0), ("k", "v3", 0), ("k", "v2", 0), (None, "v9", 0)])
    registry = spark.createDataFrame([], "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    result = H.merge_history(history, staged, registry, AS_OF)
    assert {r.change for r in result.classified.collect()} == {"conflict"}
    assert result.next_history.count() == 1
    viol = {(r.column_name_stg, r.problem, r.n_rows) for r in H.staged_key_violations(staged).collect()}
    assert viol == {("k", "conflicting_duplicate", 3), (None, "null_key_part", 1)}


def test_unresolved_new_source_fails(spark):
    history = history_rows(spark, [])
    staged = staged_rows(spark, [("n", "v1", 0)])
    registry = spark.createDataFrame([(100, None, "x")], "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    with pytest.raises(Exception, match="cannot resolve"):
        H.merge_history(history, staged, registry, AS_OF).next_history.collect()


def test_single_source_check(spark):
    cols = "schema_stg string"
    assert H.check_single_source(spark.createDataFrame([("a",), (None,)], cols)).first().status == "too many sources"
    assert H.check_single_source(spark.createDataFrame([], cols)).first().status == "source is null"
    assert H.check_single_source(spark.createDataFrame([(None,)], cols)).first().status == "source is null"
    row = H.check_single_source(spark.createDataFrame([("a",), ("a",)], cols)).first()
    assert (row.schema_stg, row.status, row.n_values) == ("a", "ok", 1)


def test_scope_needs_a_dot():
    with pytest.raises(ValueError):
        H.parse_scope("stg_erp")
    assert H.parse_scope("stg_erp.a.b") == ("stg_erp", "a.b")


def test_purge_keeps_null_dates(spark):
    history = history_rows(spark, [("a", "v", D(2024, 2, 1), D(2024, 1, 1), "s"), ("b", "v", None, OPEN, "s")])
    assert [r.column_name_stg for r in H.purge_inverted(history).collect()] == ["b"]


def test_mapping_sync_job_publishes_together(spark, scratch_dir):
    from vaultweave.plans.mapping_sync import run_mapping_sync
    from vaultweave.sources import history_store

    history = history_rows(spark, [("b", "v1", D(2024, 1, 1), OPEN, "stg_x")])
    staged = staged_rows(spark, [("b", "v2", 0)])
    registry = spark.createDataFrame([(100, None, "x"), (101, 100, "t")],
                                     "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    root = f"{scratch_dir}/mapping"
    history_store.initialise(spark, root, {"history": history, "staged": staged})
    report = run_mapping_sync(spark, root, registry, AS_OF)
    assert (report["inserted"], report["updated"], report["deleted"], report["version"]) == (0, 1, 0, 2)
    assert history_store.read_current(spark, root, "history").count() == 2
    assert history_store.read_current(spark, root, "staged").first().apply_f == 1
    report = run_mapping_sync(spark, root, registry, AS_OF)
    assert (report["inserted"], report["updated"], report["deleted"]) == (0, 0, 0)
