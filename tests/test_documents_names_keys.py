"""JSON parsing and structure, name suggestions, key discovery, key summaries and the streamed history.

Documents and names are made up for the tests, some of them malformed on purpose.
"""

import datetime as dt
import json
import os
import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from tests.helpers import assert_same_rows, rows_of_sql
from vaultweave.operators import unique_keys
from vaultweave.operators.history import HISTORY_COLUMNS
from vaultweave.operators.json_structure import document_structure
from vaultweave.operators.kv_json import explode_kv, invalid_documents
from vaultweave.operators.names import nearest_names
from vaultweave.operators.summaries import distinct_in, distinct_over_time, key_summaries
from vaultweave.operators.unique_keys import key_report, minimal_keys
from vaultweave.plans import history_queries, hub_queries, json_queries
from vaultweave.sources.tables import read_table, schema_of
from vaultweave.streaming.history_stream import SET_ASIDE, merge_batch, read_history, settled_history


def documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, doc string")


# ---- parsing

@pytest.mark.parametrize("value", ["'a'", "NaN", "+INF", "-Infinity", "01", "1.", "--1", "1e", "[1,]", '"\t"', "tru", "9" * 45 + "x", "0" + "9" * 45])
def test_almost_json_is_not_json(spark, value):
    docs = documents(spark, '{"valueList": [{"key": "k", "value": %s}]}' % value)
    assert [r.reason for r in invalid_documents(docs, "doc").collect()] == ["not_json"] and explode_kv(docs, "doc").count() == 0


NUMBERS = ["9" * 45, "-0." + "123456789" * 5, "1e400", "-1.5E-400", "0", "7.25", "9" * 1_200, '[1, {"n": ' + "8" * 40 + "}]"]


def test_numbers_keep_their_digits(spark):
    docs = documents(spark, *('{"valueList": [{"key": "k%d \\" 1e999", "value": %s}]}' % (n, v) for n, v in enumerate(NUMBERS)))
    rows = {r.id: r for r in explode_kv(docs, "doc").collect()}
    assert [rows[n].jvalue.replace(" ", "") for n in range(len(NUMBERS))] == [v.replace(" ", "") for v in NUMBERS]
    assert rows[0].jkey == 'k0 " 1e999' and invalid_documents(docs, "doc").count() == 0


def test_deep_documents_are_read_or_refused(spark):
    def nested(levels, end="]"):
        return '{"valueList": [], "deep": ' + "[" * levels + "]" * (levels - 1) + end + "}"

    assert invalid_documents(documents(spark, nested(990)), "doc").count() == 0
    assert [r.reason for r in invalid_documents(documents(spark, nested(900, ""), '{"a": "' + "[" * 5_000), "doc").collect()] == ["not_json"] * 2
    with pytest.raises(Exception, match="too large to parse"):
        invalid_documents(documents(spark, nested(3_000)), "doc").collect()


# ---- structure

def plain_structure(texts):
    """Paths and types, found by walking each document."""
    values, holders = Counter(), Counter()
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}

    def parsed(text):
        try:
            return [json.loads(text, parse_constant=lambda c: [][0])]
        except (ValueError, IndexError, TypeError):
            return []

    def walk(path, value, seen):
        seen[path, names[type(value)]] += 1
        for step, inner in [(f".{k}", v) for k, v in value.items()] if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []:
            walk(path + step, inner, seen)
        if isinstance(value, str):
            for inner in parsed(value):
                if isinstance(inner, (dict, list)):
                    walk(path + "!", inner, seen)

    for text in texts:
        seen = Counter()
        for value in parsed(text):
            walk("$", value, seen)
        values += seen
        holders.update(seen.keys())
    return {(*k, n, holders[k]) for k, n in values.items()}


def test_structure_of_documents(spark):
    found = {tuple(r) for r in document_structure(documents(spark, '{"a": "[1]"}', '{"a": [null, 2, 3]}', '{"a": [null, 2, 3]}', None, "{"), "doc").collect()}
    assert found == {("$", "object", 3, 3), ("$.a", "string", 1, 1), ("$.a!", "array", 1, 1), ("$.a![]", "number", 1, 1),
                     ("$.a", "array", 2, 2), ("$.a[]", "null", 2, 2), ("$.a[]", "number", 4, 2)}


def test_structure_of_odd_documents(spark):
    texts = ["[]", "{}", "3", '"x"', '" {\\"b\\": {}} "', '{"a.b": 1, "a": {"b": true}, "a": {"b": "[[false]]"}}', '{"n": ' + "7" * 50 + "}",
             json.dumps({"s": json.dumps([json.dumps({"t": None})])}), '{"": {"[]": [[], [{}]]}}', "[1] 2", '"[1] 2"', "NaN", ""]
    assert {tuple(r) for r in document_structure(documents(spark, *texts), "doc").collect()} == plain_structure(texts)
    assert document_structure(documents(spark, "x").limit(0), "doc").count() == 0


def test_structure_of_requests(spark, base_dir):
    texts = [r.properties for r in read_table(spark, base_dir, "request_history").select("properties").collect()]
    assert {tuple(r) for r in json_queries.request_document_structure(spark, base_dir).collect()} == plain_structure(texts)


# ---- names

def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_nearest_names(spark):
    rng = random.Random(9)
    known = {"stg_" + "".join(rng.choices("abcde_.", k=rng.randrange(1, 14))) for _ in range(150)} | {"stg_crm.customer", "stg_crm.customers", "ёлка", ""}
    names = {"".join(c for c in k if rng.random() > 0.15) + rng.choice(["", "x", "é"]) for k in sorted(known)[::4]} | {"zzz", "x" * 60, "", "q", "stg_crm.custome"}
    table = [spark.createDataFrame([(n,) for n in [*values, None]], "name string") for values in (names, known)]
    best = {n: min(edit_distance(n, k) for k in known) for n in names}
    found = [tuple(r) for r in nearest_names(*table).collect()]
    assert len(found) == len(set(found)) and set(found) == {(n, k, d) for n, d in best.items() for k in known if edit_distance(n, k) == d}
    assert nearest_names(table[0], table[1].limit(0)).count() == 0


# ---- keys

def plain_keys(rows, columns):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(r[n] for n in chosen) for r in rows}) == len(rows):
                keys.append(chosen)
    return sorted(sorted(columns[n] for n in k) for k in keys)


def test_minimal_keys(spark):
    rng = random.Random(10)
    for spread in (2, 4, 30):
        rows = [tuple(rng.choice([None, *range(spread)]) for _ in range(6)) for _ in range(60)] * 2
        table = spark.createDataFrame(rows, "f int, e int, d int, c int, b int, `a.b` int")
        assert minimal_keys(table) == plain_keys(rows, table.columns)
    assert minimal_keys(table.limit(1)) == minimal_keys(table.limit(0)) == [[c] for c in sorted(table.columns)]


def test_keys_are_checked_by_hashes_of_one_size(spark):
    rows = spark.createDataFrame([("x" * 5_000, None, "a"), ("x" * 5_000, "a", None), ("y", "a", None)], "`0` string, `1` string, `2` string")
    sets = [frozenset({1, 2}), frozenset({0}), frozenset({0, 1})]
    hashed = unique_keys._hashed(rows, sets)
    assert hashed.dtypes == [("set", "int"), ("hash", "bigint")] and hashed.distinct().count() == 2 + 2 + 3
    assert unique_keys._clashes(rows, sets) == {sets[0]: {frozenset({0})}, sets[1]: {frozenset({1, 2})}}


def test_declared_key(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (2, 1, "b"), (2, 1, "c"), (2, 1, "c")], "o int, l int, v string")
    assert {tuple(r) for r in key_report(rows, ["o", "l"]).collect()} == {("l,v", True, False, 0), ("l,o", False, True, 1)}
    assert {tuple(r) for r in key_report(rows.where("v != 'c'"), ["o", "l"]).collect()} == {("l,o", True, True, 0), ("l,v", True, False, 0)}


# ---- summaries

def test_counts_across_sessions(spark, base_dir):
    exact = {r[0]: r[1:] for r in rows_of_sql(hub_queries.SESSION_KEY_COUNTS_SQL, base_dir)}
    found = {r.ssn: r[1:] for r in hub_queries.customer_counts_across_sessions(spark, base_dir).collect()}
    assert found == {s: pytest.approx(n, rel=0.05) for s, n in exact.items()}


def test_summaries_of_any_sessions(spark):
    keys = spark.range(60_000).selectExpr("int(id % 3 * 10) AS ssn", "string(id % 20000) AS bk", "IF(id % 2 = 0, null, 'g') AS gk")
    summaries = key_summaries(keys.union(keys))
    assert distinct_in(summaries).first().n_keys == pytest.approx(20_000, rel=0.03) and distinct_in(summaries.limit(0)).first().n_keys == 0
    recent = {r.ssn: r.n_keys_recent for r in distinct_over_time(summaries, days=11).collect()}
    assert recent == {0: pytest.approx(20_000, rel=0.03), 10: pytest.approx(20_000, rel=0.03), 20: pytest.approx(20_000, rel=0.03)}
    assert max(len(r.summary) for r in summaries.collect()) < 2**14 + 100


# ---- streamed history

def version(key, start, end, comment="c"):
    row = dict.fromkeys(HISTORY_COLUMNS)
    row |= dict.fromkeys(["schema_stg", "table_name_stg", "table_name_rdv", "column_name_rdv"], "x") | {"column_name_stg": key, "table_comment_stg": comment}
    return tuple((row | {"eff_dt": start and dt.date.fromisoformat(start), "end_dt": end and dt.date.fromisoformat(end)}).values())


VERSIONS = [
    version("a", "2024-01-01", "9999-12-31"), version("a", "2024-03-01", "2024-03-05"), version("a", "2024-02-01", "2024-02-10"),
    version("b", "2024-01-01", "2024-01-01"), version("b", "2024-01-01", "2024-01-01"), version("c", "2024-01-01", "2024-01-09"),
    version("c", "2024-01-01", "2024-01-09", "other"), version("c", "2023-01-01", "9999-12-31"), version("d", None, "2024-01-01"),
    version("d", "2024-01-02", "2024-01-01"), version(None, "2024-01-02", "2024-01-03"),
]
SETTLED = {("a", "2024-01-01", "2024-01-31"), ("a", "2024-02-01", "2024-02-10"), ("a", "2024-03-01", "2024-03-05"), ("b", "2024-01-01", "2024-01-01"),
           ("c", "2023-01-01", "9999-12-31")}


def test_history_in_any_order_of_arrival(spark, scratch_dir):
    table, rng = schema_of("s2t_mapping"), random.Random(12)
    for run in range(3):
        root, rows = f"{scratch_dir}/{run}", rng.sample(VERSIONS, len(VERSIONS))
        cut = rng.randrange(1, len(rows))
        for batch in (rows[:cut], rows[:cut], [], rows[cut:]):        # the first batch comes again, as after a stop
            merge_batch(spark.createDataFrame(batch, table), root)
        found = [(r.column_name_stg, str(r.eff_dt), str(r.end_dt)) for r in read_history(spark, root).collect()]
        assert sorted(found) == sorted(SETTLED)
        assert Counter(r.reason for r in read_history(spark, root, SET_ASIDE).collect()) == {"conflicting": 2, "incomplete": 2, "inverted": 1}


def test_settled_history_stays_as_it_is(spark, base_dir):
    history, _ = settled_history(read_table(spark, base_dir, "s2t_mapping"))
    assert_same_rows(history, history_queries.SETTLED_HISTORY_SQL, base_dir)
    again, aside = settled_history(history)
    assert_same_rows(again, history_queries.SETTLED_HISTORY_SQL, base_dir)
    assert aside.count() == 0


def test_keys_of_order_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{folder}/sdv_order_lines.parquet'")
    expected = [",".join(k) for k in plain_keys(rows.fetchall(), rows.columns)]
    found = hub_queries.order_line_keys(spark, folder).collect()
    assert sorted(r.key_columns for r in found if r.is_minimal_key) == sorted(expected) and sum(r.is_declared for r in found) == 1
