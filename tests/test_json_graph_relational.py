from pyspark.sql import functions as F

from vaultweave.operators import kv_json as K
from vaultweave.operators.graph import reachable, transitive_closure
from vaultweave.operators.relational import concat_ordered, union_counts

# Made-up request documents for the test, including malformed ones.
DOC = ('{"valueList": [{"key": "type", "value": "purchase"}, '
       '{"key": "message", "value": "[{\\"key\\":\\"k\\",\\"value\\":\\"69\\"},{\\"key\\":\\"user\\",\\"value\\":\\"8\\"}]"}, '
       '{"key": "X_ANSWER", "value": "<r>ok</r>"}]}')


def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, p string")


def test_document_flatten_levels(spark):
    df = docs(spark, [DOC])
    flat = K.explode_kv(df, "p")
    assert [(r.jkey, r.jvalue) for r in flat.collect()][0] == ("type", "purchase")
    assert flat.count() == 3
    nested = K.explode_nested_kv(flat)
    assert sorted((r.msg_key, r.msg_value) for r in nested.collect()) == [("k", "69"), ("user", "8")]
    answers = K.search_kv(flat).collect()
    assert [(r.jkey, r.jvalue_length) for r in answers] == [("X_ANSWER", 9)]


def test_documents_without_rows(spark):
    df = docs(spark, [None, "{}", '{"valueList": []}', '{"valueList": [', '{"valueList": {"key": "a"}}',
                      '{"valueList": null}', "[1]"])
    assert K.explode_kv(df, "p").count() == 0
    reasons = {r.id: r.reason for r in K.invalid_documents(df, "p", keep=("id",)).collect()}
    assert reasons == {0: "null", 1: "no_value_list", 3: "not_json", 4: "value_list_not_array",
                       5: "no_value_list", 6: "no_value_list"}


def test_element_edge_cases(spark):
    df = docs(spark, ['{"valueList": [7, {"key": "a"}, {"key": "a", "value": null}, {"key": "a", "value": 1.5},'
                      ' {"key": "answer", "value": "x"}, {"key": "m", "value": [1, {"z": true}]}]}'])
    rows = [(r.jkey, r.jvalue) for r in K.explode_kv(df, "p").collect()]
    assert rows == [(None, None), ("a", None), ("a", None), ("a", "1.5"), ("answer", "x"), ("m", '[1,{"z":true}]')]
    assert K.search_kv(K.explode_kv(df, "p")).count() == 0


def test_message_as_real_array_and_invalid(spark):
    df = docs(spark, ['{"valueList": [{"key": "message", "value": [{"key": "k", "value": "1"}]}]}',
                      '{"valueList": [{"key": "message", "value": "not json"}, {"key": "type", "value": "x"}]}',
                      '{"valueList": [{"key": "message", "value": "[]"}]}'])
    flat = K.explode_kv(df, "p")
    assert [(r.msg_key, r.msg_value) for r in K.explode_nested_kv(flat).collect()] == [("k", "1")]
    assert [(r.id, r.reason) for r in K.invalid_nested(flat, keep=("id",)).collect()] == [(1, "not_json")]
    assert flat.count() == 4


def test_json_records_types(spark):
    df = spark.createDataFrame([('[{"ssn": "5", "x": 1}, {"other": 2}]',)], "j string")
    rows = K.json_records(df, "j", "ssn INT").collect()
    assert [r.ssn for r in rows] == [5, None]


def test_reachability_ends_on_cycles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3), (3, 4), (3, 4), (9, 1)],
                                  "member bigint, roleid bigint")
    got = {r.node: r.hops for r in reachable(edges, [1]).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}
    closure = {(r.start, r.node): r.hops for r in transitive_closure(edges).collect()}
    assert closure[(1, 1)] == 3 and closure[(3, 3)] == 1 and closure[(9, 4)] == 4
    assert (4, 4) not in closure and len(closure) == 16


def test_union_counts_collapse_equal_pairs(spark):
    df = spark.createDataFrame([("a", 60, 1), ("a", 10, 0), ("b", 70, 1), ("b", 80, 0), (None, 90, 1),
                                ("c", 20, 0), ("d", None, None)], "name string, age int, gender int")
    got = sorted(union_counts(df, "name", [F.col("age") > 50, F.col("gender") == 1]).collect(),
                 key=lambda r: (r.name or "", r.rowcount))
    assert [(r.name, r.rowcount) for r in got] == [(None, 1), ("a", 1), ("b", 1), ("b", 2)]


def test_concat_ordered(spark):
    df = spark.createDataFrame([("t", 2, "b"), ("t", 1, "z"), ("t", 2, "a"), ("t", 3, None)],
                               "t string, pos int, name string")
    assert concat_ordered(df, ["t"], "name", ["pos", "name"], ", ").first().joined == "z, a, b"


def test_table_function(spark):
    from vaultweave.plans.person_queries import register_person_functions

    persons = spark.createDataFrame([("a", 60, 1), ("a", 70, 0), ("b", 10, 1)], "name string, age int, gender int")
    register_person_functions(spark, persons)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM person_bulk_counts() ORDER BY name").collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]
