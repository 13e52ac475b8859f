import pytest

from vaultweave.operators.rules import RuleTerm, rule_sql, rule_terms, terms_from_json

RULE = ('[{"grp": 1, "num": 1, "predicate": "and", "where_type": 1, "fld_nm": "s", "equal_type": "=", "val": "\'F\'"},'
        ' {"grp": 1, "num": 2, "predicate": "and", "where_type": 1, "fld_nm": "a", "equal_type": ">", "val": "10"},'
        ' {"grp": 2, "num": 1, "predicate": "or", "where_type": 2, "func_nm": "upper(p)", "equal_type": "=",'
        ' "val": "\'1-URGENT\'"}]')


def test_rule_text_brackets_groups():
    text = rule_sql(terms_from_json(RULE), ["s", "a", "p"])
    assert text == "true and (`s` = 'F' and `a` > 10) or ((upper(p)) = '1-URGENT')"


def test_rule_precedence_and_three_valued_logic(spark):
    df = spark.createDataFrame([("F", 20, "x"), ("F", 5, "1-urgent"), ("O", 50, None), (None, None, None)],
                               "s string, a int, p string")
    from vaultweave.operators.rules import rule_condition
    kept = df.where(rule_condition(terms_from_json(RULE), df.columns)).collect()
    assert sorted((r.s, r.a) for r in kept) == [("F", 5), ("F", 20)]


def test_rule_validation():
    with pytest.raises(ValueError):
        rule_sql([RuleTerm(1, 1, "and", 1, "missing", None, "=", "1")], ["s"])
    with pytest.raises(ValueError):
        rule_sql([RuleTerm(1, 1, "xor", 1, "s", None, "=", "1")], ["s"])
    with pytest.raises(ValueError):
        rule_sql([RuleTerm(1, None, "and", 1, "s", None, "=", "1")], ["s"])
    assert rule_sql([], ["s"]) is None


def test_rule_terms_types(spark):
    rules = spark.createDataFrame(
        [("a", "t", "s_t", '[{"grp": "5", "num": 1, "predicate": "and", "where_type": 1, "fld_nm": "x", '
                           '"equal_type": "=", "val": "\'F\'", "extra": 1}]'),
         ("a", "t", "s_u", None), ("a", "t", "s_v", "[]")],
        "schema_stg string, table_name_stg string, table_name_rdv string, where_json string")
    rows = rule_terms(rules, ["schema_stg", "table_name_stg", "table_name_rdv"]).collect()
    assert len(rows) == 1
    assert (rows[0].grp, rows[0].num, rows[0].val, rows[0].func_nm) == (5, 1, "'F'", None)


def test_resolve_source_ids(spark):
    from vaultweave.operators.mappings import resolve_source_ids

    reg = spark.createDataFrame(
        [(1000, None, "shop"), (1001, 1000, "orders"), (1100, None, "crm"), (1101, 1100, "visitor"),
         (1102, 1100, "visitor"), (1200, None, "web")], "src_stm_id bigint, prn_src_stm_id bigint, nm string")
    names = spark.createDataFrame([("stg_shop.orders",), ("stg_crm.visitor",), ("stg_web.x",), ("nodot",)],
                                  "name string")
    got = {r.name: (r.src_stm_id, r.status) for r in resolve_source_ids(names, reg).collect()}
    assert got == {"stg_shop.orders": (1001, "ok"), "stg_crm.visitor": (None, "ambiguous"),
                   "stg_web.x": (None, "unknown"), "nodot": (None, "unknown")}


def test_rule_filter_and_constraints(spark):
    from vaultweave.operators.constraints import ColumnSpec, constraint_violations
    from vaultweave.operators.rules import rule_filter

    df = spark.createDataFrame([("F", 20, "x"), ("O", 5, "1-URGENT"), ("O", 5, "y")], "s string, a int, p string")
    assert rule_filter(df, RULE).count() == 2
    assert rule_filter(df, None).count() == 3 and rule_filter(df, "[]").count() == 3

    reg = spark.createDataFrame([(1, "a", 1, 10), (1, "b", None, 10), (None, "a", 1, 10), (4, "abcdef", 1, 10)],
                                "id int, nm string, mode int, prn int")
    spec = [ColumnSpec("id", "int", not_null=True), ColumnSpec("nm", "string", max_length=5),
            ColumnSpec("mode", "int", not_null=True), ColumnSpec("prn", "int")]
    key = lambda t: (t[0], -1 if t[1] is None else t[1])
    got = sorted(((r.constraint_name, r.id) for r in
                  constraint_violations(reg, spec, "id", primary_key=["id"], unique=[["nm", "prn"]]).collect()),
                 key=key)
    assert got == sorted([("pk_null", None), ("pk_duplicate", 1), ("pk_duplicate", 1), ("not_null:id", None),
                          ("not_null:mode", 1), ("unique_nm_prn", 1), ("unique_nm_prn", None),
                          ("length:nm", 4)], key=key)
