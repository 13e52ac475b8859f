"""Stored row rules: JSON filter terms turned into one Spark predicate.

A rule is a JSON list of terms ``{grp, num, predicate, where_type, fld_nm |
func_nm, equal_type, val}``. Each reads ``<predicate> <left> <equal_type>
<val>``, where ``<left>`` is the column ``fld_nm`` (``where_type`` 1) or the
expression ``func_nm`` (2) and ``val`` is SQL text carrying its own quotes.
The first term of a group opens a bracket and the group's highest ``num``
closes it; AND binds before OR. Rules are trusted configuration written in
Spark SQL syntax; operators and column names are validated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_SCHEMA = ("array<struct<grp:string, num:string, predicate:string, where_type:string, "
               "fld_nm:string, func_nm:string, equal_type:string, val:string>>")

PREDICATES = {"and", "or"}
# Comparison operators a term may use.
EQUAL_TYPES = {"=", "==", "<>", "!=", ">", "<", ">=", "<=", "like", "not like", "ilike",
               "in", "not in", "is", "is not", "rlike"}


@dataclass(frozen=True)
class RuleTerm:
    grp: int | None
    num: int | None
    predicate: str | None
    where_type: int | None
    fld_nm: str | None
    func_nm: str | None
    equal_type: str | None
    val: str | None


def rule_terms(rules: DataFrame, id_columns=("schema_stg", "table_name_stg", "table_name_rdv", "eff_dt")) -> DataFrame:
    """One row per term of each stored rule, with typed fields.

    ``grp``, ``num`` and ``where_type`` become integers (quoted numbers
    convert); text fields stay as stored. A null rule or ``[]`` gives no rows.
    """
    parsed = rules.select(*id_columns, F.from_json("where_json", TERM_SCHEMA).alias("_terms"))
    terms = parsed.select(*id_columns, F.inline("_terms"))
    as_int = lambda c: F.expr(f"try_cast(trim({c}) AS INT)").alias(c)
    return terms.select(*id_columns, as_int("grp"), as_int("num"), "predicate", as_int("where_type"),
                        "fld_nm", "func_nm", "equal_type", "val")


def mark_group_ends(df: DataFrame, by, order: str) -> DataFrame:
    """Flag each group's closing row: the one with the greatest ``order`` value."""
    w = Window.partitionBy(*by)
    return df.withColumn("is_group_end", F.coalesce(F.col(order) == F.max(order).over(w), F.lit(False)))


def terms_from_json(where_json: str | None) -> list[RuleTerm]:
    """Parse a rule's JSON text (for building a predicate from configuration)."""
    import json

    if where_json is None:
        return []
    items = json.loads(where_json)
    if not isinstance(items, list):
        raise ValueError("a rule must be a JSON list of terms")

    def as_int(v):
        return None if v is None else int(str(v).strip())

    return [RuleTerm(as_int(t.get("grp")), as_int(t.get("num")), t.get("predicate"),
                     as_int(t.get("where_type")), t.get("fld_nm"), t.get("func_nm"),
                     t.get("equal_type"), t.get("val")) for t in items]


def rule_sql(terms: list[RuleTerm], columns=None) -> str | None:
    """The SQL text of a rule, or None for an empty rule.

    Terms are ordered by ``(grp, num)``; the text is prefixed with ``true`` so
    that the first term's predicate has a left operand. The caller must AND
    it with the session filter, so an OR group can never widen the batch.
    """
    if not terms:
        return None
    known = None if columns is None else {c.lower() for c in columns}
    for t in terms:
        if t.grp is None or t.num is None or t.where_type not in (1, 2) or t.val is None:
            raise ValueError(f"incomplete rule term: {t}")
        if (t.predicate or "").strip().lower() not in PREDICATES:
            raise ValueError(f"rule term predicate must be and/or: {t}")
        if (t.equal_type or "").strip().lower() not in EQUAL_TYPES:
            raise ValueError(f"unsupported comparison in rule term: {t}")
        if t.where_type == 1:
            if not t.fld_nm or (known is not None and t.fld_nm.lower() not in known):
                raise ValueError(f"rule term names unknown column {t.fld_nm!r}")
        elif not t.func_nm:
            raise ValueError(f"rule term without expression: {t}")
    ordered = sorted(terms, key=lambda t: (t.grp, t.num))
    last_in_group = {}
    for t in ordered:
        last_in_group[t.grp] = t.num
    parts = ["true"]
    for t in ordered:
        left = f"`{t.fld_nm}`" if t.where_type == 1 else f"({t.func_nm})"
        opened = "(" if t.num == min(x.num for x in ordered if x.grp == t.grp) else ""
        closed = ")" if t.num == last_in_group[t.grp] else ""
        parts.append(f"{t.predicate.strip().lower()} {opened}{left} {t.equal_type.strip()} {t.val}{closed}")
    return " ".join(parts)


def rule_condition(terms: list[RuleTerm], columns=None) -> Column | None:
    """A rule as a Spark predicate (None for an empty rule)."""
    text = rule_sql(terms, columns)
    return None if text is None else F.expr(text)


def rule_filter(df: DataFrame, where_json: str | None) -> DataFrame:
    """Rows of ``df`` kept by a stored rule (an empty or null rule keeps all).

    Apply it to rows already limited to the load's sessions: the rule is
    ANDed with whatever filter precedes it, so no OR group can widen it.
    """
    cond = rule_condition(terms_from_json(where_json), df.columns)
    return df if cond is None else df.where(cond)
