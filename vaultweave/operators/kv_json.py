"""Flattening key/value JSON documents.

A document looks like ``{"valueList": [{"key": k, "value": v}, ...]}``; a
value may itself hold such a list as JSON text (the ``message`` entries).
Documents are parsed once into Spark's ``VARIANT`` type, which keeps the
exact validity of the text (so invalid documents can be quarantined with a
reason), element order, repeated keys and the JSON type of each value. All of
it runs in the JVM; there is one generator per level and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_FIELD = "valueList"

REASON_NULL = "null"
REASON_NOT_JSON = "not_json"
REASON_NO_LIST = "no_value_list"
REASON_NOT_ARRAY = "value_list_not_array"


#: Above this many bytes or levels, text that does not parse may be valid but too large for a VARIANT.
LARGEST_DOCUMENT, DEEPEST_DOCUMENT = 64 << 20, 1_000

_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
            "maxNestingDepth": str(DEEPEST_DOCUMENT + 1)}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"(?<![0-9A-Za-z.+-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9A-Za-z.+-])"
#: Numbers that no VARIANT holds exactly: over 38 digits, or exponents of three.
_LONG_NUMBER = r"[0-9](?:[0-9.]{38}|[eE][+-]?[0-9]{3})"
#: Such a number is read as a string that begins with this sign (of private use, so that texts don't have it).
NUMBER_SIGN = "\ue0ff"
#: Apart from white space, valid JSON has no control characters, so these can mark places in it.
_MARK = "\x02"


def _with_exact_numbers(text: Column) -> Column:
    """``text`` with its numbers as strings, so that they keep all digits; only where one is too long."""
    marked = F.regexp_replace(text, f"({_STRING})|({_NUMBER})", f"$1{_MARK}$2{_MARK}")
    quoted = F.regexp_replace(F.replace(marked, F.lit(2 * _MARK), F.lit("")), f"{_MARK}([^{_MARK}]++){_MARK}", f'"{NUMBER_SIGN}$1"')
    return F.when(text.rlike(_LONG_NUMBER) & ~text.contains(_MARK), quoted).otherwise(text)


def _depth(text: Column) -> Column:
    """How many arrays and objects lie within one another at most."""
    brackets = F.regexp_replace(text, _STRING[:-1] + r'(?:"|\z)' + r"|[^\[\]{}\"]++", "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(acc: Column, sign: Column) -> Column:
        now = acc.now + F.when(sign.isin("[", "{"), 1).when(sign.isin("]", "}"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(acc.most, now).alias("most"))

    deep = F.aggregate(F.split(brackets, ""), start, step, lambda acc: acc.most)
    return F.when(F.length(brackets) > DEEPEST_DOCUMENT, deep).otherwise(0)


def with_parsed(df: DataFrame, column: str, into: str = "_doc") -> DataFrame:
    """``df`` with ``into``: an array whose first element is the text's value, or null if it is not one JSON value.

    Strings may have any length, and of repeated field names the last counts.
    The text is parsed as the first of two elements, so anything after its value
    shows. A document too large or too deep to hold raises an error instead of
    passing for invalid.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(column)
    # What a generator returns is not worked out again by the filters and columns that use it, so no document is parsed twice.
    pair = df.select("*", F.explode(F.array(F.from_json(F.concat(F.lit("["), _with_exact_numbers(text), F.lit(",0]")), "variant", _OPTIONS))).alias(into))
    last, more = (F.try_variant_get(into, f"$[{n}]", "variant") for n in (1, 2))
    too_large = F.raise_error(F.concat(F.lit("JSON document too large to parse: "), F.octet_length(text).cast("string"), F.lit(" bytes")))
    return pair.withColumn(into, F.when(last.isNotNull() & more.isNull(), F.col(into)).when(
        (F.octet_length(text) > LARGEST_DOCUMENT) | (_depth(text) > DEEPEST_DOCUMENT), too_large))


def _as_array(variant: str, path: str = "$[0]") -> Column:
    return F.try_variant_get(variant, path, "array<variant>")


def exact_text(text: Column) -> Column:
    """``text`` taken from a parsed document, with long numbers as they were written."""
    return F.when(text.contains(NUMBER_SIGN), F.regexp_replace(text, f'"?{NUMBER_SIGN}([0-9.eE+-]++)"?', "$1")).otherwise(text)


def _as_text(variant: str, path: str) -> Column:
    """A field as text: strings unescaped, other JSON values as JSON text, null as null."""
    return exact_text(F.try_variant_get(variant, path, "string"))


def invalid_documents(df: DataFrame, column: str, keep=(), path: str = LIST_FIELD) -> DataFrame:
    """Rows whose document is not a key/value list, with the reason."""
    found = F.try_variant_get("_doc", f"$[0].{path}", "variant")
    reason = (F.when(F.col(column).isNull(), F.lit(REASON_NULL))
               .when(F.col("_doc").isNull(), F.lit(REASON_NOT_JSON))
               .when(found.isNull() | F.is_variant_null(found), F.lit(REASON_NO_LIST))
               .when(_as_array("_doc", f"$[0].{path}").isNull(), F.lit(REASON_NOT_ARRAY)))
    return with_parsed(df, column).select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def explode_kv(df: DataFrame, column: str, path: str = LIST_FIELD,
               key_col: str = "jkey", value_col: str = "jvalue") -> DataFrame:
    """One row per element of each document's list, adding key and value as text.

    Repeated keys stay and elements keep their order. A non-object element
    gives null key and value. Null, invalid or list-less documents and empty
    lists give no rows (see :func:`invalid_documents`).
    """
    exploded = with_parsed(df, column).select(*df.columns, F.explode(_as_array("_doc", f"$[0].{path}")).alias("_el"))
    return exploded.select(*df.columns, _as_text("_el", "$.key").alias(key_col), _as_text("_el", "$.value").alias(value_col))


def explode_nested_kv(flat: DataFrame, key: str = "message", key_col: str = "jkey",
                      value_col: str = "jvalue", out_key: str = "msg_key",
                      out_value: str = "msg_value") -> DataFrame:
    """Expand the key/value list held in the value of ``key`` entries.

    The value may be text holding a JSON array or the array itself (its JSON
    text); each element gives a row. Values of other keys are never parsed.
    """
    chosen = flat.where(F.col(key_col) == F.lit(key))
    exploded = with_parsed(chosen, value_col).select(*flat.columns, F.explode(_as_array("_doc")).alias("_el"))
    return exploded.select(*flat.columns, _as_text("_el", "$.key").alias(out_key), _as_text("_el", "$.value").alias(out_value))


def invalid_nested(flat: DataFrame, key: str = "message", keep=("request_history_gid",),
                   key_col: str = "jkey", value_col: str = "jvalue") -> DataFrame:
    """``key`` entries whose value is null, not JSON or not an array."""
    chosen = flat.where(F.col(key_col) == F.lit(key))
    reason = (F.when(F.col(value_col).isNull(), F.lit(REASON_NULL))
               .when(F.col("_doc").isNull(), F.lit(REASON_NOT_JSON))
               .when(_as_array("_doc").isNull(), F.lit("not_array")))
    return with_parsed(chosen, value_col).select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def search_kv(flat: DataFrame, pattern: str = "%ANSWER%", key_col: str = "jkey",
              value_col: str = "jvalue", length_col: str = "jvalue_length") -> DataFrame:
    """Entries whose key matches a case-sensitive LIKE pattern, with the value's length.

    The length counts characters (code points); the value is not parsed.
    """
    return (flat.where(F.col(key_col).like(pattern))
                .withColumn(length_col, F.length(value_col).cast("int")))


def records_or_error(text: Column, schema: str) -> Column:
    """``from_json``, failing on text that does not parse instead of giving null."""
    failed = F.raise_error(F.concat(F.lit("malformed JSON list: "), F.substring(text, 1, 200)))
    return F.coalesce(F.from_json(text, schema), F.when(text.isNotNull(), failed))


def json_records(df: DataFrame, column: str, schema: str, keep=()) -> DataFrame:
    """Expand a JSON array of objects into typed rows.

    Fields are read as text and cast afterwards, so a quoted number such as
    ``"5"`` converts; missing fields are null and extra fields are ignored.
    Null text gives no rows; text that is not such an array is an error.
    """
    from pyspark.sql.types import StructType

    target = StructType.fromDDL(schema)
    as_text = ", ".join(f"`{f.name}`: string" for f in target.fields)
    rows = df.select(*keep, F.inline(records_or_error(F.col(column), f"array<struct<{as_text}>>")))
    return rows.select(*keep, *[F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name)
                                for f in target.fields])
