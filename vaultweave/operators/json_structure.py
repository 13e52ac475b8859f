"""What JSON documents look like: their paths, and the types of value found there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.kv_json import NUMBER_SIGN, with_parsed
from vaultweave.session import cut_lineage


def _value_type(value: str) -> Column:
    """object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "string").startswith(NUMBER_SIGN)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
             .when(kind == "STRING", F.when(number, "number").otherwise("string")).when(kind == "BOOLEAN", "boolean")
             .when(kind == "VOID", "null").otherwise("number"))


def _level(values: DataFrame) -> DataFrame:
    """``doc``, ``path``, ``value_type`` and, where there is more within, ``value``."""
    typed = values.withColumn("value_type", _value_type("value"))
    text = F.when(F.col("value_type") == "string", F.try_variant_get("value", "$", "string"))
    has_more = F.col("value_type").isin("object", "array") | text.rlike(r"^[ \t\r\n]*+[\[{]")
    return cut_lineage(typed.select("doc", "path", "value_type", F.when(has_more, F.col("value")).alias("value")))


def document_structure(df: DataFrame, column: str) -> DataFrame:
    """One row per path and type of value in the documents of ``column``: ``path``, ``value_type``, ``n_values``, ``n_documents``.

    The document is ``$``; a field's path ends in ``.`` and its name, that of an
    array's elements in ``[]``. A string that holds a JSON object or array also
    counts as that, at its path followed by ``!``. Null and invalid texts give
    nothing; repeated rows count each.

    The documents are opened level by level, all of them at once, so there are
    as many rounds as the deepest one has levels.
    """
    spark = df.sparkSession
    parsed = with_parsed(df.select(F.col(column).alias("text")), "text").where("_doc IS NOT NULL")
    level = _level(parsed.select(F.monotonically_increasing_id().alias("doc"), F.lit("$").alias("path"),
                                 F.try_variant_get("_doc", "$[0]", "variant").alias("value")))
    found = level.drop("value")
    while not (more := level.where("value IS NOT NULL")).isEmpty():
        inner = more.where("value_type != 'string'").withColumnRenamed("value", "outer").lateralJoin(spark.tvf.variant_explode(F.col("outer").outer()))
        step = F.when(F.col("key").isNull(), "[]").otherwise(F.concat(F.lit("."), "key"))
        texts = more.where("value_type = 'string'").select("doc", "path", F.try_variant_get("value", "$", "string").alias("text"))
        within = with_parsed(texts, "text").where("_doc IS NOT NULL").select(
            "doc", F.concat("path", F.lit("!")).alias("path"), F.try_variant_get("_doc", "$[0]", "variant").alias("value"))
        level = _level(inner.select("doc", F.concat("path", step).alias("path"), "value").union(within))
        found = found.union(level.drop("value"))
    # First per document, so that a document counts once however many values it has.
    per_document = found.groupBy("doc", "path", "value_type").agg(F.count("*").alias("n"))
    return per_document.groupBy("path", "value_type").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_documents"))
