"""Grouped counts, ordered string aggregation and SQL table functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_counts(df: DataFrame, by: str, predicates: Sequence[Column], count_name: str = "rowcount") -> DataFrame:
    """Set union of the per-``by`` counts under each filter.

    Equal ``(by, count)`` pairs collapse and zero counts do not appear. One
    grouped pass computes every filter's count (``count_if`` per filter, with
    map-side partial aggregation so skewed groups stay cheap); the union is
    then a per-group array of the distinct non-zero counts, exploded.
    """
    counts = df.groupBy(by).agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_c{i}")
                                  for i, p in enumerate(predicates)])
    values = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.col(f"_c{i}") > 0, F.col(f"_c{i}")) for i in range(len(predicates))])))
    exploded = counts.select(by, F.explode(values).alias("_c"))
    return exploded.select(by, F.col("_c").cast("int").alias(count_name))


def concat_ordered(df: DataFrame, by: Sequence[str], value: str, order: Sequence[str], sep: str,
                   name: str = "joined", extra: Sequence[Column] = ()) -> DataFrame:
    """Each group's non-null values joined by ``sep`` in the given order.

    ``extra`` aggregates are computed in the same grouped pass.
    """
    order_sql = ", ".join(f"`{o}`" for o in order)
    sep_sql = sep.replace("'", "''")
    return df.groupBy(*by).agg(F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")
                               .alias(name), *extra)


def register_table_function(spark: SparkSession, name: str, returns: str, body_sql: str) -> None:
    """Register a SQL table function usable in ``FROM name()``.

    The body is a query over catalog tables or temporary views; the function
    lives in the session catalog, so every query of the session can call it.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({returns}) RETURN {body_sql}")
