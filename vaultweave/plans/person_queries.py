"""Per-name union counts over the person table, as a query and a table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.relational import register_table_function, union_counts
from vaultweave.sources.tables import read_table

# Body of the ``person_bulk_counts()`` table function over the ``persons`` view:
# per name, the distinct non-zero counts of persons older than 50 and of
# persons with gender 1, computed in one grouped pass.
PERSON_BULK_COUNTS_BODY = (
    "SELECT name, CAST(c AS INT) AS rowcount FROM ("
    "SELECT name, count_if(age > 50) AS a, count_if(gender = 1) AS b FROM persons GROUP BY name) "
    "LATERAL VIEW explode(array_distinct(filter(array(a, b), x -> x > 0))) t AS c")


def person_union_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of per-name counts of persons over 50 and of gender 1."""
    persons = read_table(spark, base_dir, "persons")
    return union_counts(persons, "name", [F.col("age") > 50, F.col("gender") == 1])


def register_person_functions(spark: SparkSession, persons: DataFrame) -> None:
    """Expose ``persons`` as a view and register ``person_bulk_counts()`` over it."""
    persons.createOrReplaceTempView("persons")
    register_table_function(spark, "person_bulk_counts", "name STRING, rowcount INT", PERSON_BULK_COUNTS_BODY)


def person_bulk_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The union counts read through the registered table function."""
    register_person_functions(spark, read_table(spark, base_dir, "persons"))
    return spark.sql("SELECT name, rowcount FROM person_bulk_counts()")


PERSON_UNION_COUNTS_SQL = (
    "SELECT name, CAST(count(*) AS INTEGER) AS rowcount FROM persons WHERE age > 50 GROUP BY name "
    "UNION SELECT name, CAST(count(*) AS INTEGER) FROM persons WHERE gender = 1 GROUP BY name")
