"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.session import stored

#: Word characters are all but the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits that tell which keys a table may have, whatever its size.
KEY_BITS = 1 << 23


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``_row``, a whole number that no two rows share and that rises with ``key``, nulls last.

    A ``key`` of unique whole numbers is taken as it is; otherwise the rows are numbered in a written table.
    """
    whole = docs.schema[key].dataType.typeName() in ("byte", "short", "integer", "long")
    if whole and docs.groupBy(F.col(key).alias("k")).count().where("count > 1 OR k IS NULL").isEmpty():
        return docs.withColumn("_row", F.col(key).cast("long"))
    # The first numbers spread rows of one key over the sort's ranges.
    ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.col(key).asc_nulls_last(), "_row")
    return stored(ordered.withColumn("_row", F.monotonically_increasing_id()))


def small(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def matched(df: DataFrame, keyed: DataFrame, key: str, how: str = "inner", most: int = 200_000) -> DataFrame:
    """``df`` joined on ``key`` with ``keyed``, which has few of its keys; rows of ``df`` without a match are dropped.

    With over ``most`` rows, ``keyed`` is not broadcast. A bit for each hash of
    its keys is, so that few other rows of ``df`` are shuffled for the join. These
    bits take the same room for any number of keys.
    """
    if keyed.limit(most + 1).count() <= most:
        return df.join(F.broadcast(keyed), key, how)
    place = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_place") % 64).cast("int"))
    bits = keyed.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(bits), "_word")
    return likely.where(F.getbit("_bits", F.col("_place") % 64) == 1).select(*df.columns).join(keyed, key, how)
