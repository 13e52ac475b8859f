"""Dated versions: days on which several are valid, and rows matched with what was valid on their own day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.sources.tables import MAPPING_KEYS


def overlap_periods(history: DataFrame, keys: Sequence[str] = MAPPING_KEYS) -> DataFrame:
    """The longest unbroken runs of days on which a key has two or more valid versions.

    One row per key and run: ``from_dt`` and ``to_dt``, its first and last day,
    and ``max_versions``, the most versions valid on one of them. Repeated
    rows count each; null key parts are equal; rows with a null date or an
    inverted range are never valid.

    Each version adds one on its first day and takes one away after its last,
    and a running sum per key gives the versions of each day. Changes of one
    day are summed first, so a key has at most as many rows as there are days.
    """
    valid = history.where(F.col("eff_dt") <= F.col("end_dt"))
    # Days are numbers here: the day after the last possible date has no date.
    change = F.array(F.struct(F.unix_date("eff_dt").alias("_day"), F.lit(1).alias("_step")),
                     F.struct((F.unix_date("end_dt") + 1).alias("_day"), F.lit(-1).alias("_step")))
    steps = valid.select(*keys, F.inline(change)).groupBy(*keys, "_day").agg(F.sum("_step").alias("_step"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    counted = steps.select(*keys, "_day", F.sum("_step").over(by_day).alias("_n"), F.lead("_day").over(by_day).alias("_next"))
    opens = (F.col("_n") >= 2) & (F.lag("_n", 1, 0).over(by_day) < 2)
    runs = counted.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(by_day))
    return runs.where(F.col("_n") >= 2).groupBy(*keys, "_run").agg(
        F.date_from_unix_date(F.min("_day")).alias("from_dt"), F.date_from_unix_date(F.max("_next") - 1).alias("to_dt"),
        F.max("_n").cast("bigint").alias("max_versions")).drop("_run")


def join_valid(rows: DataFrame, versions: DataFrame, day: Column, eff_col: str = "eff_dt", end_col: str = "end_dt",
               bins: int = 64) -> DataFrame:
    """Each of ``rows`` with each of ``versions`` that was valid on its ``day``, both ends inclusive.

    The columns of both must differ in name. A null date pairs with nothing;
    repeats on either side are kept.

    Dates fall into ``bins`` equal stretches of the time that ``rows`` span. A
    version is copied into the stretches it touches, so the join has an
    equality to work with, and open ends cost no more than others.
    """
    dated = rows.withColumn("_day", F.unix_date(day))
    first, last = dated.agg(F.min("_day"), F.max("_day")).first()
    if first is None:
        first = last = 0
    width = (last - first) // bins + 1

    def stretch(column: Column) -> Column:
        return F.floor((column - first) / width).cast("int")

    start, end = F.greatest(F.unix_date(eff_col), F.lit(first)), F.least(F.unix_date(end_col), F.lit(last))
    # greatest and least skip nulls, so null dates are left out first.
    ranges = (versions.where(F.col(eff_col).isNotNull() & F.col(end_col).isNotNull())
              .withColumn("_start", start).withColumn("_end", end).where("_start <= _end")
              .withColumn("_bin", F.explode(F.sequence(stretch(F.col("_start")), stretch(F.col("_end"))))))
    return (dated.withColumn("_bin", stretch(F.col("_day"))).join(ranges, "_bin")
            .where(F.col("_day").between(F.col("_start"), F.col("_end"))).select(*rows.columns, *versions.columns))
