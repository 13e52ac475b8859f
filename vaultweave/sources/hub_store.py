"""Hub storage: append-only Parquet partitioned by source id."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.hubs import HUB_COLUMNS

log = logging.getLogger("vaultweave")


def append_hub(rows: DataFrame, target: str, table: str | None = None, analyze: bool = False) -> int:
    """Append hub rows ``(bk, gk, src_stm_id, upd_dttm)`` and return how many.

    The write is append-only and partitioned by ``src_stm_id``, so a source's
    partition is created on first use and existing rows are never rewritten.
    The count is observed during the write itself (no second pass). With a
    catalog ``table`` the rows are inserted into it instead and, when
    ``analyze`` is set, its statistics are refreshed for the optimizer.
    """
    obs = Observation("hub_append")
    counted = rows.select(*HUB_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    spark = rows.sparkSession
    if table is not None:
        counted.select("bk", "gk", "upd_dttm", "src_stm_id").write.insertInto(table)
        if analyze:
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    else:
        (counted.write.mode("append").partitionBy("src_stm_id")
                .option("compression", "zstd").parquet(target))
    inserted = int(obs.get.get("rows", 0) or 0)
    log.info("appended %d rows to %s", inserted, table or target)
    return inserted


def read_hub(spark: SparkSession, path: str) -> DataFrame:
    """Read a hub store with its declared column types."""
    df = spark.read.schema("bk STRING, gk STRING, upd_dttm TIMESTAMP_NTZ, src_stm_id BIGINT").parquet(path)
    return df.select(*HUB_COLUMNS)


def create_hub_store(rows: DataFrame, target: str, table: str | None = None,
                     buckets: int | None = None) -> None:
    """Create a hub store from existing hub rows (e.g. an export), as stored.

    With ``table`` and ``buckets`` the store is a catalog table partitioned by
    ``src_stm_id`` and bucketed (and sorted) by ``bk`` and ``gk``: loads then match keys
    against it without shuffling the hub. Choose ``buckets`` so one bucket of
    the largest source partition fits a task comfortably.
    """
    writer = (rows.select(*HUB_COLUMNS).write.mode("errorifexists").partitionBy("src_stm_id")
              .option("compression", "zstd"))
    if table is not None and buckets:
        writer.bucketBy(buckets, "bk", "gk").sortBy("bk", "gk").option("path", target).saveAsTable(table)
    else:
        writer.parquet(target)


def register_hub_table(spark: SparkSession, name: str, path: str, buckets: int | None = None) -> None:
    """Expose a hub store as a catalog table partitioned by ``src_stm_id``.

    Appends through the table keep its partition list current (and write
    bucketed files when ``buckets`` is set), and ``ANALYZE TABLE`` gives the
    optimizer row counts and sizes.
    """
    bucketing = f" CLUSTERED BY (bk, gk) SORTED BY (bk, gk) INTO {int(buckets)} BUCKETS" if buckets else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (bk STRING, gk STRING, upd_dttm TIMESTAMP_NTZ, "
              f"src_stm_id BIGINT) USING parquet PARTITIONED BY (src_stm_id){bucketing} LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
