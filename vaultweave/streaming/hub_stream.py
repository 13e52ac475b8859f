"""Streaming hub load: each micro-batch appends its unseen keys to the hub.

The keyed source is read as a file stream with its declared schema. Every
micro-batch deduplicates its candidate keys, drops those the hub holds as it
stands (including what earlier batches appended) and appends the rest.
Progress lives in the query's checkpoint. A batch replayed after a failure
finds its keys already in the hub and appends nothing, and Spark's commit
protocol makes each append all-or-nothing, so restarts neither duplicate nor
skip keys.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.operators.hubs import new_hub_keys, reference_candidates
from vaultweave.sources import storage
from vaultweave.sources.hub_store import append_hub, read_hub
from vaultweave.sources.tables import schema_of

log = logging.getLogger("vaultweave")


def _known(spark: SparkSession, hub_path: str | None, src_stm_id: int, hub_table: str | None = None) -> DataFrame:
    if hub_table is not None:
        spark.catalog.refreshTable(hub_table)
        return spark.table(hub_table).where(F.col("src_stm_id") == F.lit(src_stm_id))
    if storage.exists(spark, hub_path):
        return read_hub(spark, hub_path).where(F.col("src_stm_id") == F.lit(src_stm_id))
    return spark.createDataFrame([], "bk string, gk string, src_stm_id bigint, upd_dttm timestamp_ntz")


def append_batch(batch: DataFrame, batch_id: int, hub_path: str | None, column: str, src_stm_id: int,
                 gk_column: str | None = None, hub_table: str | None = None) -> int:
    """Append one micro-batch's new keys to the hub; returns the rows appended.

    The hub is a storage path or, with ``hub_table``, a catalog table (for
    example one bucketed by ``bk``, which the match then reads in place).
    """
    spark = batch.sparkSession
    cand = reference_candidates(batch, column, gk_column)
    fresh = new_hub_keys(cand, _known(spark, hub_path, src_stm_id, hub_table), group=()) \
        .withColumn("src_stm_id", F.lit(src_stm_id).cast("bigint"))
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = fresh.select("bk", "gk", "src_stm_id", F.lit(loaded_at).cast("timestamp_ntz").alias("upd_dttm"))
    n = append_hub(rows, hub_path, table=hub_table)
    log.info("hub stream batch %d appended %d rows", batch_id, n)
    return n


def start_hub_stream(spark: SparkSession, source_path: str, hub_path: str | None, checkpoint: str,
                     column: str, src_stm_id: int, schema_name: str = "sdv_orders",
                     gk_column: str | None = None, available_now: bool = True,
                     max_files_per_trigger: int | None = None, hub_table: str | None = None) -> StreamingQuery:
    """Start the streaming load of ``column``'s keys into the hub at ``hub_path``."""
    reader = spark.readStream.schema(schema_of(schema_name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_path)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: append_batch(df, bid, hub_path, column, src_stm_id, gk_column,
                                                         hub_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
