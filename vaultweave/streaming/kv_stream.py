"""Streaming flattening of key/value documents with a quarantine.

Each micro-batch writes its flattened rows and its invalid documents into a
folder named after the query and the batch id, replacing that folder if the
batch is ever replayed. A new checkpoint is a new query and adds to the sink. The file source replays a batch with exactly the same files, so
every source row is flattened once, whatever the batch split or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultweave.operators.kv_json import explode_kv, invalid_documents
from vaultweave.sources.tables import schema_of

BATCH_COLUMN = "batch_id"
QUERY_COLUMN = "query_id"


def write_batch(batch: DataFrame, batch_id: int, sink: str, quarantine: str, column: str = "properties",
                keep=("request_history_gid", "object_ref_id"), query_id: str | None = None) -> None:
    run = query_id or batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    folder = f"{QUERY_COLUMN}={run}/{BATCH_COLUMN}={batch_id}"
    flat = explode_kv(batch, column)
    bad = invalid_documents(batch, column, keep=keep)
    flat.write.mode("overwrite").option("compression", "zstd").parquet(f"{sink}/{folder}")
    bad.write.mode("overwrite").option("compression", "zstd").parquet(f"{quarantine}/{folder}")


def start_kv_stream(spark: SparkSession, source_path: str, sink: str, quarantine: str, checkpoint: str,
                    schema_name: str = "request_history", column: str = "properties",
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema_of(schema_name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_path)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, bid, sink, quarantine, column)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a batch-partitioned sink without the batch column."""
    return spark.read.schema(f"{schema}, {QUERY_COLUMN} STRING, {BATCH_COLUMN} BIGINT").parquet(path).drop(QUERY_COLUMN, BATCH_COLUMN)
