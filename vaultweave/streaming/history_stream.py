"""The mapping history built from a stream of versions that arrive in any order.

What has arrived is kept per key, in parts by key. A micro-batch adds its rows to
the parts it touches, works out their history anew and publishes all of it as
the next version. Repeated rows count once, so a batch that is replayed
after a stop leaves the same result, and a late version corrects the end of
the one before it. Batches that touch few keys rewrite few parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave.operators.history import any_null
from vaultweave.session import cut_lineage
from vaultweave.sources import history_store
from vaultweave.sources.tables import MAPPING_KEYS, schema_of

ARRIVED, HISTORY, SET_ASIDE = "arrived", "timeline", "set_aside"
PART = history_store.SPLIT[HISTORY]
PARTS = 16


def settled_history(versions: DataFrame, keys=MAPPING_KEYS) -> tuple[DataFrame, DataFrame]:
    """The history without overlaps that ``versions`` make, and the rows set aside with the ``reason``.

    Set aside are rows without a date or key part (``incomplete``), inverted
    ranges (``inverted``), and different rows with equal key and ``eff_dt``
    (``conflicting``). Each other row ends on its own ``end_dt`` or the day
    before the key's next version, whichever is earlier. Repeated rows count once.
    """
    same_start = Window.partitionBy(*keys, "eff_dt")
    reason = (F.when(any_null([*keys, "eff_dt", "end_dt"]), "incomplete").when(F.col("eff_dt") > F.col("end_dt"), "inverted"))
    judged = versions.distinct().withColumn("reason", reason)
    # Rows that are set aside anyway don't conflict with others.
    usable = judged.where("reason IS NULL").withColumn("reason", F.when(F.count("*").over(same_start) > 1, "conflicting"))
    following = F.lead("eff_dt").over(Window.partitionBy(*keys).orderBy("eff_dt"))
    history = usable.where("reason IS NULL").drop("reason").withColumn("end_dt", F.least("end_dt", F.date_sub(following, 1)))
    return history, judged.where("reason IS NOT NULL").unionByName(usable.where("reason IS NOT NULL"))


def merge_batch(batch: DataFrame, root: str) -> None:
    """Add the versions of ``batch`` to the history stored under ``root``."""
    spark, version = batch.sparkSession, history_store.current_version(batch.sparkSession, root)
    key = F.xxhash64(*(F.coalesce(c, F.lit("")) for c in MAPPING_KEYS))
    new = cut_lineage(batch.distinct().withColumn(PART, F.pmod(key, F.lit(PARTS)).cast("string")))
    parts = [r[PART] for r in new.select(PART).distinct().collect()]
    if not parts:
        return
    stored = new if version is None else history_store.read_version(spark, root, version, ARRIVED, parts).unionByName(new)
    arrived = cut_lineage(stored.distinct())
    history, aside = settled_history(arrived)
    frames = {name: df.hint("rebalance", PART) for name, df in ((ARRIVED, arrived), (HISTORY, history), (SET_ASIDE, aside))}
    history_store.publish(spark, root, frames, after=version, changed=None if version is None else dict.fromkeys(frames, parts))


def start_history_stream(spark: SparkSession, source_path: str, root: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read mapping versions from the files that arrive under ``source_path`` into the history under ``root``."""
    reader = spark.readStream.schema(schema_of("s2t_mapping"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source_path).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: merge_batch(batch, root)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_history(spark: SparkSession, root: str, table: str = HISTORY) -> DataFrame:
    """The current history, or with ``SET_ASIDE`` the rows left out of it."""
    return history_store.read_current(spark, root, table).drop(PART)
