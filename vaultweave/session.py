"""Session defaults and shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time (timestamps are stored without
# zone), adaptive execution for runtime re-planning (join strategy from real
# sizes, skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "vaultweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None when unset.

    On one machine (master ``local``) all tasks share its disk, so there an
    unset folder becomes a new temporary one for the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="vaultweave-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Jobs that stage tables (hub stores, history versions, stream sinks) must
    write where every executor can read, so the folder comes from the
    cluster's ``spark.checkpoint.dir`` and never from local temp space.
    """
    return f"{_required_dir(spark).rstrip('/')}/vaultweave/{purpose}-{uuid.uuid4().hex[:12]}"


def _required_dir(spark: SparkSession) -> str:
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running jobs that "
            "stage data")
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage.

    Uses ``checkpoint()`` into the cluster's checkpoint folder, which survives
    executor loss; without such a folder this fails.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_required_dir(spark))
    return df.checkpoint(eager=True)


def cut_estimate(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for loops that join their own results: Spark's estimate of the size goes as well.

    The estimate of a join is the product of its sides, and a checkpoint keeps
    it. Its digits would double in each round, until this one number fills the
    driver's memory.
    """
    spark, cut = df.sparkSession, cut_lineage(df)._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(cut.toJavaRDD(), cut.schema()), spark)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared work folder and read again; takes less room than a checkpoint where texts or ids are long."""
    path = work_dir(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
