"""Small file-system helpers over Hadoop's FileSystem API (any cluster store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it is absent."""
    fs, p = _fs(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(p)] if fs.exists(p) else []


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; it appears with its whole content or not at all."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, p = _fs(spark, path)
    part = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.part").makeQualified(fs.getUri(), fs.getWorkingDirectory())
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # Without options, this rename refuses to replace a file.
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(part, p.makeQualified(fs.getUri(), fs.getWorkingDirectory()), options)
    except Exception as error:
        fs.delete(part, False)
        raise FileExistsError(f"{path} was published by another writer") from error
