"""Versioned storage of the mapping history and its staged snapshot.

Parquet tables cannot be updated in place, and overwriting a path that the
same plan reads loses the data. Each merge therefore writes what it changes
(history, staged snapshot, quarantine) into a folder of its own and then
publishes it by one small marker file for its number. A marker appears at once
and is never replaced, so a stop at any point leaves the old or the new version
readable, and of two writers that start from the same version one fails.

The history is stored in parts, one for each staged source. A marker lists the
parts of its version, so a merge writes the parts of the sources it changes and
the others stay where an earlier version wrote them. Other tables that change
in small parts are stored in the same way.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultweave.sources import storage

MARKER = "_v"
#: Tables stored in parts, and the column whose values tell the parts apart.
SPLIT = {"history": "schema_stg", "closure": "member_part", "arrived": "key_part", "timeline": "key_part", "set_aside": "key_part",
         "states": "session_part"}
PART = "stored_part"


def _part(column: str) -> Column:
    return F.coalesce(F.md5(column), F.lit("null"))


def _part_folder(value: str | None) -> str:
    return f"{PART}=" + ("null" if value is None else hashlib.md5(value.encode()).hexdigest())


def _contents(spark: SparkSession, root: str, version: int) -> dict:
    """Per table of a version, its schema and the folders that hold it, by part."""
    return json.loads(storage.read_text(spark, f"{root}/{MARKER}{version:06d}"))


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest published version."""
    names = storage.list_names(spark, root)
    return max((int(n.removeprefix(MARKER)) for n in names if n.removeprefix(MARKER).isdigit()), default=None)


def publish(spark: SparkSession, root: str, frames: dict[str, DataFrame], after: int | None,
            changed: dict[str, Iterable[str | None]] | None = None) -> int:
    """Write ``frames`` as the version that follows ``after`` (None for the first) and publish it.

    For a table of ``SPLIT``, ``changed`` may list the sources whose rows the
    frame holds; all others keep their rows of version ``after``. Fails without
    touching what is published if another writer has followed ``after`` meanwhile.
    """
    version = (after or 0) + 1
    folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
    before = _contents(spark, root, after) if changed else {}
    contents = {}
    for name, df in frames.items():
        path, parts = f"{folder}/{name}", {}
        if name in SPLIT:
            df.withColumn(PART, _part(SPLIT[name])).write.option("compression", "zstd").partitionBy(PART).parquet(f"{root}/{path}")
            if changed and name in changed:
                written = {_part_folder(v) for v in changed[name]}
                parts = {part: where for part, where in before[name]["parts"].items() if part not in written}
            parts |= {n: f"{path}/{n}" for n in storage.list_names(spark, f"{root}/{path}") if n.startswith(f"{PART}=")}
        else:
            df.write.option("compression", "zstd").parquet(f"{root}/{path}")
            parts = {"": path}
        contents[name] = {"schema": df.schema.jsonValue(), "parts": parts}
    storage.write_new_text(spark, f"{root}/{MARKER}{version:06d}", json.dumps(contents))
    return version


def read_version(spark: SparkSession, root: str, version: int | None, name: str,
                 sources: Iterable[str | None] | None = None) -> DataFrame:
    """A table of a version; with ``sources``, only the parts of those."""
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    stored = _contents(spark, root, version)[name]
    wanted = None if sources is None else {_part_folder(s) for s in sources}
    paths = [f"{root}/{where}" for part, where in sorted(stored["parts"].items()) if wanted is None or part in wanted]
    schema = StructType.fromJson(stored["schema"])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_version(spark, root, current_version(spark, root), name)


def initialise(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> int:
    """Publish the first version from existing tables (e.g. an export)."""
    return publish(spark, root, frames, after=None)
