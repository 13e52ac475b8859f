"""The mapping sync job: merge a staged snapshot and publish the next version.

Steps, in order: require a single non-null staged source; classify keys once
and checkpoint the result; resolve the source ids of new versions (fails
before anything is written); write the source's next history, the marked staged
snapshot and the quarantine of unusable staged rows as one new version; then
publish it. Returns the inserted, updated and deleted counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultweave.functions.dates import inverted_range
from vaultweave.operators import history as H
from vaultweave.sources import history_store
from vaultweave.sources.tables import SCHEMAS

log = logging.getLogger("vaultweave")


def run_mapping_sync(spark: SparkSession, store_root: str, registry: DataFrame, as_of,
                     scope: str | None = None, exact: bool = False) -> dict:
    """Merge the published staged snapshot into the published history.

    Only the history of the staged source is merged and written anew, along with
    that of sources from which inverted ranges have to go. A merge dated before
    versions that its keys already have is refused. ``exact`` compares tracked
    columns one by one instead of by their stored hash.
    """
    base = history_store.current_version(spark, store_root)
    staged = history_store.read_version(spark, store_root, base, "staged")
    source = H.require_single_source(staged)
    inverted = history_store.read_version(spark, store_root, base, "history").where(inverted_range())
    sources = {source, *(r["schema_stg"] for r in inverted.select("schema_stg").distinct().collect())}
    history = history_store.read_version(spark, store_root, base, "history", sources)
    late = H.backdated_conflicts(history, staged.where(H.in_scope(scope)), as_of)
    if not late.isEmpty():
        raise ValueError(f"history holds versions after {as_of} for {late.count()} staged keys")
    result = H.merge_history(history, staged, registry, as_of, scope=scope, materialize=True, exact=exact)
    H.new_version_sources(result.classified, registry, result.source)
    report = result.report.first().asDict()
    version = history_store.publish(spark, store_root, {
        "history": result.next_history,
        "staged": result.staged,
        "quarantine": H.quarantined_rows(staged.where(H.in_scope(scope))),
    }, after=base, changed={"history": sources})
    log.info("mapping sync of %s published version %d: %s", result.source, version, report)
    return {**report, "version": version}


def read_results(spark: SparkSession, store_root: str) -> DataFrame:
    """The published history, staged rows and quarantine as one table, told apart by ``part``."""
    version = history_store.current_version(spark, store_root)
    columns = StructType.fromDDL(f"part STRING, {SCHEMAS['s2t_mapping']}, apply_f INT, reason STRING")
    rows = None
    for part in ("history", "staged", "quarantine"):
        stored = history_store.read_version(spark, store_root, version, part).withColumn("part", F.lit(part))
        stored = stored.select(*((F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns))
        rows = stored if rows is None else rows.union(stored)
    return rows
