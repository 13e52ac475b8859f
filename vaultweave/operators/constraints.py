"""Declared table layouts enforced on DataFrames.

Parquet does not enforce NOT NULL, key or length constraints, so they are
checked as queries: conforming a frame to its declared layout, and listing
the rows that breach a constraint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    default: object = None
    not_null: bool = False
    max_length: int | None = None


def conform_table(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Columns in declared order and type; omitted columns take their default.

    Present columns keep their values (an explicit null stays null); only
    columns the frame lacks are filled.
    """
    present = set(df.columns)
    cols = []
    for c in spec:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
    return df.select(*cols)


def not_null_violations(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """``('not_null:<column>', row_id)`` for each null in a NOT NULL column."""
    items = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]))
    return df.select(F.explode(items).alias("constraint_name"), F.col(row_id))


def key_violations(df: DataFrame, keys: Sequence[str], name: str, row_id: str,
                   nulls_conflict: bool = False) -> DataFrame:
    """Rows whose key is shared with another row, each listed.

    Duplicate keys are found with a grouped count (partial aggregation, so a
    hot key does not land in one task) and joined back to the rows. For
    UNIQUE semantics (``nulls_conflict=False``) a key with a null part never
    conflicts.
    """
    base = df
    if not nulls_conflict:
        for k in keys:
            base = base.where(F.col(k).isNotNull())
    dups = (base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select(*keys))
    return base.join(dups, on=list(keys), how="left_semi").select(F.lit(name).alias("constraint_name"), row_id)


def length_violations(df: DataFrame, limits: dict[str, int], keep: Sequence[str]) -> DataFrame:
    """One row per value longer than its declared length, in characters.

    All columns are checked in one scan: the breaching ``(column, length)``
    pairs of a row form an array that is exploded once. Nulls never breach.
    """
    items = F.array_compact(F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length")))
        for c, n in limits.items()]))
    return df.select(*keep, F.explode(items).alias("_v")).select(*keep, "_v.column_name", "_v.length")


def constraint_violations(df: DataFrame, spec: Sequence[ColumnSpec], row_id: str,
                          primary_key: Sequence[str] = (), unique: Sequence[Sequence[str]] = ()) -> DataFrame:
    """All breaches of a declared layout: ``(constraint_name, row_id)`` rows.

    ``pk_null`` and ``pk_duplicate`` for the primary key, ``not_null:<c>`` for
    NOT NULL columns, ``unique_<a>_<b>`` for UNIQUE keys (a null part never
    conflicts) and ``length:<c>`` for values longer than ``max_length``.
    """
    parts = []
    if primary_key:
        parts.append(df.where(any_null(primary_key)).select(F.lit("pk_null").alias("constraint_name"), row_id))
        parts.append(key_violations(df, primary_key, "pk_duplicate", row_id))
    not_null = [c.name for c in spec if c.not_null and c.name in df.columns]
    if not_null:
        parts.append(not_null_violations(df, not_null, row_id))
    for key in unique:
        parts.append(key_violations(df, key, "unique_" + "_".join(key), row_id))
    limits = {c.name: c.max_length for c in spec if c.max_length and c.name in df.columns}
    if limits:
        lengths = length_violations(df, limits, [row_id])
        parts.append(lengths.select(F.concat(F.lit("length:"), "column_name").alias("constraint_name"), row_id))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def any_null(columns: Sequence[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
