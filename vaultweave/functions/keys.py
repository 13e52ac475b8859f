"""Business keys, composite keys and change hashes as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text of a missing business key; a null key and a real '-1' share it.
NULL_KEY = "-1"
# Separator of composite business keys (not escaped inside values).
COMPOSITE_SEPARATOR = "||"
# Replacement of null columns inside the change hash.
HASH_NULL = "-1"


def _reject_float(df: DataFrame | None, names: Sequence[str]) -> None:
    if df is None:
        return
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in names:
        if isinstance(types.get(name), (DoubleType, FloatType)):
            raise TypeError(
                f"key column {name!r} is floating point; its text form is not "
                "stable enough to identify a business key")


def key_text(column: str | Column) -> Column:
    """A key column as text: integers as plain decimals, strings unchanged."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def business_key(column: str, df: DataFrame | None = None) -> Column:
    """Key text of one referencing column; NULL becomes ``'-1'``."""
    _reject_float(df, [column])
    return F.coalesce(key_text(column), F.lit(NULL_KEY))


def composite_key(columns: Sequence[str], df: DataFrame | None = None,
                  sort: bool = True) -> Column:
    """Composite key text: parts in name order joined by ``'||'``.

    A null part is written as empty text (so it equals ``''``); when every part
    is null the key is ``'-1'``.
    """
    names = sorted(columns, key=lambda n: n.encode("utf-8")) if sort else list(columns)
    if not names:
        raise ValueError("a composite key needs at least one column")
    _reject_float(df, names)
    all_null = F.lit(True)
    for name in names:
        all_null = all_null & F.col(name).isNull()
    joined = F.concat_ws(COMPOSITE_SEPARATOR,
                         *[F.coalesce(key_text(n), F.lit("")) for n in names])
    return F.when(all_null, F.lit(NULL_KEY)).otherwise(joined)


def hash_diff(columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 over the columns concatenated without separator.

    Each null is replaced by ``'-1'`` first, so null and ``'-1'`` hash alike
    and ``('ab', 'c')`` equals ``('a', 'bc')``; that is the stored hash's
    definition, kept for compatibility with existing history.
    """
    return F.md5(F.concat(*[F.coalesce(key_text(c), F.lit(HASH_NULL)) for c in columns]))


def exact_values(columns: Sequence[str]) -> Column:
    """The columns' texts as an array, for comparing them one by one.

    Equal only where each column is equal, null with null: unlike ``hash_diff``
    it tells null from ``'-1'`` and ``('ab', 'c')`` from ``('a', 'bc')``.
    """
    return F.array(*[key_text(c) for c in columns])


def null_safe_key_columns(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Split a nullable key column into a non-null value and a null flag.

    Joining and grouping on ``(<c>_v, <c>_n)`` with plain equality is the same
    as null-safe equality on ``<c>``, but lets a ``distinct`` and a following
    equi-join share one hash partitioning instead of shuffling twice.
    """
    p = prefix or column
    return (df.withColumn(f"{p}_v", F.coalesce(F.col(column), F.lit("")))
              .withColumn(f"{p}_n", F.col(column).isNull())
              .drop(column))


def restore_null_safe(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Inverse of :func:`null_safe_key_columns`."""
    p = prefix or column
    return (df.withColumn(column, F.when(F.col(f"{p}_n"), F.lit(None).cast("string"))
                          .otherwise(F.col(f"{p}_v")))
              .drop(f"{p}_v", f"{p}_n"))
