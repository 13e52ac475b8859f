"""Keys found from the data: the smallest sets of columns that tell all rows apart.

Two rows that agree in some columns rule out every key within these. So each
known pair asks for a column in which its rows differ, and the smallest sets
that meet all these demands are the candidates. Spark checks the candidates
against the rows; each that fails brings new pairs, until all hold.

A check sends one hash of each row and candidate over the network. Only rows
whose hashes occur twice are compared by their values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.session import cut_lineage, stored

#: Rows that rule out most candidates before all rows are looked at.
SAMPLE_ROWS = 50_000
#: Candidates that one job checks.
TOGETHER = 64
#: Hashes found twice of which the rows are compared, for each candidate.
COMPARED = 1_000


def smallest_covers(demands: Iterable[frozenset]) -> set[frozenset]:
    """The smallest sets that share a member with each of ``demands``."""
    covers = {frozenset()}
    for demand in demands:
        met = {c for c in covers if c & demand}
        grown = {c | {x} for c in covers - met for x in demand}
        covers = met | {g for g in grown if not any(c < g or c in met and c == g for c in met | grown)}
    return covers


def _different_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` as text, their columns numbered."""
    return stored(df.select(*(F.col(f"`{c}`").cast("string").alias(str(n)) for n, c in enumerate(df.columns))).distinct())


def _hashed(rows: DataFrame, sets: list[frozenset], *kept: Column) -> DataFrame:
    """For each row and each of ``sets``, the set's place and a hash of its values. A null's hash is unlike that of any text."""
    hashes = rows.select(*kept, *(F.xxhash64(c).alias(f"h{c}") for c in rows.columns))
    each = F.array(*(F.xxhash64(*(f"h{c}" for c in sorted(s))) for s in sets))
    return hashes.select(*hashes.columns[:len(kept)], F.posexplode(each).alias("set", "hash"))


def _clashes(rows: DataFrame, sets: list[frozenset]) -> dict[frozenset, set[frozenset]]:
    """For each of ``sets`` that does not tell all ``rows`` apart, the places in which some of the equal ones differ."""
    # Nearly all hashes differ, so there is nothing to count before they are sent.
    twice = _hashed(rows, sets).repartition("set", "hash").groupBy("set", "hash").count().where("count > 1")
    number = F.row_number().over(Window.partitionBy("set").orderBy("hash"))
    twice = cut_lineage(twice.select("set", "hash", number.alias("n")).where(F.col("n") <= COMPARED).drop("n"))
    if twice.isEmpty():
        return {}
    likely = _hashed(rows, sets, F.array(*rows.columns).alias("cells")).join(F.broadcast(twice), ["set", "hash"])
    chosen = F.array(*(F.array(*(F.lit(n) for n in sorted(s))) for s in sets))
    value = F.transform(F.get(chosen, F.col("set")), lambda n: F.get("cells", n))
    same = likely.groupBy("set", value.alias("value")).agg(F.min("cells").alias("a"), F.max("cells").alias("b")).where("a != b")
    differ = F.zip_with("a", "b", lambda a, b: ~a.eqNullSafe(b))
    found: dict[frozenset, set[frozenset]] = {}
    for row in same.select("set", differ.alias("differ")).distinct().collect():
        found.setdefault(sets[row["set"]], set()).add(frozenset(n for n, d in enumerate(row["differ"]) if d))
    return found


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """All minimal keys of the distinct rows of ``df``, each a sorted list of columns.

    Null equals null, and values compare as their text. A table with one row or
    none is told apart by any column.
    """
    return _minimal_keys(_different_rows(df), df.columns)


def _minimal_keys(rows: DataFrame, columns: list[str]) -> list[list[str]]:
    """``minimal_keys`` for the ``_different_rows`` of a table with these ``columns``."""
    n = rows.count()
    demands, stages = {frozenset(range(len(columns)))}, [rows]
    if n > 2 * SAMPLE_ROWS:
        stages.insert(0, cut_lineage(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(n // SAMPLE_ROWS)) == 0)))
    for part in stages:
        holds: set[frozenset] = set()
        while open_sets := sorted(smallest_covers(sorted(demands, key=lambda d: (len(d), sorted(d)))) - holds, key=sorted)[:TOGETHER]:
            clashes = _clashes(part, open_sets)
            holds |= {s for s in open_sets if s not in clashes}
            for found in clashes.values():
                demands |= found
            # A demand that holds another one's is met with it.
            demands = {d for d in demands if not any(e < d for e in demands)}
    return sorted(sorted(columns[n] for n in key) for key in smallest_covers(demands))


def key_report(df: DataFrame, declared: Iterable[str]) -> DataFrame:
    """One row per minimal key of ``df``, and one for the ``declared`` key.

    ``key_columns`` has the names in order, joined by commas; ``n_excess`` is how
    many distinct rows there are beyond the distinct values of these columns.
    """
    different, own = _different_rows(df), sorted(declared)
    keys = _minimal_keys(different, df.columns)
    rows = [(",".join(k), True, k == own, 0) for k in keys]
    if own not in keys:
        values = different.select(*(str(df.columns.index(c)) for c in own)).distinct()
        rows.append((",".join(own), False, True, different.count() - values.count()))
    return df.sparkSession.createDataFrame(rows, "key_columns string, is_minimal_key boolean, is_declared boolean, n_excess long")
