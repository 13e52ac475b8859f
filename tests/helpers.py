"""Comparing DataFrames with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _json_value(v):
    """Canonical text of a JSON value, so equal values compare equal."""
    import json

    if not isinstance(v, str):
        return v
    try:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False, separators=(",", ":"))
    except ValueError:
        return v


def _row(values, json_positions) -> tuple:
    return tuple(_json_value(_norm(v)) if i in json_positions else _norm(v) for i, v in enumerate(values))


def rows_of_spark(df, json_positions=frozenset()) -> Counter:
    return Counter(_row(r, json_positions) for r in df.collect())


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    if base_dir not in _CONNECTIONS:
        con = duckdb.connect()
        for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
            name = os.path.basename(path)[:-len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[base_dir] = con
    return _CONNECTIONS[base_dir]


def rows_of_sql(sql: str, base_dir: str, json_positions=frozenset()) -> Counter:
    return Counter(_row(r, json_positions) for r in duck(base_dir).execute(sql).fetchall())


def assert_same_rows(df, sql: str, base_dir: str, json_columns=()) -> None:
    positions = frozenset(i for i, c in enumerate(df.columns) if c in json_columns)
    got, want = rows_of_spark(df, positions), rows_of_sql(sql, base_dir, positions)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
