"""Choosing the load sessions (batches) a run takes."""

from __future__ import annotations

import json
import logging
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("vaultweave")


def parse_session_list(sessions) -> list[int]:
    """Read a session list such as ``[{"ssn": 1}, {"ssn": 2}]``.

    Accepts JSON text or already-parsed entries. Other fields of an entry are
    ignored; an entry without ``ssn`` is an error, and an empty list selects
    nothing.
    """
    entries = json.loads(sessions) if isinstance(sessions, (str, bytes)) else sessions
    if entries is None:
        raise ValueError("session list is null")
    if isinstance(entries, dict):
        entries = [entries]
    out: list[int] = []
    for entry in entries:
        if isinstance(entry, dict):
            if entry.get("ssn") is None:
                raise ValueError(f"session entry without ssn: {entry!r}")
            out.append(int(entry["ssn"]))
        else:
            out.append(int(entry))
    return out


def latest_session_id(df: DataFrame, column: str = "ssn") -> int | None:
    """The highest session number, or None for an empty table.

    Computed eagerly (a single-column aggregate) so that the session becomes a
    literal filter that reaches the scan and prunes ``ssn`` partitions.
    """
    return df.agg(F.max(column).alias("m")).first()["m"]


def latest_session(df: DataFrame, column: str = "ssn") -> DataFrame:
    """Rows of the latest session only; an empty table gives no rows and a warning."""
    latest = latest_session_id(df, column)
    if latest is None:
        log.warning("no load session found; nothing to load")
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(latest))


def select_sessions(df: DataFrame, sessions, column: str = "ssn") -> DataFrame:
    """Rows of the listed sessions (JSON list or parsed entries)."""
    ids = parse_session_list(sessions)
    if not ids:
        log.warning("empty session list; nothing to load")
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(sorted(set(ids))))


def choose_sessions(df: DataFrame, sessions=None, column: str = "ssn") -> DataFrame:
    """The latest session when ``sessions`` is None, else the listed ones."""
    if sessions is None:
        return latest_session(df, column)
    return select_sessions(df, sessions, column)
