"""Satellites: the dated versions of each object's attributes, from the sessions that deliver them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_states(rows: DataFrame, key: str, session: str, changed_at: str, attributes: Sequence[str]) -> DataFrame:
    """The attributes of each ``key`` in each ``session``: those of its row with the latest ``changed_at``, null being earliest.

    If several such rows differ, ``rival`` holds the attributes of another of
    them; otherwise it is null. Repeated rows count once. All is found in one
    aggregation, so a key with very many rows is reduced before it is moved.
    """
    state = F.struct(*attributes)
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast(rows.schema[changed_at].dataType)
    # Of the latest rows, the first is the greatest and the second the least.
    best = rows.groupBy(key, session).agg(
        F.max(F.struct(F.col(changed_at).alias("at"), state.alias("state"))).state.alias("state"),
        F.min(F.struct(F.col(changed_at).isNull().alias("undated"), (epoch - F.col(changed_at)).alias("age"), state.alias("state"))).state.alias("least"))
    return best.select(key, session, "state.*", F.when(~F.col("state").eqNullSafe(F.col("least")), F.col("least")).alias("rival"))


def satellite_versions(states: DataFrame, key: str, session: str, attributes: Sequence[str]) -> DataFrame:
    """One row per version of a ``key``: ``from_<session>``, ``to_<session>`` (null for the last) and its attributes.

    A state equal to the one before it opens no version; states with a
    ``rival`` are left out. A key has at most one state per session, which
    bounds the rows that are sorted together.
    """
    window = Window.partitionBy(key).orderBy(session)
    state = F.struct(*attributes)
    opened: Column = ~F.lag(state).over(window).eqNullSafe(state)
    versions = states.where("rival IS NULL").withColumn("opened", opened).where("opened")
    return versions.select(key, F.col(session).alias(f"from_{session}"), (F.lead(session).over(window) - 1).alias(f"to_{session}"), *attributes)
