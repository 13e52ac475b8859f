"""Distinct counts that add up: a small summary per session, merged for any set of sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A summary has up to 2 ** PRECISION bytes; the standard error of a count is then 0.8 %.
PRECISION = 14


def _pair(bk: str, gk: str) -> Column:
    """Text that is equal for equal pairs only, null equal to null."""
    return F.concat(F.length(bk).cast("string"), F.lit(":"), F.col(bk), F.coalesce(F.concat(F.lit("="), F.col(gk)), F.lit("")))


def key_summaries(keys: DataFrame, session: str = "ssn") -> DataFrame:
    """``session`` and ``summary`` of its distinct (``bk``, ``gk``); a new session needs no other one's rows.

    Repeated keys change nothing. A null ``bk`` is left out. The summary is built
    before the shuffle, so a task sends a few kilobytes per session.
    """
    return keys.groupBy(session).agg(F.hll_sketch_agg(_pair("bk", "gk"), F.lit(PRECISION)).alias("summary"))


def distinct_in(summaries: DataFrame) -> DataFrame:
    """One row with ``n_keys``, about how many distinct keys the sessions of ``summaries`` have together."""
    return summaries.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double"), F.lit(0.0)).alias("n_keys"))


def distinct_over_time(summaries: DataFrame, days: int = 7, session: str = "ssn") -> DataFrame:
    """Per session, about how many distinct keys the last ``days`` sessions (itself included) and all up to it have.

    Columns: ``session``, ``n_keys_recent`` and ``n_keys_to_date``. Numbers
    missing between sessions count as empty. Only the summaries are read: some
    kilobytes per session, which one task merges in order.
    """
    order = Window.orderBy(session)
    estimate = lambda frame: F.hll_sketch_estimate(F.hll_union_agg("summary").over(frame)).cast("double")
    return summaries.select(session, estimate(order.rangeBetween(1 - days, 0)).alias("n_keys_recent"),
                            estimate(order.rowsBetween(Window.unboundedPreceding, 0)).alias("n_keys_to_date"))
