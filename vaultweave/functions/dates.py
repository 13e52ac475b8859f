"""Validity-range expressions of dated (type-2) tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity range.
OPEN_END = dt.date(9999, 12, 31)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def valid_at(as_of, eff_col: str = "eff_dt", end_col: str = "end_dt") -> Column:
    """True when ``eff_dt <= as_of <= end_dt``; a null date is never valid.

    Both ends are inclusive. The result is false, never null, so that its
    negation selects exactly the other rows.
    """
    day = F.lit(as_date(as_of))
    return F.coalesce((F.col(eff_col) <= day) & (day <= F.col(end_col)), F.lit(False))


def close_date(as_of) -> dt.date:
    """The end date given to a version closed by a load on ``as_of``."""
    return as_date(as_of) - dt.timedelta(days=1)


def inverted_range(eff_col: str = "eff_dt", end_col: str = "end_dt") -> Column:
    """True when the range is inverted; rows with a null date are not."""
    return F.coalesce(F.col(eff_col) > F.col(end_col), F.lit(False))
