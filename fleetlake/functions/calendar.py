"""Calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_of(ts: Column) -> Column:
    """The timestamp truncated to the whole second (the history's row key)."""
    return F.date_trunc("second", ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``; null for null."""
    return F.trunc(F.to_date(ts), "month")
