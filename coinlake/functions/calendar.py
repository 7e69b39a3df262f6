"""Calendar buckets in UTC (the session zone every job pins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour, as a timestamp."""
    return F.date_trunc("hour", _c(ts))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months between two month-start dates, as bigint."""
    return F.months_between(_c(later), _c(earlier)).cast("bigint")
