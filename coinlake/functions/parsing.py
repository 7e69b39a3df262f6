"""Strict parsing of the raw text columns.

Each parser returns the typed value, or NULL when the text does not parse or
does not fit the type. ``*_fails`` gives the matching validity test: true only
for a non-NULL text that does not parse, which is what the staging jobs
quarantine. No expression here raises, so one bad value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and up to 9 decimals.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]{0,9})?$"
# Times as the source writes them: yyyy-MM-dd H:mm:ss, one- or two-digit hour, optional fraction.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``; NULL if invalid or too large."""
    c = _c(col)
    typed = F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))
    return typed


def parse_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd H:mm:ss[.fraction]`` text, read in the session zone (UTC), to a timestamp.

    The pattern test fixes the layout; Spark's built-in string-to-timestamp cast
    then checks the calendar (no 30 February, no hour 24) several times faster
    than a formatter-based parse, with the same result on text of this layout.
    """
    c = _c(col)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp"))


def parse_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL if it is not a real calendar date."""
    c = _c(col)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def fails(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL raw text did not parse."""
    return _c(raw).isNotNull() & parsed.isNull()
