"""Ratios computed so that every engine agrees on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_up_rate(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` rounded half up to 2 decimals, exactly, from two counts.

    Integer arithmetic, ``(200 * part + whole) div (2 * whole) / 100``, avoids the
    binary rounding of ``round(part / whole, 2)`` (29 of 200 gives 0.15 here).
    NULL when ``whole`` is 0 or NULL.
    """
    p = _c(part).cast("bigint")
    w = _c(whole).cast("bigint")
    num = p * 200 + w
    den = w * 2
    hundredths = F.when(w > 0, (num - num % den) / den)
    return (hundredths / F.lit(100.0)).cast("double")


def fraction(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))
