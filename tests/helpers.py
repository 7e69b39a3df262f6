"""Helpers for building raw rows and comparing results in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from coinlake.sources.raw import RAW_SCHEMAS


def raw_frame(spark, table: str, rows: list[tuple]):
    """A raw table of the given all-string rows."""
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if abs(v) < 10**15 else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, drop=("updated_at", "ingested_at")):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), cols


def duck_rows(con, sql: str, cols: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
