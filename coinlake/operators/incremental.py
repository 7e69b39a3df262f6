"""Incremental loads: the high-water mark, keyed upserts and latest-wins merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.operators.dedup import latest_per_key
from coinlake.operators.lookup import bounded


def high_water_mark(target: DataFrame | None, ts_col: str) -> int | None:
    """The target's greatest ``ts_col`` in microseconds since 1970; None for an absent or empty target.

    A number means the same instant wherever the driver runs.

    One small aggregate; the value is then passed on as a literal so the filter
    on the next extract reaches the Parquet scan.
    """
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(ts_col)).alias("mark")).first()["mark"]


def newer_than(delta: DataFrame, ts_col: str, mark: int | None, lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows strictly above ``mark`` (minus ``lookback``); everything when there is no mark."""
    if mark is None:
        return delta
    bound = mark - lookback // dt.timedelta(microseconds=1) if lookback else mark
    return delta.where(F.col(ts_col) > F.timestamp_micros(F.lit(bound)))


def at_or_below(delta: DataFrame, ts_col: str, mark: int | None) -> DataFrame:
    """Rows an incremental run drops: at or below the mark."""
    if mark is None:
        return delta.limit(0)
    return delta.where(F.col(ts_col) <= F.timestamp_micros(F.lit(mark)))


def _key_filter(keys: DataFrame, key: str) -> tuple[DataFrame, bool]:
    return bounded(keys.select(key).distinct())


def upsert(target: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    """Replace every target row whose key occurs in ``delta`` and add all delta rows.

    Nothing else is deleted; target rows with a NULL key never match. The delta's
    keys are broadcast when they are few, so the target is not shuffled at all.
    """
    if target is None:
        return delta
    keys, small = _key_filter(delta, key)
    keys = F.broadcast(keys) if small else keys
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(delta)


def merge_latest(
    target: DataFrame | None,
    delta: DataFrame,
    key: str,
    order: Sequence[Column],
) -> DataFrame:
    """Merge where a delta row replaces the stored row only if it wins under ``order``.

    Only target rows whose key occurs in ``delta`` take part in the comparison;
    the rest pass through untouched. On a full tie the stored row stays, so
    replaying a delta changes nothing.
    """
    if target is None:
        return latest_per_key(delta, key, order)
    keys, small = _key_filter(delta, key)
    keys_b = F.broadcast(keys) if small else keys
    untouched = target.join(keys_b, on=key, how="left_anti")
    touched = target.join(keys_b, on=key, how="left_semi").withColumn("_from_target", F.lit(1))
    incoming = delta.withColumn("_from_target", F.lit(0))
    contest = touched.unionByName(incoming)
    winners = latest_per_key(contest, key, [*order, F.col("_from_target").desc()]).drop("_from_target")
    return untouched.unionByName(winners)
