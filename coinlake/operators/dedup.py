"""Keeping one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(columns: Sequence[str]) -> list[Column]:
    """Latest first: every column descending, NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; exact repeats collapse.

    ``row_number() = 1`` over the key lets Spark apply a per-partition top-1
    (window group limit) before the shuffle, so repeated versions are thinned
    map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")
