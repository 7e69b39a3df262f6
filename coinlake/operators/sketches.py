"""Heavy hitters of weighted streams with Misra-Gries summaries.

Each partition keeps at most ``k`` counters. Adding a batch of (item, weight)
sums weights per item; when more than ``k`` counters remain, the (k+1)-th
largest value is subtracted from every counter and non-positive ones are
dropped. Every counter then underestimates its item's weight by at most
W / (k + 1), W being the partition's total weight. Summing the partitions'
counters keeps that bound for the whole input (errors add up to W / (k + 1)),
so the summaries merge with one small aggregate and no data is held per item.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.session import work_root

SUMMARY_SCHEMA = "item string, weight double, total double"


def _partition_summary(k: int):
    # Self-contained closure: Spark ships it to the Python workers by value.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf["weight"].astype("float64")
            total += float(w.sum())
            counters = counters.add(w.groupby(pdf["item"]).sum(), fill_value=0.0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype(str), "weight": counters.values, "total": 0.0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "weight": [0.0], "total": [total]})], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, item: str, weight: str, min_share: float, k: int = 2000) -> DataFrame:
    """Items carrying at least ``min_share`` of the total weight, with estimated shares.

    Guarantees, with eps = 1 / (k + 1): every item at or above ``min_share`` is
    reported, no item below ``min_share - eps`` is, and each reported share is
    within eps / 2 of the exact one. Weights must be non-negative.
    """
    rows = df.select(F.col(item).cast("string").alias("item"), F.col(weight).cast("double").alias("weight"))
    work_root(df.sparkSession)  # a reliable checkpoint folder
    # Kept, so that the total and the shares come from one pass over the input.
    summaries = rows.mapInPandas(_partition_summary(k), SUMMARY_SCHEMA).checkpoint()
    merged = summaries.groupBy("item").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
    grand = merged.agg(F.sum("total").alias("W")).first()["W"] or 0.0
    eps = 1.0 / (k + 1)
    if grand <= 0:
        return merged.where(F.lit(False)).select(F.col("item"), F.lit(0.0).alias("share"))
    est = (F.col("weight") / F.lit(grand)) + F.lit(eps / 2)
    return merged.where(F.col("item").isNotNull()).select("item", est.alias("share")).where(
        F.col("share") >= F.lit(min_share - eps / 2)
    )
