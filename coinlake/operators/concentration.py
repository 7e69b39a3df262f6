"""Concentration measures: shares of a total, Pareto rankings, top-k with ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.ratios import fraction
from coinlake.operators.ranking import ordered_scan


def pareto(
    totals: DataFrame,
    group: str,
    item: str,
    value: str,
    threshold: float = 0.81,
    distributed: bool = True,
) -> DataFrame:
    """Rank items by value inside each group and flag the top contributors.

    Adds ``pctg_pareto`` (the sum of all values at least this row's value, ties
    sharing one figure, over the group total, as double; NULL when the total is
    0), ``ranks`` (1..n by value descending, ties by item ascending; a NULL value
    ranks last and its share counts all values) and ``is_pareto`` (1 when
    ``pctg_pareto < threshold`` or the row ranks first).

    ``totals`` holds one row per (group, item). With ``distributed`` (the
    default) ranks and running shares come from a range-partitioned ordered scan,
    so a group with millions of items is spread over many tasks; otherwise from
    windows over each group (one task per group; fine for a few tokens).
    """
    by_value = F.col(value).desc_nulls_last()
    if distributed:
        scanned = ordered_scan(totals, [group], [by_value], [F.col(item).asc()], value=value)
        out = scanned.select(
            *totals.columns,
            fraction(F.col("running"), F.col("group_total")).alias("pctg_pareto"),
            F.col("position").alias("ranks"),
        )
        flag = F.when((F.col("pctg_pareto") < F.lit(threshold)) | (F.col("ranks") == 1), 1).otherwise(0)
        return out.withColumn("is_pareto", flag.cast("bigint"))
    cumulative = Window.partitionBy(group).orderBy(by_value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = Window.partitionBy(group).orderBy(by_value, F.col(item).asc())
    out = totals.select(
        "*",
        fraction(F.sum(value).over(cumulative), F.sum(value).over(whole)).alias("pctg_pareto"),
        F.row_number().over(ranked).cast("bigint").alias("ranks"),
    )
    flag = F.when((F.col("pctg_pareto") < F.lit(threshold)) | (F.col("ranks") == 1), 1).otherwise(0)
    return out.withColumn("is_pareto", flag.cast("bigint"))


def share_of_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Each row's value over the sum of all rows, as double; 0 when that sum is 0.

    Meant for small, already aggregated inputs (one row per token, per member):
    the grand total is a window over the whole frame.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.coalesce(fraction(F.col(value), total), F.lit(0.0)))


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger ``value``) is at most ``k``.

    The cut value is found with a distributed top-k (``orderBy().limit()``
    keeps only k rows per task); the ranks are then computed over the at most k
    distinct values above the cut, a table of proven size that is broadcast.
    NULL values never rank.
    """
    ranked_values = df.where(F.col(value).isNotNull())
    cut_row = ranked_values.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("cut"))
    cut = cut_row.first()["cut"]
    if cut is None:
        return df.limit(0).withColumn("rank", F.lit(None).cast("bigint"))
    kept = ranked_values.where(F.col(value) >= F.lit(cut))
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # At most k distinct values lie at or above the k-th largest one.
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias("rank"))
    return kept.join(F.broadcast(ranks), on=value, how="inner")
