"""Exact positions and running sums inside groups, without one task per group.

A window ``row_number() over (partition by g order by v)`` sends each group to
a single task; when one group holds a third of all rows (a busy month, the
stablecoin among tokens) that task does a third of the work. Here rows are
range-partitioned on (group, order), so a large group is spread over many
ordered partitions. Each partition numbers its rows locally; a small table of
per-partition counts and sums gives every partition its offset inside the
group, and the two are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.lookup import bounded
from coinlake.session import work_root


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    peers: Sequence[Column],
    tie_break: Sequence[Column] = (),
    value: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1..n inside each group, ordered by ``peers`` then ``tie_break``).

    With ``value`` also add ``running`` (the sum of ``value`` over the rows of the
    group whose ``peers`` keys come before or equal this row's, so peers share
    one figure, as a RANGE frame does) and ``group_total``.

    Range partitioning uses only the ``peers`` keys, so peers never straddle two
    partitions. The partitioned, locally numbered rows are checkpointed into the
    session's checkpoint folder: sampled range bounds then cannot change if a
    lost partition is recomputed, and the lineage is cut.
    """
    spark = df.sparkSession
    work_root(spark)  # a reliable checkpoint folder
    keys = [F.col(g) for g in group]
    # Without a number, adaptive execution fits the partitions to the data's size.
    parts = [num_partitions] if num_partitions else []
    ranged = df.repartitionByRange(*parts, *keys, *peers).sortWithinPartitions(*keys, *peers, *tie_break)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)

    sums = [F.sum(value).alias("_s")] if value else []
    spans = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"), *sums)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")]
    if value:
        offsets += [
            F.sum("_s").over(earlier).alias("_before_sum"),
            F.sum("_s").over(Window.partitionBy(*group)).alias("group_total"),
        ]
    spans = spans.select("_pid", *group, "_first", *offsets)
    # One row per (partition, group) present in it: at most partitions + groups rows.
    spans, small = bounded(spans)
    joined = tagged.join(F.broadcast(spans) if small else spans, on=["_pid", *group], how="inner")
    out = joined.withColumn("position", (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint"))
    if value:
        # Peers share a running figure: a RANGE frame inside each (balanced) partition.
        local = Window.partitionBy("_pid", *group).orderBy(*peers).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        local_sum = F.sum(value).over(local)
        running = F.when(F.col("_before_sum").isNull(), local_sum).otherwise(
            F.coalesce(local_sum, F.lit(0)) + F.col("_before_sum")
        )
        out = out.withColumn("running", running)
    return out.drop("_pid", "_mid", "_first", "_before", "_before_sum")


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str] = (),
    num_partitions: int | None = None,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1..n inside each group in ``order`` (ties in arbitrary order)."""
    out = ordered_scan(df, group, order, num_partitions=num_partitions)
    return out.withColumnRenamed("position", name) if name != "position" else out
