"""Running figures over ordered groups of any size.

Rows are sorted into ranges of (group, order), one for each partition, so a busy group spreads
over many. What a row needs from earlier rows of its group comes from two places: the rows before it
in its partition, and a small table with one summary for each partition that goes on with a group
an earlier one began.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinlake.session import work_root

PART = "_part"


def in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows with the number of their range in ``_part``.

    They are checkpointed: sampled bounds can't change then if a lost partition is computed again.
    """
    work_root(df.sparkSession)
    return df.repartitionByRange(*group, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def so_far(group: Sequence[str], order: Sequence[str], last: int = Window.currentRow) -> WindowSpec:
    """A row's range up to the row itself, or to ``last`` rows from it."""
    return Window.partitionBy(PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)


def earlier_parts(group: Sequence[str]) -> WindowSpec:
    """For a table with one row for each range and group: the group's earlier ranges."""
    return Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)


def with_carried(ranged: DataFrame, parts: DataFrame, group: Sequence[str], carried: dict[str, Column]) -> DataFrame:
    """Add what earlier ranges of a row's group sum up to; NULL in a group's first range.

    ``parts`` has one row for each range and group. As ranges are in order, only the first group of
    each can have begun earlier, so what is joined has at most one row for each partition.
    """
    begun = F.count(F.lit(1)).over(earlier_parts(group)) > 0
    going_on = parts.select(PART, *group, begun.alias("_begun"), *[c.alias(name) for name, c in carried.items()]).where("_begun")
    return ranged.join(F.broadcast(going_on.drop("_begun")), [PART, *group], "left")
