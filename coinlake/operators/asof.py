"""As-of joins: for each row, the latest row of another table up to its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.ranges import PART, earlier_parts, in_ranges, so_far, with_carried


def as_of_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, values: Sequence[str], tie_break: str) -> DataFrame:
    """Every row of ``left`` once, with ``values`` of the latest row of ``right`` with the same ``by``.

    That row's time is at or before the left row's; of several at that time, the one with the greatest
    ``tie_break`` counts. Without such a row, or with a NULL key or time, the values are NULL.

    Both tables are sorted as one, and the last values are carried forward. Nothing is matched in
    pairs, and a busy key spreads over many tasks.
    """
    asked = left.select(F.col(by).alias("_by"), F.col(left_time).alias("_time"), F.lit(1).alias("_asks"), F.struct(*left.columns).alias("_row"))
    known = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(right_time).alias("_time"), F.lit(0).alias("_asks"), F.col(tie_break).alias("_tie"), F.struct(*values).alias("_value")
    )
    group, order = ["_by"], ["_time", "_asks", "_tie"]
    ranged = in_ranges(known.unionByName(asked, allowMissingColumns=True), group, order)
    latest = F.max_by("_value", F.when(F.col("_asks") == 0, F.struct("_time", "_tie"))).alias("_latest")
    carried = {"_carried": F.last("_latest", ignorenulls=True).over(earlier_parts(group))}
    found = with_carried(ranged, ranged.groupBy(PART, *group).agg(latest), group, carried)
    value = F.coalesce(F.last("_value", ignorenulls=True).over(so_far(group, order)), "_carried")
    matched = found.withColumn("_found", value).where("_asks = 1")
    return matched.select("_row.*", *[F.col(f"_found.{v}").alias(v) for v in values])
