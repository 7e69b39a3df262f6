"""Count the points in each of many boxes without pairing them up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.operators.ranges import PART, earlier_parts, in_ranges, so_far, with_carried

#: At the same place a box's lower edge comes before the points, and its upper edge after them.
LOWER, POINT, UPPER = 0, 1, 2


def points_before(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each row with ``before``, how many points of its group come earlier by ``at``, ``turn`` and ``id``."""
    order = ["at", "turn", "id"]
    points = F.count(F.when(F.col("turn") == POINT, 1))
    ranged = in_ranges(rows, group, order)
    carried = {"_earlier": F.sum("_own").over(earlier_parts(group))}
    found = with_carried(ranged, ranged.groupBy(PART, *group).agg(points.alias("_own")), group, carried)
    return found.withColumn("before", points.over(so_far(group, order, -1)) + F.coalesce("_earlier", F.lit(0))).drop(PART, "_earlier")


def _shifted(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits.cast("int"))


def _levels(length: Column) -> Column:
    """0 up to the number of the highest bit in ``length``."""
    return F.sequence(F.lit(0), F.length(F.bin(length)) - 1)


def _blocks(first: Column, end: Column) -> Column:
    """The fewest blocks that make up ``first`` to ``end - 1``; block b of level k holds b * 2^k up to the next one."""

    def of_level(level: Column) -> Column:
        low, high = -_shifted(-first, level), _shifted(end, level)
        block = lambda odd, number: F.when((low < high) & (odd % 2 == 1), F.struct(level.alias("level"), number.alias("block")))
        return F.filter(F.array(block(low, low), block(high, high - 1)), lambda found: found.isNotNull())

    return F.flatten(F.transform(_levels(end - first), of_level))


def count_in_boxes(points: DataFrame, boxes: DataFrame, by: Sequence[str]) -> DataFrame:
    """``id`` and ``points`` of every box that holds a point with the same ``by``; edges belong to it.

    ``points`` has ``id``, ``x`` and ``y``; ``boxes`` has ``id``, ``x_from``, ``x_to``, ``y_from`` and ``y_to``. Ids are
    unique in each, and no column of ``by`` is NULL.

    Points are numbered along x, which turns a box's sides into a run of numbers. The run is cut
    into blocks whose sizes are powers of two, and each block's points are counted along y. So n points
    and boxes take about n * log(n) rows, even if every box holds every point.
    """
    edge = lambda side, turn: F.struct(F.col(side).alias("at"), F.lit(turn).alias("turn"))
    sides = boxes.select(*by, "id", "y_from", "y_to", F.inline(F.array(edge("x_from", LOWER), edge("x_to", UPPER))))
    numbered = points_before(
        points.select(*by, "id", "y", F.col("x").alias("at"), F.lit(POINT).alias("turn")).unionByName(sides, allowMissingColumns=True), by
    )
    side = lambda turn: F.max(F.when(F.col("turn") == turn, F.col("before")))
    runs = numbered.where(F.col("turn") != POINT).groupBy(*by, "id", "y_from", "y_to").agg(side(LOWER).alias("first"), side(UPPER).alias("end"))
    runs = runs.where("end > first")

    longest = runs.groupBy(*by).agg(F.max(F.col("end") - F.col("first")).alias("longest"))
    level = lambda k: F.struct(k.alias("level"), _shifted(F.col("before"), k).alias("block"))
    held = numbered.where(F.col("turn") == POINT).join(longest, list(by)).select(
        *by, "id", F.col("y").alias("at"), F.lit(POINT).alias("turn"), F.inline(F.transform(_levels(F.col("longest")), level))
    )
    asked = runs.select(*by, "id", "y_from", "y_to", F.inline(_blocks(F.col("first"), F.col("end"))))
    asked = asked.select(*by, "id", "level", "block", F.inline(F.array(edge("y_from", LOWER), edge("y_to", UPPER))))
    counted = points_before(held.unionByName(asked, allowMissingColumns=True), [*by, "level", "block"]).where(F.col("turn") != POINT)
    within = F.sum(F.when(F.col("turn") == UPPER, F.col("before")).otherwise(-F.col("before")))
    return counted.groupBy("id").agg(within.alias("points")).where("points > 0")
