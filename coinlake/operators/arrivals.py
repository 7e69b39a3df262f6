"""How far, and how early, something spreads through a network whose links exist at one moment each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.lookup import BROADCAST_ROW_LIMIT
from coinlake.session import work_root


def earliest_arrivals(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The earliest time at which each node is reached: (network, node, time).

    ``links`` has network, source, target and time; ``starts`` has network, node and time. A node that
    is reached at one time reaches the targets of its strictly later links, at the links' own times.

    Each round follows only nodes whose time improved, and only their links between the new
    time and the old one: later links were followed before. Rounds go on until nothing improves, so
    chains may have any length. No link is followed twice for the same reason.
    """
    work_root(links.sparkSession)
    links = links.where("source is not null and target is not null and time is not null").select("network", "source", "target", "time").checkpoint()
    first = starts.where("node is not null and time is not null").groupBy("network", "node").agg(F.min("time").alias("time"))
    reached = first.select("network", "node", "time", F.lit(None).cast("timestamp").alias("before"), F.lit(True).alias("improved")).checkpoint()
    while improved := reached.where("improved").count():
        front = reached.where("improved").select("network", F.col("node").alias("source"), F.col("time").alias("since"), "before")
        front = F.broadcast(front) if improved <= BROADCAST_ROW_LIMIT else front
        followed = links.join(front, ["network", "source"]).where("time > since and (before is null or time <= before)")
        arrivals = followed.groupBy("network", F.col("target").alias("node")).agg(F.min("time").alias("arrival"))
        both = reached.select("network", "node", F.col("time").alias("before")).join(arrivals, ["network", "node"], "full")
        better = F.col("arrival").isNotNull() & (F.col("before").isNull() | (F.col("arrival") < F.col("before")))
        reached = both.select("network", "node", F.least("before", "arrival").alias("time"), "before", better.alias("improved")).checkpoint()
    return reached.select("network", "node", "time")
