"""User activity across roles: journeys, cohorts and retention.

Trades, sends and receipts are turned into one table of (user, role, time,
region, category) events. Both roles of a transfer come from a single scan,
and every mart below aggregates that table once instead of joining per-role
summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start, months_between_starts
from coinlake.functions.ratios import half_up_rate

TRADER, SENDER, RECEIVER = "trader", "sender", "receiver"


def activity(trade_details: DataFrame, transfer_details: DataFrame, segments: Sequence[str] = ("region", "category")) -> DataFrame:
    """Successful activity: filled trades and successful sends and receipts.

    Columns: user_id, role, event_time, and those of region and category that ``segments`` names.
    """
    regions = "region" in segments
    trades = trade_details.where(F.col("status") == "FILLED").select(
        F.col("user_id"),
        F.lit(TRADER).alias("role"),
        F.col("trade_created_time").alias("event_time"),
        *segments,
    )

    def party(role: str) -> Column:
        region = [F.col(f"{role}_region").alias("region")] if regions else []
        return F.struct(F.col(f"{role}_id").alias("user_id"), F.lit(role).alias("role"), *region)

    transfers = transfer_details.where(F.col("status") == "SUCCESS").select(
        F.explode(F.array(party(SENDER), party(RECEIVER))).alias("p"),
        F.col("transfer_created_time").alias("event_time"),
        *[s for s in segments if s != "region"],
    )
    transfers = transfers.select("p.*", *[c for c in transfers.columns if c != "p"])
    return trades.unionByName(transfers)


def journeys(events: DataFrame) -> DataFrame:
    """Per user id (NULL ids form one row): first and last time in each role,
    the first product and role, and usage flags."""

    def first(role: str):
        return F.min(F.when(F.col("role") == role, F.col("event_time")))

    def last(role: str):
        return F.max(F.when(F.col("role") == role, F.col("event_time")))

    agg = events.groupBy("user_id").agg(
        first(SENDER).alias("min_sender_time"),
        last(SENDER).alias("max_sender_time"),
        first(RECEIVER).alias("min_receiver_time"),
        last(RECEIVER).alias("max_receiver_time"),
        first(TRADER).alias("min_trade_time"),
        last(TRADER).alias("max_trade_time"),
    )
    t, s, r = F.col("min_trade_time"), F.col("min_sender_time"), F.col("min_receiver_time")

    def strictly_first(x, others):
        cond = x.isNotNull()
        for o in others:
            cond = cond & (o.isNull() | (x < o))
        return cond

    start_from = F.when(strictly_first(t, [s, r]), "Trade").otherwise("P2P")
    start_as = (
        F.when(strictly_first(s, [r, t]), "Sender").when(strictly_first(r, [s, t]), "Receiver").otherwise("Trader")
    )
    return agg.select(
        "*",
        start_from.alias("start_from"),
        start_as.alias("start_as"),
        t.isNotNull().alias("is_trade"),
        (s.isNotNull() | r.isNotNull()).alias("is_p2p"),
    )


def active_months(events: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Distinct (user, segments..., month) with NULL users, segments and times dropped."""
    cols = ["user_id", *segments]
    kept = events.where(F.col("event_time").isNotNull())
    for c in cols:
        kept = kept.where(F.col(c).isNotNull())
    return kept.select(*cols, month_start("event_time").alias("month"))


def cohort_counts(months: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Active users per (segments..., first_month, diff).

    A (user, segments) pair's cohort is its earliest month. Repeats of a month go first, within each
    task already, so what is shuffled by user is at most one short row for each month.
    """
    months = months.distinct()
    first = F.min("month").over(Window.partitionBy("user_id", *segments)).alias("first_month")
    per_month = months.select(*segments, first, "month").groupBy(*segments, "first_month", "month").agg(F.count(F.lit(1)).alias("total_users"))
    return per_month.select(*segments, "first_month", months_between_starts("month", "first_month").alias("diff"), "total_users")


def retention(
    counts: DataFrame,
    segments: Sequence[str],
    denominator: str = "cohort",
    dense: bool = False,
) -> DataFrame:
    """Retention rates from cohort counts.

    ``denominator='cohort'`` divides by each cohort's own size (users at diff 0);
    ``'segment_first'`` divides every row of a segment by the size of its
    earliest cohort, as the region mart defines it. ``dense=True`` adds the
    missing offsets 0..(largest offset of the cohort) with 0 users.
    Output columns: segments..., first_month, diff, total_users,
    total_users_first_month, retention_rate.
    """
    cohort = [*segments, "first_month"]
    if dense:
        # A cohort has at most one entry for each calendar month, so its counts fit in one small map.
        users = F.map_from_entries(F.collect_list(F.struct("diff", "total_users")))
        per_cohort = counts.groupBy(*cohort).agg(users.alias("_users"), F.max("diff").cast("bigint").alias("_last"))
        grid = per_cohort.select(*cohort, "_users", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"))).alias("diff"))
        found = F.try_element_at("_users", F.col("diff").cast(counts.schema["diff"].dataType))
        counts = grid.select(*cohort, "diff", F.coalesce(found, F.lit(0)).alias("total_users"))
    if denominator == "cohort":
        size = F.max(F.when(F.col("diff") == 0, F.col("total_users"))).over(Window.partitionBy(*cohort))
    elif denominator == "segment_first":
        earliest = Window.partitionBy(*segments) if segments else Window.partitionBy()
        size = F.min_by(
            F.when(F.col("diff") == 0, F.col("total_users")), F.when(F.col("diff") == 0, F.col("first_month"))
        ).over(earliest)
    else:
        raise ValueError(f"unknown denominator {denominator!r}")
    out = counts.withColumn("total_users_first_month", size.cast("bigint"))
    return out.withColumn("retention_rate", half_up_rate("total_users", "total_users_first_month")).select(
        *cohort,
        F.col("diff").cast("bigint").alias("diff"),
        F.col("total_users").cast("bigint").alias("total_users"),
        "total_users_first_month",
        "retention_rate",
    )
