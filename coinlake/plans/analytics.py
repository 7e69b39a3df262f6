"""Further questions over the same warehouse: volumes by segment and day,
prices, positions, active users, retention views and the transfer network.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start, utc_day
from coinlake.functions.ratios import fraction
from coinlake.operators import activity as act
from coinlake.operators.concentration import top_k_with_ties
from coinlake.plans import marts
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.models import JOURNEYS_CTE, cohort_query_sql, monthly_pareto_sql
from coinlake.plans.sql_layers import with_layers
from coinlake.session import work_root



def zero_usd() -> F.Column:
    return F.lit(0).cast("decimal(38,18)")


def zero_units() -> F.Column:
    return F.lit(0).cast("decimal(38,9)")


def _exact_difference(a: F.Column, b: F.Column) -> F.Column:
    """``a - b`` for two decimal(38,9) sums without losing the ninth decimal.

    Spark widens the result of a difference by one digit; at 38 digits it
    drops a decimal place instead. Both sides fit 36 digits, so the difference
    is taken there and is exact.
    """
    return (a.cast("decimal(36,9)") - b.cast("decimal(36,9)")).cast("decimal(38,9)")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


def _filled_facts(wh: Warehouse) -> DataFrame:
    return wh.table("trade_facts").where(F.col("status_id") == "TST1")


def _successful_facts(wh: Warehouse) -> DataFrame:
    return wh.table("transfer_facts").where(F.col("status_id") == "PTST1")


# -- trading volume and prices ---------------------------------------------------


def token_pareto_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and token: filled USD volume, cumulative share, rank and top-81% flag."""
    return marts.monthly_pareto(_wh(spark, data_dir).table("trade_details"), "token_id", distributed=False)


def token_concentration_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: tokens traded, the top token and its share, and the Herfindahl index."""
    rows = _filled_facts(_wh(spark, data_dir)).where(
        F.col("trade_amount_usd").isNotNull() & F.col("token_id").isNotNull()
    )
    per_token = rows.groupBy(month_start("trade_created_time").alias("month"), "token_id").agg(
        F.sum("trade_amount_usd").alias("amount")
    )
    month_total = Window.partitionBy("month")
    shares = per_token.withColumn("_total", F.sum("amount").over(month_total)).where(F.col("_total") > 0)
    shares = shares.withColumn("share", fraction("amount", "_total"))
    return shares.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("tokens"),
        F.min_by("token_id", F.struct(F.negative("amount"), "token_id")).alias("top_token"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )


def _segment_volume(wh: Warehouse, segment: str) -> DataFrame:
    rows = marts.filled(wh.table("trade_details"))
    return rows.groupBy(month_start("trade_created_time").alias("month"), segment).agg(
        F.count_distinct("trade_id").cast("bigint").alias("trades"),
        F.count_distinct("user_id").cast("bigint").alias("traders"),
        F.sum("trade_amount_usd").cast("decimal(38,18)").alias("volume_usd"),
    )


def region_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and user region: filled trades, distinct traders and USD volume."""
    return _segment_volume(_wh(spark, data_dir), "region")


def category_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and token category: filled trades, distinct traders and USD volume."""
    return _segment_volume(_wh(spark, data_dir), "category")


def daily_exchange_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: filled trades, USD volume and traders; successful transfers and senders."""
    wh = _wh(spark, data_dir)
    trades = _filled_facts(wh).groupBy(utc_day("trade_created_time").alias("day")).agg(
        F.count(F.lit(1)).alias("filled_trades"),
        F.sum("trade_amount_usd").alias("volume_usd"),
        F.count_distinct("user_id").alias("traders"),
    )
    transfers = _successful_facts(wh).groupBy(utc_day("transfer_created_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender_id").alias("senders"),
    )
    both = trades.join(transfers, on="day", how="full")
    return both.select(
        "day",
        F.coalesce("filled_trades", F.lit(0)).cast("bigint").alias("filled_trades"),
        F.coalesce(F.col("volume_usd"), zero_usd()).cast("decimal(38,18)").alias("volume_usd"),
        F.coalesce("traders", F.lit(0)).cast("bigint").alias("traders"),
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
    )


def token_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and UTC day: open, high, low and close price of filled trades."""
    rows = _filled_facts(_wh(spark, data_dir)).where(F.col("token_id").isNotNull() & F.col("price_usd").isNotNull())
    when_first = F.struct("trade_created_time", "trade_id")
    return rows.groupBy("token_id", utc_day("trade_created_time").alias("day")).agg(
        F.min_by("price_usd", when_first).alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", when_first).alias("close"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.sum("quantity").cast("decimal(38,9)").alias("quantity"),
    )


def trade_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and month: final trades, those not filled, and their share."""
    facts = _wh(spark, data_dir).table("trade_facts")
    agg = facts.groupBy("token_id", month_start("trade_created_time").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count(F.when(F.col("status_id") == "TST2", 1)).cast("bigint").alias("not_filled"),
    )
    return agg.withColumn("failure_rate", fraction("not_filled", "trades"))


def trade_side_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and month: filled buy and sell USD volume and the buy share."""
    rows = _filled_facts(_wh(spark, data_dir))
    agg = rows.groupBy("token_id", month_start("trade_created_time").alias("month")).agg(
        F.sum(F.when(F.col("side_id") == "TSD1", F.col("trade_amount_usd"))).alias("buy_usd"),
        F.sum(F.when(F.col("side_id") == "TSD2", F.col("trade_amount_usd"))).alias("sell_usd"),
    )
    buy = F.coalesce(F.col("buy_usd"), zero_usd()).cast("decimal(38,18)")
    sell = F.coalesce(F.col("sell_usd"), zero_usd()).cast("decimal(38,18)")
    out = agg.select("token_id", "month", buy.alias("buy_usd"), sell.alias("sell_usd"))
    return out.withColumn(
        "buy_share", fraction(F.col("buy_usd"), F.col("buy_usd").cast("double") + F.col("sell_usd").cast("double"))
    )


def top_traders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k users with the largest all-time filled USD volume, ties at the cut kept.

    ``share`` is a user's part of the volume of all users.
    """
    rows = _filled_facts(_wh(spark, data_dir)).where(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.sum("trade_amount_usd").cast("decimal(38,18)").alias("volume_usd"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
    )
    work_root(spark)
    per_user = per_user.checkpoint()  # the ranking and the total read it
    top = top_k_with_ties(per_user, "volume_usd", k)
    total = per_user.agg(F.sum("volume_usd").alias("_all")).first()["_all"]
    return top.select(
        "user_id", "volume_usd", "trades", "rank", fraction(F.col("volume_usd"), F.lit(total)).alias("share")
    )


def user_token_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and token: quantity bought and sold in filled trades and the net position."""
    rows = _filled_facts(_wh(spark, data_dir)).where(F.col("user_id").isNotNull() & F.col("token_id").isNotNull())
    buy = F.col("side_id") == "TSD1"
    sell = F.col("side_id") == "TSD2"
    agg = rows.groupBy("user_id", "token_id").agg(
        F.sum(F.when(buy, F.col("quantity"))).alias("b"),
        F.sum(F.when(sell, F.col("quantity"))).alias("s"),
        F.sum(F.when(buy, F.col("trade_amount_usd"))).alias("bu"),
        F.sum(F.when(sell, F.col("trade_amount_usd"))).alias("su"),
    )
    bought = F.coalesce(F.col("b"), zero_units()).cast("decimal(38,9)")
    sold = F.coalesce(F.col("s"), zero_units()).cast("decimal(38,9)")
    return agg.select(
        "user_id",
        "token_id",
        bought.alias("bought"),
        sold.alias("sold"),
        _exact_difference(bought, sold).alias("net"),
        F.coalesce(F.col("bu"), zero_usd()).cast("decimal(38,18)").alias("buy_usd"),
        F.coalesce(F.col("su"), zero_usd()).cast("decimal(38,18)").alias("sell_usd"),
    )


def user_monthly_cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and active month: filled USD volume of the month and the running total."""
    rows = _filled_facts(_wh(spark, data_dir)).where(F.col("user_id").isNotNull())
    monthly = rows.groupBy("user_id", month_start("trade_created_time").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.coalesce(F.sum("trade_amount_usd"), zero_usd()).cast("decimal(38,18)").alias("month_volume"),
    )
    # One window partition per user holds at most one row per calendar month.
    to_date = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "user_id",
        "month",
        "trades",
        "month_volume",
        F.sum("month_volume").over(to_date).cast("decimal(38,18)").alias("cumulative_volume"),
        F.count(F.lit(1)).over(to_date).cast("bigint").alias("active_months"),
    )


# -- active users and retention -------------------------------------------------------


def _role_months(wh: Warehouse) -> DataFrame:
    ev = wh.events(()).where(F.col("event_time").isNotNull())
    return ev.select("user_id", "role", month_start("event_time").alias("month"))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: distinct traders, senders, receivers and users active in any role."""
    ev = _role_months(_wh(spark, data_dir))
    return ev.groupBy("month").agg(
        F.count_distinct(F.when(F.col("role") == act.TRADER, F.col("user_id"))).cast("bigint").alias("traders"),
        F.count_distinct(F.when(F.col("role") == act.SENDER, F.col("user_id"))).cast("bigint").alias("senders"),
        F.count_distinct(F.when(F.col("role") == act.RECEIVER, F.col("user_id"))).cast("bigint").alias("receivers"),
        F.count_distinct("user_id").cast("bigint").alias("active_users"),
    )


def monthly_growth(activity: DataFrame) -> DataFrame:
    """Per calendar month: users who are new, stayed, came back or were lost; ``activity`` has user_id and month.

    Each active month is compared with the user's previous and next one. A user has at most one row
    for each month, so no group is large.
    """
    per_user = Window.partitionBy("user_id").orderBy("month")
    previous, following = F.lag("month").over(per_user), F.lead("month").over(per_user)
    months = activity.where("user_id is not null and month is not null").select("user_id", "month").distinct()
    seen = months.select(
        "month",
        previous.isNull().alias("new"),
        (previous == F.add_months("month", -1)).alias("retained"),
        (following == F.add_months("month", 1)).alias("stays"),
    )
    count = lambda condition: F.count(F.when(condition, 1))
    counts = seen.groupBy("month").agg(
        F.count("*").alias("active_users"),
        count(F.col("new")).alias("new_users"),
        count(F.col("retained")).alias("retained_users"),
        count(~F.col("new") & ~F.col("retained")).alias("returned_users"),
        count(~F.coalesce("stays", F.lit(False))).alias("left_users"),
    )
    every = F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")))
    calendar = counts.agg(every.alias("month"))
    left = counts.select(F.add_months("month", 1).alias("month"), F.col("left_users").alias("lost_users"))
    filled = calendar.join(counts, "month", "left").join(left, "month", "left")
    names = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]
    return filled.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])


def user_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether growth comes from new users or from keeping those there are."""
    return monthly_growth(_role_months(_wh(spark, data_dir)))


def approx_monthly_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog estimates of active users by role, in bounded memory."""
    ev = _role_months(_wh(spark, data_dir))
    return ev.groupBy("month").agg(
        F.approx_count_distinct(F.when(F.col("role") == act.TRADER, F.col("user_id")), rsd).cast("bigint").alias("traders"),
        F.approx_count_distinct(F.when(F.col("role") == act.SENDER, F.col("user_id")), rsd).cast("bigint").alias("senders"),
        F.approx_count_distinct(F.when(F.col("role") == act.RECEIVER, F.col("user_id")), rsd).cast("bigint").alias("receivers"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"),
    )


def overall_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of all users by their first active month, empty months filled."""
    wh = _wh(spark, data_dir)
    ev = wh.events(()).withColumn("_all", F.lit("all"))
    months = act.active_months(ev.select("user_id", "_all", "event_time"), ["_all"])
    counts = act.cohort_counts(months, ["_all"])
    out = act.retention(counts, ["_all"], denominator="cohort", dense=True)
    return out.select(
        "first_month",
        "diff",
        "total_users",
        F.col("total_users_first_month").alias("cohort_size"),
        "retention_rate",
    )


def _journeys(wh: Warehouse) -> DataFrame:
    return marts.user_journey(wh.events(()), wh.table("user_dim"), wh.clock)


def retention_by_first_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention split by the role users started in: trader, sender or receiver."""
    wh = _wh(spark, data_dir)
    wh.reused |= {"stage_trades", "stage_transfers"}  # the activity is read twice
    starts = _journeys(wh).where(F.col("user_id").isNotNull()).select("user_id", "start_as")
    ev = wh.events(()).where(F.col("user_id").isNotNull()).join(starts, on="user_id", how="inner")
    months = act.active_months(ev.select("user_id", "start_as", "event_time"), ["start_as"])
    counts = act.cohort_counts(months, ["start_as"])
    out = act.retention(counts, ["start_as"], denominator="cohort", dense=False)
    return out.select(
        "start_as",
        "first_month",
        "diff",
        "total_users",
        F.col("total_users_first_month").alias("cohort_size"),
        "retention_rate",
    )


def _first_activity(j: DataFrame) -> F.Column:
    return F.least("min_trade_time", "min_sender_time", "min_receiver_time")


def first_touch_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first activity: how many users started with a trade, a send or a receipt."""
    j = _journeys(_wh(spark, data_dir)).where(F.col("user_id").isNotNull())
    j = j.withColumn("first_month", month_start(_first_activity(j)))
    counts = j.groupBy("first_month", "start_from", "start_as").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return counts.withColumn("share", fraction(F.col("users"), F.sum("users").over(Window.partitionBy("first_month"))))


def inactive_users(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Users whose last successful activity is more than ``days`` before the latest activity."""
    wh = _wh(spark, data_dir)
    wh.reused |= {"stage_trades", "stage_transfers"}  # the activity is read twice
    j = _journeys(wh).where(F.col("user_id").isNotNull())
    j = j.withColumn("last_activity", F.greatest("max_trade_time", "max_sender_time", "max_receiver_time"))
    # The latest activity of any user: one scalar aggregate over the same events.
    as_of = wh.events(()).where(F.col("user_id").isNotNull()).agg(F.unix_micros(F.max("event_time")).alias("as_of")).first()["as_of"]
    gap = F.timestamp_micros(F.lit(as_of)).cast("double") - F.col("last_activity").cast("double")
    out = j.where(gap > F.lit(days * 86400.0))
    return out.select(
        "user_id",
        "last_activity",
        F.floor(gap / 86400).cast("bigint").alias("days_inactive"),
        "start_from",
        "is_trade",
        "is_p2p",
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month: users who signed up and how many traded or used P2P transfers."""
    wh = _wh(spark, data_dir)
    signups = (
        wh.table("user_dim")
        .where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    j = _journeys(wh).where(F.col("user_id").isNotNull()).select("user_id", "is_trade", "is_p2p")
    both = signups.join(j, on="user_id", how="left")
    agg = both.groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("signed_up"),
        F.count(F.when(F.col("is_trade"), 1)).cast("bigint").alias("traded"),
        F.count(F.when(F.col("is_p2p"), 1)).cast("bigint").alias("used_p2p"),
    )
    return agg.select(
        "*", fraction("traded", "signed_up").alias("trade_rate"), fraction("used_p2p", "signed_up").alias("p2p_rate")
    )


def signup_after_first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose recorded signup date is later than their first successful activity."""
    wh = _wh(spark, data_dir)
    j = _journeys(wh).where(F.col("user_id").isNotNull())
    first = j.select("user_id", utc_day(_first_activity(j)).alias("first_activity_date")).where(
        F.col("first_activity_date").isNotNull()
    )
    signups = (
        wh.table("user_dim")
        .where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    both = first.join(signups, on="user_id", how="inner").where(F.col("signup_date") > F.col("first_activity_date"))
    return both.select(
        "user_id",
        "signup_date",
        "first_activity_date",
        F.datediff("signup_date", "first_activity_date").cast("bigint").alias("days_early"),
    )


def users_with_several_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users listed with more than one region, which splits them across region cohorts."""
    users = _wh(spark, data_dir).table("user_dim").where(F.col("user_id").isNotNull() & F.col("region").isNotNull())
    per_user = users.groupBy("user_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    per_user = per_user.withColumn("region_count", F.size("regions").cast("bigint"))
    return per_user.where(F.col("region_count") >= 2)


# -- transfers ---------------------------------------------------------------------------


def transfer_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and token: amounts received and sent in successful transfers, and the net."""
    rows = _successful_facts(_wh(spark, data_dir)).where(F.col("token_id").isNotNull() & F.col("amount").isNotNull())
    # A self-transfer touches its (user, token) pair once: its sending leg adds no count.
    self_leg = F.when(F.col("sender_id") == F.col("receiver_id"), 0).otherwise(1)
    legs = F.array(
        F.struct(F.col("receiver_id").alias("user_id"), F.col("amount").alias("received"), zero_units().alias("sent"), F.lit(1).alias("n")),
        F.struct(F.col("sender_id").alias("user_id"), zero_units().alias("received"), F.col("amount").alias("sent"), self_leg.alias("n")),
    )
    flat = rows.select("token_id", F.explode(legs).alias("l"))
    flat = flat.select("token_id", "l.*").where(F.col("user_id").isNotNull())
    agg = flat.groupBy("user_id", "token_id").agg(
        F.sum("received").cast("decimal(38,9)").alias("received"),
        F.sum("sent").cast("decimal(38,9)").alias("sent"),
        F.sum("n").cast("bigint").alias("transfers"),
    )
    return agg.select(
        "user_id", "token_id", "received", "sent", _exact_difference(F.col("received"), F.col("sent")).alias("net"), "transfers"
    )


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, receiver and token: count, amount and time span — the network's edges."""
    rows = _successful_facts(_wh(spark, data_dir)).where(
        F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull() & F.col("token_id").isNotNull()
    )
    return rows.groupBy("sender_id", "receiver_id", "token_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        F.sum("amount").cast("decimal(38,9)").alias("amount"),
        F.min("transfer_created_time").alias("first_time"),
        F.max("transfer_created_time").alias("last_time"),
    )


def region_transfer_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender region, receiver region and token: successful transfers and amounts."""
    rows = marts.successful(_wh(spark, data_dir).table("transfer_details"))
    return rows.groupBy("sender_region", "receiver_region", "token_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        F.count_distinct("transfer_id").cast("bigint").alias("distinct_transfers"),
        F.count_distinct("sender_id").cast("bigint").alias("senders"),
        F.count_distinct("receiver_id").cast("bigint").alias("receivers"),
        F.sum("amount").cast("decimal(38,9)").alias("amount"),
    )


def transfer_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and month: transfer rows that did not succeed, and their share."""
    facts = _wh(spark, data_dir).table("transfer_facts")
    agg = facts.groupBy("token_id", month_start("transfer_created_time").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transfers"),
        F.count(F.when(F.col("status_id") == "PTST2", 1)).cast("bigint").alias("not_success"),
    )
    return agg.withColumn("failure_rate", fraction("not_success", "transfers"))


def token_velocity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token and month: token units moved in successful transfers against units
    traded in filled trades, to see which tokens move more than they trade.

    velocity = transferred / traded as double (NULL when nothing was traded).
    Every transfer row counts; NULL tokens, amounts and quantities are left out.
    """
    wh = _wh(spark, data_dir)
    moved = (
        _successful_facts(wh)
        .where(F.col("token_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("token_id", month_start("transfer_created_time").alias("month"))
        .agg(F.sum("amount").alias("transferred"), F.count(F.lit(1)).alias("transfers"))
    )
    traded = (
        _filled_facts(wh)
        .where(F.col("token_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("token_id", month_start("trade_created_time").alias("month"))
        .agg(F.sum("quantity").alias("traded"), F.count(F.lit(1)).alias("trades"))
    )
    both = moved.join(traded, on=["token_id", "month"], how="full")
    return both.select(
        "token_id",
        "month",
        F.coalesce("transferred", zero_units()).cast("decimal(38,9)").alias("transferred"),
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("traded", zero_units()).cast("decimal(38,9)").alias("traded"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        fraction(F.col("transferred"), F.col("traded")).alias("velocity"),
    )


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose sender and receiver are the same user."""
    facts = _wh(spark, data_dir).table("transfer_facts")
    return facts.where(F.col("sender_id") == F.col("receiver_id")).select(
        "transfer_id", "sender_id", "token_id", "amount", "status_id", "transfer_created_time"
    )


# -- the same results in DuckDB SQL over the raw tables, for checking ------------------


_MONTH = "CAST(date_trunc('month', {0}) AS DATE)"

TOKEN_PARETO_MONTHLY_SQL = monthly_pareto_sql("token_id")

TOKEN_CONCENTRATION_MONTHLY_SQL = with_layers("""
, per_token AS (
  SELECT CAST(date_trunc('month', trade_created_time) AS DATE) AS month, token_id, sum(trade_amount_usd) AS amount
  FROM trade_facts WHERE status_id = 'TST1' AND trade_amount_usd IS NOT NULL AND token_id IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) AS share,
    sum(amount) OVER (PARTITION BY month) AS total
  FROM per_token
)
SELECT month, CAST(count(*) AS BIGINT) AS tokens, arg_min(token_id, (-amount, token_id)) AS top_token,
  max(share) AS top_share, sum(share * share) AS hhi
FROM shares WHERE total > 0 GROUP BY month""")


def _segment_volume_sql(segment: str) -> str:
    return with_layers(f"""
SELECT CAST(date_trunc('month', trade_created_time) AS DATE) AS month, {segment},
  CAST(count(DISTINCT trade_id) AS BIGINT) AS trades, CAST(count(DISTINCT user_id) AS BIGINT) AS traders,
  CAST(sum(trade_amount_usd) AS DECIMAL(38,18)) AS volume_usd
FROM trade_details WHERE status = 'FILLED' GROUP BY ALL""")


REGION_VOLUME_MONTHLY_SQL = _segment_volume_sql("region")
CATEGORY_VOLUME_MONTHLY_SQL = _segment_volume_sql("category")

DAILY_EXCHANGE_SUMMARY_SQL = with_layers("""
, t AS (
  SELECT CAST(trade_created_time AS DATE) AS day, count(*) AS filled_trades, sum(trade_amount_usd) AS volume_usd,
    count(DISTINCT user_id) AS traders
  FROM trade_facts WHERE status_id = 'TST1' GROUP BY ALL
), x AS (
  SELECT CAST(transfer_created_time AS DATE) AS day, count(*) AS transfers, count(DISTINCT sender_id) AS senders
  FROM transfer_facts WHERE status_id = 'PTST1' GROUP BY ALL
)
SELECT coalesce(t.day, x.day) AS day, CAST(coalesce(filled_trades, 0) AS BIGINT) AS filled_trades,
  CAST(coalesce(volume_usd, 0) AS DECIMAL(38,18)) AS volume_usd, CAST(coalesce(traders, 0) AS BIGINT) AS traders,
  CAST(coalesce(transfers, 0) AS BIGINT) AS transfers, CAST(coalesce(senders, 0) AS BIGINT) AS senders
FROM t FULL JOIN x ON t.day = x.day""")

TOKEN_DAILY_OHLC_SQL = with_layers("""
SELECT token_id, CAST(trade_created_time AS DATE) AS day,
  arg_min(price_usd, (trade_created_time, trade_id)) AS open, max(price_usd) AS high, min(price_usd) AS low,
  arg_max(price_usd, (trade_created_time, trade_id)) AS close, CAST(count(*) AS BIGINT) AS trades,
  CAST(sum(quantity) AS DECIMAL(38,9)) AS quantity
FROM trade_facts WHERE status_id = 'TST1' AND token_id IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL""")

TRADE_FAILURE_RATE_SQL = with_layers("""
SELECT token_id, CAST(date_trunc('month', trade_created_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trades,
  CAST(count(*) FILTER (WHERE status_id = 'TST2') AS BIGINT) AS not_filled,
  count(*) FILTER (WHERE status_id = 'TST2') / count(*) AS failure_rate
FROM trade_facts GROUP BY ALL""")

TRADE_SIDE_BALANCE_MONTHLY_SQL = with_layers("""
, agg AS (
  SELECT token_id, CAST(date_trunc('month', trade_created_time) AS DATE) AS month,
    CAST(coalesce(sum(trade_amount_usd) FILTER (WHERE side_id = 'TSD1'), 0) AS DECIMAL(38,18)) AS buy_usd,
    CAST(coalesce(sum(trade_amount_usd) FILTER (WHERE side_id = 'TSD2'), 0) AS DECIMAL(38,18)) AS sell_usd
  FROM trade_facts WHERE status_id = 'TST1' GROUP BY ALL
)
SELECT *, CAST(buy_usd AS DOUBLE) / nullif(CAST(buy_usd AS DOUBLE) + CAST(sell_usd AS DOUBLE), 0) AS buy_share FROM agg""")

TOP_TRADERS_SQL = with_layers("""
, per_user AS (
  SELECT user_id, CAST(sum(trade_amount_usd) AS DECIMAL(38,18)) AS volume_usd, CAST(count(*) AS BIGINT) AS trades
  FROM trade_facts WHERE status_id = 'TST1' AND user_id IS NOT NULL GROUP BY user_id
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY volume_usd DESC) AS BIGINT) AS rank FROM per_user WHERE volume_usd IS NOT NULL
), top AS (SELECT * FROM ranked WHERE rank <= 100)
SELECT user_id, volume_usd, trades, rank, CAST(volume_usd AS DOUBLE) / CAST((SELECT sum(volume_usd) FROM per_user) AS DOUBLE) AS share
FROM top""")

USER_TOKEN_POSITION_SQL = with_layers("""
, agg AS (
  SELECT user_id, token_id,
    CAST(coalesce(sum(quantity) FILTER (WHERE side_id = 'TSD1'), 0) AS DECIMAL(38,9)) AS bought,
    CAST(coalesce(sum(quantity) FILTER (WHERE side_id = 'TSD2'), 0) AS DECIMAL(38,9)) AS sold,
    CAST(coalesce(sum(trade_amount_usd) FILTER (WHERE side_id = 'TSD1'), 0) AS DECIMAL(38,18)) AS buy_usd,
    CAST(coalesce(sum(trade_amount_usd) FILTER (WHERE side_id = 'TSD2'), 0) AS DECIMAL(38,18)) AS sell_usd
  FROM trade_facts WHERE status_id = 'TST1' AND user_id IS NOT NULL AND token_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, token_id, bought, sold, CAST(bought - sold AS DECIMAL(38,9)) AS net, buy_usd, sell_usd FROM agg""")

USER_MONTHLY_CUMULATIVE_VOLUME_SQL = with_layers("""
, m AS (
  SELECT user_id, CAST(date_trunc('month', trade_created_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trades,
    CAST(coalesce(sum(trade_amount_usd), 0) AS DECIMAL(38,18)) AS month_volume
  FROM trade_facts WHERE status_id = 'TST1' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(month_volume) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(38,18)) AS cumulative_volume,
  CAST(count(*) OVER (PARTITION BY user_id ORDER BY month) AS BIGINT) AS active_months
FROM m""")

MONTHLY_ACTIVE_USERS_SQL = with_layers("""
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
  CAST(count(DISTINCT user_id) FILTER (WHERE role = 'trader') AS BIGINT) AS traders,
  CAST(count(DISTINCT user_id) FILTER (WHERE role = 'sender') AS BIGINT) AS senders,
  CAST(count(DISTINCT user_id) FILTER (WHERE role = 'receiver') AS BIGINT) AS receivers,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM events WHERE event_time IS NOT NULL GROUP BY ALL""")

USER_GROWTH_MONTHLY_SQL = with_layers("""
, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month
  FROM events WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
), seen AS (
  SELECT a.*, (SELECT min(month) FROM active b WHERE b.user_id = a.user_id) = month AS is_new,
    EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH) AS was_active
  FROM active a
)
SELECT c.month, count(user_id) AS active_users, count(*) FILTER (WHERE is_new) AS new_users,
  count(*) FILTER (WHERE was_active) AS retained_users, count(*) FILTER (WHERE NOT is_new AND NOT was_active) AS returned_users,
  (SELECT count(*) FROM active b WHERE b.month = c.month - INTERVAL 1 MONTH
    AND b.user_id NOT IN (SELECT user_id FROM active d WHERE d.month = c.month)) AS lost_users
FROM calendar c LEFT JOIN seen s ON c.month = s.month GROUP BY c.month""")

OVERALL_RETENTION_SQL = cohort_query_sql(
    "", "cohort", True,
    "SELECT first_month, diff, total_users, size AS cohort_size, retention_rate FROM final",
)

FIRST_TOUCH_MIX_MONTHLY_SQL = with_layers(JOURNEYS_CTE + """
, firsts AS (
  SELECT CAST(date_trunc('month', least(min_trade_time, min_sender_time, min_receiver_time)) AS DATE) AS first_month,
    start_from, start_as
  FROM journey WHERE user_id IS NOT NULL
), c AS (SELECT first_month, start_from, start_as, CAST(count(*) AS BIGINT) AS users FROM firsts GROUP BY ALL)
SELECT *, users / sum(users) OVER (PARTITION BY first_month) AS share FROM c""")

INACTIVE_USERS_SQL = with_layers(JOURNEYS_CTE + """
, la AS (
  SELECT *, greatest(max_trade_time, max_sender_time, max_receiver_time) AS last_activity FROM journey
  WHERE user_id IS NOT NULL
), latest AS (SELECT max(last_activity) AS as_of FROM la)
SELECT user_id, last_activity,
  CAST(floor((epoch(as_of) - epoch(last_activity)) / 86400) AS BIGINT) AS days_inactive, start_from, is_trade, is_p2p
FROM la, latest WHERE epoch(as_of) - epoch(last_activity) > 90 * 86400""")

SIGNUP_CONVERSION_SQL = with_layers(JOURNEYS_CTE + """
, su AS (
  SELECT user_id, min(signup_date) AS signup_date FROM user_dim
  WHERE user_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY user_id
), b AS (SELECT su.*, j.is_trade, j.is_p2p FROM su LEFT JOIN journey j ON su.user_id = j.user_id)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, CAST(count(*) AS BIGINT) AS signed_up,
  CAST(count(*) FILTER (WHERE is_trade) AS BIGINT) AS traded, CAST(count(*) FILTER (WHERE is_p2p) AS BIGINT) AS used_p2p,
  count(*) FILTER (WHERE is_trade) / count(*) AS trade_rate, count(*) FILTER (WHERE is_p2p) / count(*) AS p2p_rate
FROM b GROUP BY ALL""")

SIGNUP_AFTER_FIRST_ACTIVITY_SQL = with_layers(JOURNEYS_CTE + """
, fa AS (
  SELECT user_id, CAST(least(min_trade_time, min_sender_time, min_receiver_time) AS DATE) AS first_activity_date
  FROM journey WHERE user_id IS NOT NULL
), su AS (
  SELECT user_id, min(signup_date) AS signup_date FROM user_dim
  WHERE user_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY user_id
)
SELECT fa.user_id, su.signup_date, fa.first_activity_date,
  CAST(datediff('day', fa.first_activity_date, su.signup_date) AS BIGINT) AS days_early
FROM fa JOIN su ON fa.user_id = su.user_id WHERE su.signup_date > fa.first_activity_date""")

USERS_WITH_SEVERAL_REGIONS_SQL = with_layers("""
SELECT user_id, list_sort(list(DISTINCT region)) AS regions, CAST(count(DISTINCT region) AS BIGINT) AS region_count
FROM user_dim WHERE user_id IS NOT NULL AND region IS NOT NULL GROUP BY user_id HAVING count(DISTINCT region) >= 2""")

TRANSFER_NET_FLOW_SQL = with_layers("""
, ok AS (SELECT * FROM transfer_facts WHERE status_id = 'PTST1' AND token_id IS NOT NULL AND amount IS NOT NULL),
legs AS (
  SELECT receiver_id AS user_id, token_id, amount AS received, CAST(0 AS DECIMAL(38,9)) AS sent, 1 AS n FROM ok
  UNION ALL
  SELECT sender_id, token_id, CAST(0 AS DECIMAL(38,9)), amount,
    CASE WHEN sender_id = receiver_id THEN 0 ELSE 1 END FROM ok
), agg AS (
  SELECT user_id, token_id, CAST(sum(received) AS DECIMAL(38,9)) AS received, CAST(sum(sent) AS DECIMAL(38,9)) AS sent,
    CAST(sum(n) AS BIGINT) AS transfers
  FROM legs WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, token_id, received, sent, CAST(received - sent AS DECIMAL(38,9)) AS net, transfers FROM agg""")

TRANSFER_PAIRS_SQL = with_layers("""
SELECT sender_id, receiver_id, token_id, CAST(count(*) AS BIGINT) AS transfers, CAST(sum(amount) AS DECIMAL(38,9)) AS amount,
  min(transfer_created_time) AS first_time, max(transfer_created_time) AS last_time
FROM transfer_facts WHERE status_id = 'PTST1' AND sender_id IS NOT NULL AND receiver_id IS NOT NULL AND token_id IS NOT NULL
GROUP BY ALL""")

REGION_TRANSFER_CORRIDORS_SQL = with_layers("""
SELECT sender_region, receiver_region, token_id, CAST(count(*) AS BIGINT) AS transfers,
  CAST(count(DISTINCT transfer_id) AS BIGINT) AS distinct_transfers, CAST(count(DISTINCT sender_id) AS BIGINT) AS senders,
  CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers, CAST(sum(amount) AS DECIMAL(38,9)) AS amount
FROM transfer_details WHERE status = 'SUCCESS' GROUP BY ALL""")

TRANSFER_FAILURE_RATE_SQL = with_layers("""
SELECT token_id, CAST(date_trunc('month', transfer_created_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS transfers,
  CAST(count(*) FILTER (WHERE status_id = 'PTST2') AS BIGINT) AS not_success,
  count(*) FILTER (WHERE status_id = 'PTST2') / count(*) AS failure_rate
FROM transfer_facts GROUP BY ALL""")

SELF_TRANSFERS_SQL = with_layers("""
SELECT transfer_id, sender_id, token_id, amount, status_id, transfer_created_time FROM transfer_facts
WHERE sender_id = receiver_id""")

RETENTION_BY_FIRST_ROLE_SQL = cohort_query_sql(
    "start_as", "cohort", False,
    "SELECT seg AS start_as, first_month, diff, total_users, size AS cohort_size, retention_rate FROM final",
    source="role_events",
    prefix=JOURNEYS_CTE + """
, role_events AS (
  SELECT e.user_id, j.start_as, e.event_time FROM events e JOIN journey j ON e.user_id = j.user_id
  WHERE e.user_id IS NOT NULL
)""",
)

TOKEN_VELOCITY_MONTHLY_SQL = with_layers("""
, moved AS (
  SELECT token_id, CAST(date_trunc('month', transfer_created_time) AS DATE) AS month, sum(amount) AS transferred,
    count(*) AS transfers
  FROM transfer_facts WHERE status_id = 'PTST1' AND token_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), traded AS (
  SELECT token_id, CAST(date_trunc('month', trade_created_time) AS DATE) AS month, sum(quantity) AS traded,
    count(*) AS trades
  FROM trade_facts WHERE status_id = 'TST1' AND token_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT coalesce(m.token_id, t.token_id) AS token_id, coalesce(m.month, t.month) AS month,
  CAST(coalesce(transferred, 0) AS DECIMAL(38,9)) AS transferred, CAST(coalesce(transfers, 0) AS BIGINT) AS transfers,
  CAST(coalesce(traded, 0) AS DECIMAL(38,9)) AS traded, CAST(coalesce(trades, 0) AS BIGINT) AS trades,
  CAST(transferred AS DOUBLE) / nullif(CAST(traded AS DOUBLE), 0) AS velocity
FROM moved m FULL JOIN traded t ON m.token_id = t.token_id AND m.month = t.month""")
