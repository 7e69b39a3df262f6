"""The marts: token summary, monthly Pareto, user journey, cohort retention and
transfer outliers, each from the detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start
from coinlake.functions.codes import TRADE_STATUS_CODES, TRANSFER_STATUS_CODES
from coinlake.operators import activity as act
from coinlake.operators.concentration import pareto, share_of_total
from coinlake.operators.lookup import bounded
from coinlake.operators.quantiles import approx_quantiles, exact_quantiles
from coinlake.operators.quality import upper_fence_outliers
from coinlake.session import RunClock

IQR_K = 1.5
PARETO_SHARE = 0.81
QUARTILES = {"q1": 0.25, "q3": 0.75}


def with_status(details: DataFrame, codes: tuple[str, str, str]) -> DataFrame:
    """Rows with the first label of ``codes``.

    The label implies its key, which the facts hold already: Spark drops the other
    facts by it before it looks anything up.
    """
    label, key, _ = codes
    return details.where((F.col("status_id") == key) & (F.col("status") == label))


def filled(trade_details: DataFrame) -> DataFrame:
    return with_status(trade_details, TRADE_STATUS_CODES)


def successful(transfer_details: DataFrame) -> DataFrame:
    return with_status(transfer_details, TRANSFER_STATUS_CODES)


def token_summary(trade_details: DataFrame, token_dim: DataFrame, clock: RunClock) -> DataFrame:
    """Per token of the token dimension: distinct filled trades and rounded USD volume,
    with each token's share of both; tokens never filled get zeros."""
    per_token = filled(trade_details).groupBy("token_id").agg(
        F.count_distinct("trade_id").alias("trade"),
        F.round(F.sum("trade_amount_usd"), 0).cast("decimal(38,0)").alias("volume"),
    )
    out = token_dim.select("token_id").join(per_token, on="token_id", how="left").select(
        "token_id",
        F.coalesce(F.col("trade"), F.lit(0)).cast("bigint").alias("trade"),
        F.coalesce(F.col("volume"), F.lit(0).cast("decimal(38,0)")).alias("volume"),
    )
    out = share_of_total(out, "trade", "pct_trade")
    out = share_of_total(out, "volume", "pct_volume")
    return out.select("token_id", "trade", "pct_trade", "volume", "pct_volume", clock.stamp().alias("updated_at"))


def monthly_pareto(
    trade_details: DataFrame, item: str, threshold: float = PARETO_SHARE, distributed: bool = True
) -> DataFrame:
    """Per month and ``item`` (user or token): filled USD volume with Pareto rank and flag.

    Users per month grow with the business, so their ranking is spread over many
    tasks; tokens per month are few and use plain windows.
    """
    totals = filled(trade_details).groupBy(month_start("trade_created_time").alias("month"), item).agg(
        F.sum("trade_amount_usd").cast("decimal(38,18)").alias("total_trade_amount")
    )
    return pareto(totals, "month", item, "total_trade_amount", threshold, distributed=distributed).select(
        "month", item, "total_trade_amount", "pctg_pareto", "ranks", "is_pareto"
    )


def user_pareto_monthly(trade_details: DataFrame, clock: RunClock, threshold: float = PARETO_SHARE) -> DataFrame:
    return monthly_pareto(trade_details, "user_id", threshold).withColumn("updated_at", clock.stamp())


def user_journey(events: DataFrame, user_dim: DataFrame, clock: RunClock) -> DataFrame:
    """Per active user: first and last time per role, first product and role, flags.

    The signup date is the user's earliest one and is shown only for users with a
    filled trade.
    """
    j = act.journeys(events)
    signups = user_dim.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("signup_date").alias("_signup"))
    out = j.join(signups, on="user_id", how="left")
    return out.select(
        "user_id",
        F.when(F.col("is_trade"), F.col("_signup")).alias("signup_date"),
        "start_from",
        "start_as",
        "min_sender_time",
        "max_sender_time",
        "min_receiver_time",
        "max_receiver_time",
        "min_trade_time",
        "max_trade_time",
        "is_trade",
        "is_p2p",
        clock.stamp().alias("updated_at"),
    )


def segment_retention(events: DataFrame, segment: str, denominator: str, dense: bool) -> DataFrame:
    months = act.active_months(events.select("user_id", segment, "event_time"), [segment])
    counts = act.cohort_counts(months, [segment])
    return act.retention(counts, [segment], denominator=denominator, dense=dense)


def region_retention(events: DataFrame, clock: RunClock, denominator: str = "segment_first") -> DataFrame:
    """Monthly retention by user region; by default every cohort of a region is
    divided by the region's earliest cohort, which is how the region mart is defined."""
    out = segment_retention(events, "region", denominator, dense=False)
    return out.withColumn("updated_at", clock.stamp())


def category_retention(events: DataFrame, clock: RunClock) -> DataFrame:
    """Monthly retention by token category with empty months filled as 0."""
    out = segment_retention(events, "category", "cohort", dense=True)
    return out.select(
        "category",
        "first_month",
        "diff",
        F.col("total_users").alias("total_customers"),
        "total_users_first_month",
        "retention_rate",
        clock.stamp().alias("updated_at"),
    )


def token_amount_fences(transfer_details: DataFrame, exact: bool = True) -> DataFrame:
    """Per token: transfers counted, q1, median, q3 and the upper fence q3 + 1.5 IQR."""
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    rows = successful(transfer_details)
    q = exact_quantiles(rows, "token_id", "amount", probs) if exact else approx_quantiles(rows, "token_id", "amount", probs)
    return q.select(
        "token_id",
        F.col("n").cast("bigint").alias("transfers"),
        "q1",
        "median",
        "q3",
        (F.col("q3") + F.lit(IQR_K) * (F.col("q3") - F.col("q1"))).alias("upper_outlier"),
    )


def transfer_volume_outliers(transfer_details: DataFrame, exact: bool = True) -> DataFrame:
    """Successful transfers strictly above their token's upper fence, with the
    percent excess (rounded half away from zero; NULL for a zero fence)."""
    fences, small = bounded(token_amount_fences(transfer_details, exact).select("token_id", "upper_outlier"))
    rows = successful(transfer_details).where(F.col("amount").isNotNull())
    out = upper_fence_outliers(rows, "token_id", "amount", fences, "upper_outlier", broadcast=small)
    pct = F.round((F.col("amount").cast("double") / F.nullif(F.col("upper_outlier"), F.lit(0.0)) - 1) * 100, 0)
    return out.select(
        "transfer_id",
        "transfer_created_time",
        "sender_id",
        "receiver_id",
        "token_id",
        "amount",
        "upper_outlier",
        pct.cast("double").alias("pct_diff_to_outlier"),
    )
