"""The warehouse layer: dimensions, facts and the wide detail tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.codes import SIDE_CODES, TRADE_STATUS_CODES, TRANSFER_STATUS_CODES, two_valued_code
from coinlake.operators.dedup import latest_per_key, version_order
from coinlake.operators.lookup import code_dimension, lookup, lookup_checked
from coinlake.session import RunClock

# Staged trade columns after the key, in table order: the version tie-break.
TRADE_VERSION_COLUMNS = [
    "trade_updated_time", "user_id", "token_id", "side", "price_usd", "quantity", "status", "trade_created_time",
]
TRANSFER_VERSION_COLUMNS = [
    "transfer_updated_time", "sender_id", "receiver_id", "token_id", "amount", "status", "transfer_created_time",
]

TRADE_FACT_COLUMNS = [
    "trade_id", "user_id", "token_id", "side_id", "price_usd", "quantity", "trade_amount_usd", "status_id",
    "trade_created_time", "trade_updated_time", "updated_at",
]
TRANSFER_FACT_COLUMNS = [
    "transfer_id", "sender_id", "receiver_id", "token_id", "amount", "status_id",
    "transfer_created_time", "transfer_updated_time", "updated_at",
]
TRADE_DETAIL_COLUMNS = [
    "trade_id", "user_id", "region", "token_id", "token_name", "category", "side_id", "side", "status_id", "status",
    "price_usd", "quantity", "trade_amount_usd", "trade_created_time", "trade_updated_time", "updated_at",
]
TRANSFER_DETAIL_COLUMNS = [
    "transfer_id", "sender_id", "sender_region", "receiver_id", "receiver_region", "token_id", "token_name",
    "category", "amount", "status_id", "status", "transfer_created_time", "transfer_updated_time", "updated_at",
]


def trade_version_order():
    """Latest version first: update time, then the other staged columns, NULL lowest."""
    return version_order(TRADE_VERSION_COLUMNS)


def transfer_version_order():
    return version_order(TRANSFER_VERSION_COLUMNS)


def user_dim(staged_users: DataFrame, clock: RunClock) -> DataFrame:
    """Staged users as they are; repeats stay and the key checks report them."""
    return staged_users.select("user_id", "region", "signup_date", clock.stamp().alias("updated_at"))


def token_dim(staged_tokens: DataFrame, clock: RunClock) -> DataFrame:
    return staged_tokens.select("token_id", "token_name", "category", clock.stamp().alias("updated_at"))


def trade_side_dim(staged_trades: DataFrame, clock: RunClock) -> DataFrame:
    """Observed sides: BUY gets the first key, every other label (NULL too) the second."""
    dim = code_dimension(staged_trades, "side", SIDE_CODES, "side_id", "side")
    return dim.select("side_id", "side", clock.stamp().alias("updated_at"))


def trade_status_dim(staged_trades: DataFrame, clock: RunClock) -> DataFrame:
    dim = code_dimension(staged_trades, "status", TRADE_STATUS_CODES, "status_id", "status")
    return dim.select("status_id", "status", clock.stamp().alias("updated_at"))


def transfer_status_dim(staged_transfers: DataFrame, clock: RunClock) -> DataFrame:
    dim = code_dimension(staged_transfers, "status", TRANSFER_STATUS_CODES, "status_id", "status")
    return dim.select("status_id", "status", clock.stamp().alias("updated_at"))


def encode_trades(staged_trades: DataFrame, clock: RunClock) -> DataFrame:
    """Encode side and status, add the exact USD notional (decimal(38,18))."""
    return staged_trades.select(
        "trade_id",
        "user_id",
        "token_id",
        two_valued_code("side", SIDE_CODES).alias("side_id"),
        "price_usd",
        "quantity",
        (F.col("price_usd") * F.col("quantity")).cast("decimal(38,18)").alias("trade_amount_usd"),
        two_valued_code("status", TRADE_STATUS_CODES).alias("status_id"),
        "trade_created_time",
        "trade_updated_time",
        clock.stamp().alias("updated_at"),
    )


def latest_trades(staged_trades: DataFrame) -> DataFrame:
    """One staged row per trade id: its latest version."""
    return latest_per_key(staged_trades, "trade_id", trade_version_order())


def trade_facts(staged_trades: DataFrame, clock: RunClock, in_ranges: bool = False) -> DataFrame:
    """First load of the trade facts: latest version per trade, encoded.

    ``in_ranges`` deals the rows out in ranges of their trade id. Versions of a trade then meet in the same place where the
    table is laid out, so that rows are moved once instead of twice.
    """
    staged_trades = staged_trades.repartitionByRange("trade_id") if in_ranges else staged_trades
    return encode_trades(latest_trades(staged_trades), clock)


def encode_transfers(staged_transfers: DataFrame, clock: RunClock) -> DataFrame:
    """Encode status; no deduplication, so repeated rows all stay."""
    return staged_transfers.select(
        "transfer_id",
        "sender_id",
        "receiver_id",
        "token_id",
        "amount",
        two_valued_code("status", TRANSFER_STATUS_CODES).alias("status_id"),
        "transfer_created_time",
        "transfer_updated_time",
        clock.stamp().alias("updated_at"),
    )


def trade_details(
    facts: DataFrame,
    users: DataFrame,
    tokens: DataFrame,
    sides: DataFrame,
    statuses: DataFrame,
    clock: RunClock,
    range_by: Sequence[str] = (),
) -> DataFrame:
    """Trade facts with region, token name and category, side and status labels.

    Users are joined by shuffle (the user table grows with the business);
    tokens and the code dimensions are broadcast after a size check.

    ``range_by`` deals the rows out in ranges of these columns. That happens before the labels are joined, which
    repeat most rows, so that far fewer rows are moved.
    """
    out = lookup(facts.drop("updated_at"), users, "user_id", "user_id", {"region": "region"})
    out = lookup_checked(out, tokens, "token_id", "token_id", {"token_name": "token_name", "category": "category"})
    out = out.repartitionByRange(*range_by) if range_by else out
    out = lookup_checked(out, sides, "side_id", "side_id", {"side": "side"})
    out = lookup_checked(out, statuses, "status_id", "status_id", {"status": "status"})
    return out.withColumn("updated_at", clock.stamp()).select(*TRADE_DETAIL_COLUMNS)


def transfer_details(
    facts: DataFrame,
    users: DataFrame,
    tokens: DataFrame,
    statuses: DataFrame,
    clock: RunClock,
) -> DataFrame:
    """Transfer facts with both parties' regions, token attributes and status label."""
    out = lookup(facts.drop("updated_at"), users, "sender_id", "user_id", {"region": "sender_region"})
    out = lookup(out, users, "receiver_id", "user_id", {"region": "receiver_region"})
    out = lookup_checked(out, tokens, "token_id", "token_id", {"token_name": "token_name", "category": "category"})
    out = lookup_checked(out, statuses, "status_id", "status_id", {"status": "status"})
    return out.withColumn("updated_at", clock.stamp()).select(*TRANSFER_DETAIL_COLUMNS)


def successful_activity_details(
    trade_facts: DataFrame,
    transfer_facts: DataFrame,
    users: DataFrame | None = None,
    tokens: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Detail-shaped rows of filled trades and successful transfers only.

    They carry the status label that the code implies, user regions if ``users`` is
    given and token categories if ``tokens`` is. Other lookups are left out, so a row
    may appear fewer times than in the detail table. Fit for consumers that take
    minima, maxima or distinct values.
    """
    trades = trade_facts.where(F.col("status_id") == TRADE_STATUS_CODES[1]).drop("updated_at")
    transfers = transfer_facts.where(F.col("status_id") == TRANSFER_STATUS_CODES[1]).drop("updated_at")
    if users is not None:
        trades = lookup(trades, users, "user_id", "user_id", {"region": "region"})
        transfers = lookup(transfers, users, "sender_id", "user_id", {"region": "sender_region"})
        transfers = lookup(transfers, users, "receiver_id", "user_id", {"region": "receiver_region"})
    if tokens is not None:
        trades = lookup_checked(trades, tokens, "token_id", "token_id", {"category": "category"})
        transfers = lookup_checked(transfers, tokens, "token_id", "token_id", {"category": "category"})
    return (
        trades.withColumn("status", F.lit(TRADE_STATUS_CODES[0])),
        transfers.withColumn("status", F.lit(TRANSFER_STATUS_CODES[0])),
    )
