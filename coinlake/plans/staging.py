"""Staging: clean and type the raw extracts row for row.

Ids and codes are upper-cased; labels are trimmed and title-cased; numbers and
times are parsed strictly. A row with any value that does not parse goes to the
quarantine instead of the staged table, one quarantine row per failing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions.parsing import fails, parse_date, parse_decimal, parse_timestamp
from coinlake.functions.text import title_case, trim_space
from coinlake.session import RunClock

QUARANTINE_COLUMNS = ["table_name", "row_id", "column_name", "raw_value"]

# (column, parser) of every checked column per raw table.
_TRADE_CHECKS = {
    "price_usd": lambda c: parse_decimal(c, 18, 9),
    "quantity": lambda c: parse_decimal(c, 19, 9),
    "trade_created_time": parse_timestamp,
    "trade_updated_time": parse_timestamp,
}
_TRANSFER_CHECKS = {
    "amount": lambda c: parse_decimal(c, 38, 9),
    "transfer_created_time": parse_timestamp,
    "transfer_updated_time": parse_timestamp,
}
_USER_CHECKS = {"signup_date": parse_date}

CHECKS = {
    "raw_users": _USER_CHECKS,
    "raw_users_increment": _USER_CHECKS,
    "raw_trades": _TRADE_CHECKS,
    "raw_trades_increment": _TRADE_CHECKS,
    "raw_p2p_transfers": _TRANSFER_CHECKS,
    "raw_p2p_transfers_increment": _TRANSFER_CHECKS,
}


def _valid(checks: dict, raw: DataFrame) -> Column:
    ok = F.lit(True)
    for name, parser in checks.items():
        ok = ok & ~fails(F.col(name), parser(F.col(name)))
    return ok


def _typed(name: str, kind: str) -> Column:
    """The value of a column whose rows passed ``_valid``: its layout was tested there, so a plain cast is enough."""
    return F.col(name).try_cast(kind).alias(name)


def quarantine(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per raw value that fails its staging type (NULL never fails)."""
    checks = CHECKS.get(table_name, {})
    if not checks:
        return raw.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in QUARANTINE_COLUMNS))
    row_id = F.col(raw.columns[0])
    failing = F.array(
        *[
            F.when(fails(F.col(n), parser(F.col(n))), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value")))
            for n, parser in checks.items()
        ]
    )
    exploded = raw.select(row_id.alias("row_id"), F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("bad"))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.col("bad.column_name").alias("column_name"),
        F.col("bad.raw_value").alias("raw_value"),
    )


def rejected_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """The whole raw rows that staging leaves out, so that they can be mended and loaded again."""
    return raw.where(~_valid(CHECKS.get(table_name, {}), raw)).select(F.lit(table_name).alias("table_name"), *raw.columns)


def stage_users(raw: DataFrame, clock: RunClock) -> DataFrame:
    """Upper-case ids, trim and title-case regions, parse signup dates."""
    return raw.where(_valid(_USER_CHECKS, raw)).select(
        F.upper("user_id").alias("user_id"),
        title_case(trim_space("region")).alias("region"),
        _typed("signup_date", "date"),
        clock.stamp().alias("ingested_at"),
    )


def stage_tokens(raw: DataFrame, clock: RunClock) -> DataFrame:
    """Upper-case tickers; trim and title-case names and categories."""
    return raw.select(
        F.upper("token_id").alias("token_id"),
        title_case(trim_space("token_name")).alias("token_name"),
        title_case(trim_space("category")).alias("category"),
        clock.stamp().alias("ingested_at"),
    )


def stage_trades(raw: DataFrame, clock: RunClock) -> DataFrame:
    """Upper-case ids, side and status without trimming; parse numbers and times."""
    return raw.where(_valid(_TRADE_CHECKS, raw)).select(
        F.upper("trade_id").alias("trade_id"),
        F.upper("user_id").alias("user_id"),
        F.upper("token_id").alias("token_id"),
        F.upper("side").alias("side"),
        _typed("price_usd", "decimal(18,9)"),
        _typed("quantity", "decimal(19,9)"),
        F.upper("status").alias("status"),
        _typed("trade_created_time", "timestamp"),
        _typed("trade_updated_time", "timestamp"),
        clock.stamp().alias("ingested_at"),
    )


def stage_transfers(raw: DataFrame, clock: RunClock) -> DataFrame:
    """Upper-case ids; trim and upper-case status; parse amount and times."""
    return raw.where(_valid(_TRANSFER_CHECKS, raw)).select(
        F.upper("transfer_id").alias("transfer_id"),
        F.upper("sender_id").alias("sender_id"),
        F.upper("receiver_id").alias("receiver_id"),
        F.upper("token_id").alias("token_id"),
        _typed("amount", "decimal(38,9)"),
        F.upper(trim_space("status")).alias("status"),
        _typed("transfer_created_time", "timestamp"),
        _typed("transfer_updated_time", "timestamp"),
        clock.stamp().alias("ingested_at"),
    )


STAGERS = {
    "raw_users": stage_users,
    "raw_users_increment": stage_users,
    "raw_tokens": stage_tokens,
    "raw_tokens_increment": stage_tokens,
    "raw_trades": stage_trades,
    "raw_trades_increment": stage_trades,
    "raw_p2p_transfers": stage_transfers,
    "raw_p2p_transfers_increment": stage_transfers,
}
