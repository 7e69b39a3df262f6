"""Account statements: what each user holds of each token, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start
from coinlake.functions.codes import SIDE_CODES
from coinlake.operators.dedup import latest_per_key
from coinlake.plans import warehouse
from coinlake.plans.money import in_usd, settled_trades, settled_transfers, value_in_usd
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.sql_layers import TRANSFER_ORDER, layers

UNITS = "decimal(38,9)"
ACCOUNT = ["user_id", "token_id"]
FLOWS = ["bought", "sold", "received", "sent"]


def movements(trade_facts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Units that entered or left an account: one row for a trade, one for each known party of a transfer.

    ``transfers`` has each transfer once. Rows without an account, an amount or a time are left out.
    """
    trades = settled_trades(trade_facts).select(
        *ACCOUNT, F.when(F.col("side_id") == SIDE_CODES[1], "bought").otherwise("sold").alias("flow"),
        F.col("quantity").cast(UNITS).alias("units"), month_start("trade_created_time").alias("month"),
    )
    party = lambda user, flow: F.struct(F.col(user).alias("user_id"), F.lit(flow).alias("flow"))
    moved = settled_transfers(transfers).select(
        F.inline(F.array(party("sender_id", "sent"), party("receiver_id", "received"))),
        "token_id", F.col("amount").alias("units"), month_start("transfer_created_time").alias("month"),
    )
    return trades.unionByName(moved).dropna()


def monthly_statements(moved: DataFrame) -> DataFrame:
    """Each account's months from its first movement to the last month of any, with running balances."""
    last = moved.agg(F.max("month")).first()[0]
    flow = lambda name: F.coalesce(F.sum(F.when(F.col("flow") == name, F.col("units"))), F.lit(0)).cast(UNITS).alias(name)
    # Sums keep all nine decimals; adding or subtracting columns of this type would lose the last.
    net = F.sum(F.when(F.col("flow").isin("bought", "received"), F.col("units")).otherwise(-F.col("units")))
    active = moved.groupBy(*ACCOUNT, "month").agg(*[flow(name) for name in FLOWS], net.alias("net"))
    account = Window.partitionBy(*ACCOUNT).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), F.lit(last))
    held = active.withColumns({"balance": F.sum("net").over(account), "until": until})
    held = held.withColumn("earlier", F.coalesce(F.lag("balance").over(account), F.lit(0).cast(UNITS)))
    months = held.withColumn("active_month", F.col("month")).withColumn("month", F.explode(F.expr("sequence(active_month, until, interval 1 month)")))
    # The quiet months after an active one repeat its closing balance.
    active_now = F.col("month") == F.col("active_month")
    months = months.withColumns({f: F.when(active_now, F.col(f)).otherwise(0).cast(UNITS) for f in FLOWS})
    opening = F.when(active_now, F.col("earlier")).otherwise(F.col("balance"))
    return months.select(*ACCOUNT, "month", opening.alias("opening"), *FLOWS, F.col("balance").alias("closing"))


def with_month_end_values(statements: DataFrame, trade_facts: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Add ``price_usd`` and ``value_usd`` of the closing balances, at the last price of each month."""
    last_instant = F.add_months("month", 1).cast("timestamp") - F.expr("interval 1 microsecond")
    ends = statements.select("token_id", "month").distinct().withColumns({"time": last_instant, "one": F.lit(1)})
    prices = value_in_usd(ends, trade_facts, token_dim, "one", "time").select("token_id", "month", "price_usd")
    return statements.join(prices, ["token_id", "month"]).select(*statements.columns, "price_usd", in_usd(F.col("closing"), F.col("price_usd")).alias("value_usd"))


def account_statements_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every user held of every token at the end of each month, how it came about and what it was worth.

    Money moves once: of a transfer that was delivered in several versions, the latest counts.
    """
    wh = Warehouse.from_dir(spark, data_dir)
    latest = latest_per_key(wh.table("stage_transfers"), "transfer_id", warehouse.transfer_version_order())
    moved = movements(wh.table("trade_facts"), warehouse.encode_transfers(latest, wh.clock))
    return with_month_end_values(monthly_statements(moved), wh.table("trade_facts"), wh.table("token_dim"))


#: All columns but ``value_usd``, whose exact product DuckDB's decimals can't hold.
ACCOUNT_STATEMENTS_MONTHLY_SQL = f"""{layers()},
latest AS (
  SELECT * FROM stage_transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY {TRANSFER_ORDER}) = 1
),
moves AS (
  SELECT user_id, token_id, if(side_id = 'TSD1', 'bought', 'sold') AS flow, quantity::DECIMAL(38,9) AS units, trade_created_time AS moved_at
  FROM trade_facts WHERE status_id = 'TST1'
  UNION ALL SELECT sender_id, token_id, 'sent', amount, transfer_created_time FROM latest WHERE status = 'SUCCESS'
  UNION ALL SELECT receiver_id, token_id, 'received', amount, transfer_created_time FROM latest WHERE status = 'SUCCESS'
),
counted AS (SELECT *, date_trunc('month', moved_at)::DATE AS month FROM moves WHERE user_id IS NOT NULL AND token_id IS NOT NULL AND units IS NOT NULL),
accounts AS (
  SELECT user_id, token_id, unnest(generate_series(min(month), (SELECT max(month) FROM counted), INTERVAL 1 MONTH))::DATE AS month
  FROM counted GROUP BY user_id, token_id
),
flows AS (
  SELECT user_id, token_id, month, {", ".join(f"coalesce(sum(units) FILTER (flow = '{f}'), 0)::DECIMAL(38,9) AS {f}" for f in FLOWS)}
  FROM accounts LEFT JOIN counted USING (user_id, token_id, month) GROUP BY ALL
),
balances AS (
  SELECT *, sum(bought - sold + received - sent) OVER (PARTITION BY user_id, token_id ORDER BY month)::DECIMAL(38,9) AS closing,
    month + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS month_end
  FROM flows
),
prices AS (
  SELECT token_id, trade_created_time, max(trade_id) AS trade_id, arg_max(price_usd, trade_id) AS price_usd
  FROM trade_facts WHERE status_id = 'TST1' AND price_usd IS NOT NULL GROUP BY ALL
)
SELECT b.user_id, b.token_id, b.month, (closing - bought + sold - received + sent)::DECIMAL(38,9) AS opening, {", ".join(FLOWS)}, closing,
  CASE WHEN p.trade_id IS NOT NULL THEN p.price_usd
    WHEN b.token_id IN (SELECT token_id FROM token_dim WHERE category = 'Stablecoin' AND token_id IS NOT NULL) THEN 1 END AS price_usd
FROM balances b ASOF LEFT JOIN prices p ON b.token_id = p.token_id AND b.month_end >= p.trade_created_time"""
