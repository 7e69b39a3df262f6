"""What transfers and trades are worth: values in USD, profits, and where suspicious money went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.codes import SIDE_CODES, TRADE_STATUS_CODES, TRANSFER_STATUS_CODES
from coinlake.operators.arrivals import earliest_arrivals
from coinlake.operators.asof import as_of_join
from coinlake.operators.ranges import PART, earlier_parts, in_ranges, so_far, with_carried
from coinlake.plans.marts import transfer_volume_outliers
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.sql_layers import with_layers

STABLECOIN = "Stablecoin"


def settled_trades(trade_facts: DataFrame) -> DataFrame:
    return trade_facts.where(F.col("status_id") == TRADE_STATUS_CODES[1])


def settled_transfers(transfer_facts: DataFrame) -> DataFrame:
    return transfer_facts.where(F.col("status_id") == TRANSFER_STATUS_CODES[1])


def in_usd(amount: Column, price: Column) -> Column:
    # The product of these types keeps six decimals, rounded half up.
    return F.try_multiply(amount.cast("decimal(38,9)"), price).cast("decimal(38,6)")


def value_in_usd(amounts: DataFrame, trade_facts: DataFrame, token_dim: DataFrame, amount: str, time: str) -> DataFrame:
    """Add ``price_usd``, ``price_time`` and ``value_usd``, by the token's last filled trade up to ``time``.

    A token never traded by then has no price, but a stablecoin is worth one dollar. Values that don't
    fit their type are NULL.
    """
    prices = settled_trades(trade_facts).where("price_usd is not null").select(
        "token_id", "trade_id", "price_usd", F.col("trade_created_time").alias("price_time")
    )
    priced = as_of_join(amounts, prices, "token_id", time, "price_time", ["price_usd", "price_time"], "trade_id")
    stable = token_dim.where(F.col("category") == STABLECOIN).select("token_id", F.lit(1).cast("decimal(18,9)").alias("_par")).distinct()
    price = F.when(F.col("price_time").isNull(), F.col("_par")).otherwise(F.col("price_usd"))
    return priced.join(stable, "token_id", "left").select(*amounts.columns, price.alias("price_usd"), "price_time").withColumn("value_usd", in_usd(F.col(amount), F.col("price_usd")))


def valued_transfers(wh: Warehouse) -> DataFrame:
    transfers = settled_transfers(wh.table("transfer_facts")).select(
        "transfer_id", "sender_id", "receiver_id", "token_id", "amount", "transfer_created_time"
    )
    return value_in_usd(transfers, wh.table("trade_facts"), wh.table("token_dim"), "amount", "transfer_created_time")


def transfer_usd_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful transfer with its value in USD, so that different tokens can be added up."""
    return valued_transfers(Warehouse.from_dir(spark, data_dir))


TRANSFER_USD_VALUE_SELECT = """
SELECT x.transfer_id, x.sender_id, x.receiver_id, x.token_id, x.amount, x.transfer_created_time,
  CASE WHEN p.trade_id IS NOT NULL THEN p.price_usd
    WHEN x.token_id IN (SELECT token_id FROM token_dim WHERE category = 'Stablecoin' AND token_id IS NOT NULL) THEN 1 END AS price_usd,
  p.trade_created_time AS price_time
FROM transfer_facts x ASOF LEFT JOIN (
  SELECT token_id, trade_created_time, max(trade_id) AS trade_id, arg_max(price_usd, trade_id) AS price_usd
  FROM trade_facts WHERE status_id = 'TST1' AND price_usd IS NOT NULL GROUP BY ALL
) p ON x.token_id = p.token_id AND x.transfer_created_time >= p.trade_created_time
WHERE x.status_id = 'PTST1'"""
TRANSFER_USD_VALUE_SQL = with_layers(f"SELECT *, round(amount::DOUBLE * price_usd::DOUBLE, 6) AS value_usd FROM ({TRANSFER_USD_VALUE_SELECT})")


def top_counterparties(valued: DataFrame) -> DataFrame:
    """Per sender: how much of what they sent, in USD, went to their largest receiver."""
    counted = valued.where("value_usd > 0 and sender_id <> receiver_id")
    pairs = counted.groupBy(F.col("sender_id").alias("user_id"), "receiver_id").agg(F.sum("value_usd").cast("decimal(38,6)").alias("usd"))
    # The largest sum has the smallest negative; equal ones go to the smallest id.
    top = F.min(F.struct((-F.col("usd")).alias("negative"), "receiver_id", "usd")).alias("top")
    users = pairs.groupBy("user_id").agg(F.sum("usd").cast("decimal(38,6)").alias("sent_usd"), F.count("*").alias("counterparties"), top)
    share = F.col("top.usd").cast("double") / F.col("sent_usd").cast("double")
    return users.select(
        "user_id", "sent_usd", "counterparties", F.col("top.receiver_id").alias("top_counterparty"), F.col("top.usd").alias("top_usd"), share.alias("top_share")
    )


def user_counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who send most of their money to one other user, as rings and mules do."""
    return top_counterparties(valued_transfers(Warehouse.from_dir(spark, data_dir)))


def realized_profit(trade_facts: DataFrame) -> DataFrame:
    """Per user and token: profit from selling, units bought earliest going first, and the cost of what is left.

    Nothing is matched trade by trade. Buys less sales, summed up in order, fall to a new low when
    more is sold than held; the fall is the part of that sale which no holding covers. All other sold
    units are, in order of purchase, the first ones bought, which gives their cost.
    """
    group, order = ["user_id", "token_id"], ["trade_created_time", "trade_id"]
    buys = F.col("side_id") == SIDE_CODES[1]
    trades = settled_trades(trade_facts).where("token_id is not null and price_usd is not null and quantity > 0")
    ranged = in_ranges(trades.select(*group, *order, "price_usd", "quantity", buys.alias("buys")), group, order)

    # Sums and differences of wider decimals would lose their last digits.
    units = lambda column: column.cast("decimal(28,9)")
    dollars = lambda column: column.cast("decimal(37,18)")
    zero = units(F.lit(0))
    bought = F.when(F.col("buys"), F.col("quantity")).otherwise(0)
    net = F.when(F.col("buys"), F.col("quantity")).otherwise(-F.col("quantity"))
    rows = ranged.withColumns({"net": units(F.sum(net).over(so_far(group, order))), "bought": units(F.sum(bought).over(so_far(group, order, -1)))})
    rows = rows.withColumn("low", F.min("net").over(so_far(group, order, -1)))
    parts = rows.groupBy(PART, *group).agg(F.sum(net).alias("own_net"), F.sum(bought).alias("own_bought"), F.min("net").alias("own_low"))
    parts = parts.withColumn("net_before", F.coalesce(units(F.sum("own_net").over(earlier_parts(group))), zero))
    parts = parts.withColumn("own_low", units(F.col("own_low") + F.col("net_before")))
    carried = {
        "net_before": F.col("net_before"),
        "bought_before": units(F.sum("own_bought").over(earlier_parts(group))),
        "low_before": F.min("own_low").over(earlier_parts(group)),
    }
    rows = with_carried(rows, parts, group, carried)
    carried_net = F.coalesce("net_before", zero)
    low = F.least(zero, "low_before", units(F.col("low") + carried_net))
    uncovered = F.greatest(zero, units(low - (F.col("net") + carried_net)))
    rows = rows.select(
        *group, "price_usd", "quantity", "buys",
        units(F.coalesce("bought", zero) + F.coalesce("bought_before", zero)).alias("bought"), uncovered.cast("decimal(19,9)").alias("uncovered"),
    )

    sold = F.when(~F.col("buys"), F.col("quantity") - F.col("uncovered")).otherwise(0)
    total = lambda count: dollars(F.sum(count.cast("decimal(19,9)") * F.col("price_usd")))
    totals = rows.groupBy(*group).agg(
        units(F.sum(sold)).alias("matched"), units(F.sum("uncovered")).alias("unmatched"), total(sold).alias("proceeds"),
        units(F.sum(bought)).alias("all_bought"), total(bought).alias("all_cost"),
    )
    gone = F.least("quantity", F.greatest(zero, F.col("matched") - F.col("bought")))
    costs = rows.where("buys").join(totals.select(*group, "matched"), group).groupBy(*group).agg(total(gone).alias("cost"))
    found = totals.join(costs, group, "left").withColumn("cost", F.coalesce("cost", dollars(F.lit(0))))
    quantity = lambda column, name: column.cast("decimal(38,9)").alias(name)
    usd = lambda column, name: column.cast("decimal(38,18)").alias(name)
    return found.select(
        *group, quantity(F.col("matched"), "matched_quantity"), quantity(F.col("unmatched"), "unmatched_quantity"),
        usd(F.col("proceeds"), "proceeds_usd"), usd(F.col("cost"), "cost_usd"), usd(F.col("proceeds") - F.col("cost"), "profit_usd"),
        quantity(F.col("all_bought") - F.col("matched"), "held_quantity"), usd(F.col("all_cost") - F.col("cost"), "held_cost_usd"),
    )


def user_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user has earned by selling each token, and what the rest has cost."""
    return realized_profit(Warehouse.from_dir(spark, data_dir).table("trade_facts"))


def trace_funds(transfer_facts: DataFrame, outliers: DataFrame) -> DataFrame:
    """Every user whom money from ``outliers`` could have reached through later transfers of its token."""
    settled = settled_transfers(transfer_facts)
    sent = settled.select(
        F.col("token_id").alias("network"), F.col("sender_id").alias("source"), F.col("receiver_id").alias("target"), F.col("transfer_created_time").alias("time")
    )
    starts = outliers.select(F.col("token_id").alias("network"), F.col("receiver_id").alias("node"), F.col("transfer_created_time").alias("time"))
    reached = earliest_arrivals(sent, starts).select(F.col("network").alias("token_id"), F.col("node").alias("user_id"), F.col("time").alias("reached_time"))
    later = settled.select("token_id", F.col("sender_id").alias("user_id"), "amount", "transfer_created_time").join(reached, ["token_id", "user_id"])
    spent = later.where("transfer_created_time > reached_time").groupBy("token_id", "user_id").agg(F.sum("amount").alias("sent"))
    direct = outliers.select("token_id", F.col("receiver_id").alias("user_id"), F.lit(True).alias("direct")).distinct()
    return reached.join(spent, ["token_id", "user_id"], "left").join(direct, ["token_id", "user_id"], "left").select(
        "token_id", "user_id", "reached_time", F.coalesce("direct", F.lit(False)).alias("is_direct"),
        F.coalesce("sent", F.lit(0)).cast("decimal(38,9)").alias("sent_after"),
    )


def outlier_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the money after suspiciously large transfers, however many hands it went through."""
    wh = Warehouse.from_dir(spark, data_dir)
    return trace_funds(wh.table("transfer_facts"), transfer_volume_outliers(wh.table("transfer_details")))
