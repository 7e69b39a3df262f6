"""User behaviour beyond the marts: heavy hitters, transfer rings, wash trades and churn risk."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start
from coinlake.functions.codes import SIDE_CODES, TRADE_STATUS_CODES, TRANSFER_STATUS_CODES
from coinlake.operators.activity import RECEIVER, SENDER, TRADER
from coinlake.operators.boxes import count_in_boxes
from coinlake.operators.graph import connected_components
from coinlake.operators.ranking import ordered_scan
from coinlake.operators.sketches import heavy_hitters
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.sql_layers import with_layers
from coinlake.session import work_root
from coinlake.sources.tables import stored_copy


def heavy_hitter_traders(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users carrying at least ``min_share`` of all filled USD volume, found in one
    bounded-memory pass with mergeable Misra-Gries summaries (share error below 0.001)."""
    facts = Warehouse.from_dir(spark, data_dir).table("trade_facts")
    rows = facts.where(
        (F.col("status_id") == "TST1") & F.col("user_id").isNotNull() & F.col("trade_amount_usd").isNotNull()
    )
    hh = heavy_hitters(rows, "user_id", "trade_amount_usd", min_share)
    return hh.select(F.col("item").alias("user_id"), "share")


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into connected components of the successful-transfer network."""
    facts = Warehouse.from_dir(spark, data_dir).table("transfer_facts")
    rows = facts.where(
        (F.col("status_id") == "PTST1")
        & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull()
        & (F.col("sender_id") != F.col("receiver_id"))
    )
    pairs = rows.select(
        F.least("sender_id", "receiver_id").alias("a"), F.greatest("sender_id", "receiver_id").alias("b")
    ).distinct()
    comp = connected_components(pairs, "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    edges = pairs.join(comp.withColumnRenamed("node", "a"), on="a").groupBy("component").agg(
        F.count(F.lit(1)).cast("bigint").alias("edges")
    )
    out = comp.join(sizes, on="component").join(edges, on="component").where(F.col("component_size") >= 2)
    return out.select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size", "edges"
    )


# -- churn -------------------------------------------------------------------------------

DAY = dt.timedelta(hours=24)
ONE_PERCENT = Decimal("0.01")


def possibly_mirrored(trades: DataFrame, window: dt.timedelta, tolerance: Decimal) -> DataFrame:
    """``trades`` without most of those that none can mirror; no other is left out.

    Time and the logarithm of the quantity are cut into wide cells. A trade reaches each cell that its mirrors could lie
    in, mostly one, and stays if a trade of the other side reaches its own cell.
    """
    micros = dt.timedelta(microseconds=1)
    slot = max(8 * (window // micros), 3_600_000_000)
    apart = -math.log(1 - float(tolerance)) + 1e-6  # more than any rounding of logarithms
    size = max(16 * apart, 0.1)
    at, log = F.unix_micros("trade_created_time"), F.log(F.col("quantity").cast("double"))
    slot_of = lambda time: F.floor(time / F.lit(slot))
    size_of = lambda number: F.floor(number / F.lit(size))
    reach = trades.select("user_id", "token_id", (~F.col("buys")).alias("buys"), log.alias("_log"), F.explode(
        F.sequence(slot_of(at - F.lit(window // micros)), slot_of(at + F.lit(window // micros)))).alias("_slot"))
    reach = reach.withColumn("_size", F.explode(F.sequence(size_of(F.col("_log") - apart), size_of(F.col("_log") + apart)))).drop("_log")
    own = trades.withColumns({"_slot": slot_of(at), "_size": size_of(log)})
    return own.join(reach.distinct(), ["user_id", "token_id", "buys", "_slot", "_size"], "left_semi").drop("_slot", "_size")


def mirrored_trades(trade_facts: DataFrame, window: dt.timedelta = DAY, tolerance: Decimal = ONE_PERCENT) -> DataFrame:
    """Filled trades that the same user reversed, with ``mirrors``, how many trades reverse each.

    Two trades mirror each other if one is a buy and the other a sale of the same token, at most ``window`` apart, and
    their quantities differ by at most ``tolerance`` (below 1, to eight decimals) of the larger one. A bot may mirror each
    trade thousands of times, so mirrors are counted, never paired.
    """
    filled = trade_facts.where(F.col("status_id") == TRADE_STATUS_CODES[1]).where("user_id is not null and token_id is not null and quantity > 0")
    kept = ["trade_id", "user_id", "token_id", "side_id", "quantity", "trade_amount_usd", "trade_created_time"]
    # Few trades are ever reversed. Both steps read their rows more than once, so these are stored in between.
    filled = stored_copy(filled.select(*kept, (F.col("side_id") == SIDE_CODES[1]).alias("buys")))
    filled = stored_copy(possibly_mirrored(filled, window, tolerance))
    trades = filled.withColumn("id", F.col("trade_id"))
    left = F.lit(1 - tolerance).cast("decimal(9,8)")
    points = trades.select("user_id", "token_id", "buys", "id", F.col("quantity").alias("x"), F.col("trade_created_time").alias("y"))
    # Quantities have nine decimals, so rounding the bounds inwards to nine loses none.
    boxes = trades.select(
        "user_id", "token_id", (~F.col("buys")).alias("buys"), "id",
        F.ceil(F.col("quantity") * left, F.lit(9)).alias("x_from"), F.floor(F.col("quantity") / left, F.lit(9)).alias("x_to"),
        (F.col("trade_created_time") - F.lit(window)).alias("y_from"), (F.col("trade_created_time") + F.lit(window)).alias("y_to"),
    )
    mirrors = count_in_boxes(points, boxes, ["user_id", "token_id", "buys"]).select(F.col("id").alias("trade_id"), F.col("points").alias("mirrors"))
    return filled.join(mirrors, "trade_id").select(*kept, "mirrors")


def wash_trades(spark: SparkSession, data_dir: str, window: dt.timedelta = DAY, tolerance: Decimal = ONE_PERCENT) -> DataFrame:
    """Trades that inflate volume without changing what the user holds."""
    return mirrored_trades(Warehouse.from_dir(spark, data_dir).table("trade_facts"), window, tolerance)


WASH_TRADES_SQL = with_layers("""
SELECT a.trade_id, a.user_id, a.token_id, a.side_id, a.quantity, a.trade_amount_usd, a.trade_created_time, count(*) AS mirrors
FROM trade_facts a JOIN trade_facts b ON a.user_id = b.user_id AND a.token_id = b.token_id AND a.side_id <> b.side_id
WHERE a.status_id = 'TST1' AND b.status_id = 'TST1' AND a.quantity > 0 AND b.quantity > 0
  AND b.trade_created_time BETWEEN a.trade_created_time - INTERVAL 24 HOUR AND a.trade_created_time + INTERVAL 24 HOUR
  AND 100 * abs(a.quantity::DECIMAL(38,9) - b.quantity) <= greatest(a.quantity, b.quantity)
GROUP BY ALL""")


CHURN_HORIZON_DAYS = 90
FEATURES = ["recency_days", "active_months", "trades", "tenure_days", "month_span", "uses_p2p"]


def successful_events(trade_facts: DataFrame, transfer_facts: DataFrame) -> DataFrame:
    """Who did what when: one row for each filled trade, and two for each successful transfer."""
    trades = trade_facts.where(F.col("status_id") == TRADE_STATUS_CODES[1]).select(
        "user_id", F.lit(TRADER).alias("role"), F.col("trade_created_time").alias("event_time")
    )
    parties = F.array(*[F.struct(F.col(f"{role}_id").alias("user_id"), F.lit(role).alias("role")) for role in (SENDER, RECEIVER)])
    transfers = transfer_facts.where(F.col("status_id") == TRANSFER_STATUS_CODES[1]).select(
        F.inline(parties), F.col("transfer_created_time").alias("event_time")
    )
    return trades.unionByName(transfers).where("event_time is not null")


def trader_features(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user with a filled trade up to ``as_of``: recency, frequency and tenure features."""
    seen = events.where(F.col("user_id").isNotNull() & (F.col("event_time") <= F.lit(as_of)))
    agg = seen.groupBy("user_id").agg(
        F.max(F.when(F.col("role") == "trader", F.col("event_time"))).alias("last_trade"),
        F.min(F.when(F.col("role") == "trader", F.col("event_time"))).alias("first_trade"),
        F.count(F.when(F.col("role") == "trader", 1)).alias("trades"),
        F.count_distinct(F.when(F.col("role") == "trader", month_start("event_time"))).alias("active_months"),
        F.max(F.when(F.col("role") != "trader", 1).otherwise(0)).alias("uses_p2p"),
    ).where(F.col("last_trade").isNotNull())
    day = 86400.0
    age = F.unix_micros(F.lit(as_of)) - F.unix_micros("last_trade")
    return agg.select(
        "user_id",
        (age / (day * 1e6)).alias("recency_days"),
        F.col("active_months").cast("double").alias("active_months"),
        F.col("trades").cast("double").alias("trades"),
        ((F.lit(as_of).cast("double") - F.col("first_trade").cast("double")) / day).alias("tenure_days"),
        (F.months_between(F.lit(as_of), F.col("first_trade")) + 1).alias("month_span"),
        F.col("uses_p2p").cast("double").alias("uses_p2p"),
    )


def churn_labels(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """1 for users with no filled trade in (start, end], else 0."""
    traded = (
        events.where((F.col("role") == "trader") & (F.col("event_time") > F.lit(start)) & (F.col("event_time") <= F.lit(end)))
        .select("user_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return traded


def active_traders(events: DataFrame, as_of: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """Features of users whose last filled trade is less than ``horizon`` old; others have stopped already."""
    return trader_features(events, as_of).where(F.col("recency_days") < horizon / dt.timedelta(days=1))


def churn_model(events: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta):
    """Fit a logistic regression on active traders at ``cutoff``, labelled by the next ``horizon``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = active_traders(events, cutoff, horizon).join(
        churn_labels(events, cutoff, F.lit(cutoff) + F.lit(horizon)), on="user_id", how="left"
    ).withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
    work_root(events.sparkSession)
    train = train.select(*FEATURES, "label").checkpoint()  # the scaler and the regression read it in turn
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def score_churn(model, events: DataFrame, as_of: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(active_traders(events, as_of, horizon))
    p = vector_to_array("probability")[1]
    return scored.select(
        "user_id",
        *[F.col(c) for c in FEATURES],
        p.alias("churn_score"),
        F.when(p >= 0.7, "high").when(p >= 0.4, "medium").otherwise("low").alias("churn_risk"),
    )


def churn_likelihood(spark: SparkSession, data_dir: str, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Score each active trader's likelihood to stop trading over the next ``horizon_days``.

    A logistic regression learns from history: features (recency, active months,
    trade count, tenure, P2P use) as of one horizon before the latest activity,
    labelled by whether the user traded within the following horizon. The model
    then scores the features as of the latest activity. Users without a trade in the
    last ``horizon_days`` have stopped already, so they are neither learned from nor scored.
    """
    wh = Warehouse.from_dir(spark, data_dir)
    work_root(spark)
    # Training, labels and scoring all read the activity, so trades are parsed and ranked by version once.
    events = successful_events(wh.table("trade_facts"), wh.table("transfer_facts")).checkpoint()
    latest = events.agg(F.unix_micros(F.max("event_time")).alias("t")).first()["t"]
    as_of = F.timestamp_micros(F.lit(latest))
    horizon = dt.timedelta(days=horizon_days)
    model = churn_model(events, as_of - F.lit(horizon), horizon)
    return score_churn(model, events, as_of, horizon)


def area_under_curve(scored: DataFrame, score: str, positive: str) -> float | None:
    """The share of pairs of a positive and another row in which the positive one scores higher; ties count half.

    Rows are counted for each score first, then counts are summed up in order of the score. None if
    either kind is missing.
    """
    hits = F.count(F.when(F.col(positive), 1))
    levels = scored.groupBy(score).agg(hits.alias("hits"), (F.count("*") - hits).alias("others")).withColumn("all", F.lit(1))
    ranked = ordered_scan(levels, ["all"], [F.col(score)], value="others")
    # As double: the number of pairs can pass 64 bits.
    won = F.sum(F.col("hits").cast("double") * (F.col("running") - F.col("others") / 2))
    total = ranked.agg(won.alias("won"), F.sum("hits").alias("hits"), F.sum("others").alias("others")).first()
    return total.won / (total.hits * total.others) if total.hits and total.others else None


def evaluate_churn(events: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Score the traders active one ``horizon`` before the last trade, and tell who of them then stopped.

    The model learns from the horizon before that, so it sees nothing of what it is judged by. With
    nobody to learn from, all are equally likely to stop.
    """
    work_root(events.sparkSession)
    events = events.checkpoint()  # read for training, labels and scores
    end = events.where("role = 'trader' and user_id is not null").agg(F.unix_micros(F.max("event_time"))).first()[0]
    if end is None:
        nobody = events.limit(0)
        return nobody.select("user_id", F.lit(0.0).alias("likelihood"), F.lit(False).alias("churned"), F.lit(None).cast("double").alias("auc"))
    span = horizon // dt.timedelta(microseconds=1)
    end, cutoff, earlier = (F.timestamp_micros(F.lit(end - back * span)) for back in (0, 1, 2))
    if active_traders(events, earlier, horizon).isEmpty():
        scores = active_traders(events, cutoff, horizon).select("user_id", F.lit(0.5).alias("likelihood"))
    else:
        scores = score_churn(churn_model(events, earlier, horizon), events, cutoff, horizon).select("user_id", F.col("churn_score").alias("likelihood"))
    judged = scores.join(churn_labels(events, cutoff, end), "user_id", "left")
    judged = judged.select("user_id", "likelihood", F.col("_active").isNull().alias("churned")).checkpoint()
    return judged.withColumn("auc", F.lit(area_under_curve(judged, "likelihood", "churned")).cast("double"))


def churn_likelihood_evaluation(spark: SparkSession, data_dir: str, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """How well the churn score tells who stops trading, measured on a horizon that it hasn't learned from."""
    wh = Warehouse.from_dir(spark, data_dir)
    return evaluate_churn(successful_events(wh.table("trade_facts"), wh.table("transfer_facts")), dt.timedelta(days=horizon_days))
