"""Wash trades, account statements, late dimension rows and erased users against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from coinlake.operators.boxes import count_in_boxes
from coinlake.plans import behavior, statements
from coinlake.plans.behavior import mirrored_trades
from coinlake.session import RunClock
from coinlake.sources.raw import RAW_TABLES
from coinlake.sources.tables import TableStore
from tests.helpers import duck_rows, rows_of

DAY = dt.datetime(2024, 5, 1)
hour = lambda n: DAY + dt.timedelta(hours=n)


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, so that groups reach over several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_points_in_boxes_equal_a_plain_count(spark, many_ranges):
    rng = random.Random(5)
    key = lambda: rng.choice(["busy"] * 8 + ["rare"])
    points = [(key(), i, rng.randrange(40), rng.randrange(40)) for i in range(300)]
    boxes = []
    for i in range(200):
        x, y = sorted(rng.choices(range(-2, 43), k=2)), sorted(rng.choices(range(-2, 43), k=2))
        boxes.append((key(), i, *x, *y))
    boxes += [("busy", 900, -9, 99, -9, 99), ("busy", 901, 50, 60, 0, 99), ("nobody", 902, 0, 99, 0, 99)]
    want = {i: sum(k == by and a <= x <= b and c <= y <= d for k, _, x, y in points) for by, i, a, b, c, d in boxes}
    got = count_in_boxes(
        spark.createDataFrame(points, "key string, id int, x int, y int"),
        spark.createDataFrame(boxes, "key string, id int, x_from int, x_to int, y_from int, y_to int"), ["key"],
    )
    assert dict(map(tuple, got.collect())) == {i: n for i, n in want.items() if n}


TRADES = """trade_id string, user_id string, token_id string, side_id string, price_usd decimal(18,9), quantity decimal(19,9),
    trade_amount_usd decimal(38,18), status_id string, trade_created_time timestamp"""


def test_mirrors_equal_a_comparison_of_all_pairs(spark, many_ranges):
    rng = random.Random(6)
    sizes = ["100", "99", "98.999999999", "101.010101010", "101.010101011", "0.000000001", "0.000000002", "9999999999.999999999", "9899999999.999999999", "0"]
    row = lambda i, user, token, side, size, status, at: (f"t{i}", user, token, side, None, size and Decimal(size), None, status, at)
    trades = [
        row(i, rng.choice(["bot"] * 6 + ["u"]), rng.choice(["X", "X", "Y", None]), rng.choice(["TSD1", "TSD2"]), rng.choice([*sizes, None]),
            rng.choice(["TST1"] * 5 + ["TST2"]), hour(rng.randrange(80)) + dt.timedelta(microseconds=rng.randrange(2)))
        for i in range(400)
    ]
    usable = [t for t in trades if t[2] and t[5] and t[7] == "TST1"]
    want = Counter()
    for a in usable:
        for b in usable:
            near = abs(a[8] - b[8]) <= dt.timedelta(hours=24) and 100 * abs(a[5] - b[5]) <= max(a[5], b[5])
            want[a[0]] += a[1:3] == b[1:3] and a[3] != b[3] and near
    got = {r.trade_id: r.mirrors for r in mirrored_trades(spark.createDataFrame(trades, TRADES)).collect()}
    assert got == {i: n for i, n in want.items() if n}


def test_only_trades_that_may_have_a_mirror_are_counted(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(behavior, "count_in_boxes", lambda points, *rest: counted.append(points.count()) or count_in_boxes(points, *rest))
    # One user buys at sizes and times far apart, and sells once at nearly the size of the last purchase.
    rows = [(f"t{i}", "u", "X", "TSD1", None, Decimal(10) ** i, None, "TST1", hour(1000 * i)) for i in range(8)]
    rows.append(("sale", "u", "X", "TSD2", None, Decimal("9900000"), None, "TST1", hour(7024)))
    assert {r.trade_id: r.mirrors for r in mirrored_trades(spark.createDataFrame(rows, TRADES)).collect()} == {"t7": 1, "sale": 1}
    assert counted == [2]


def test_statements_follow_every_movement(spark):
    trade = lambda i, user, token, side, price, size, at, status="TST1": (f"t{i}", user, token, side, price and Decimal(price), size and Decimal(size), None, status, at)
    march, may, june = dt.datetime(2024, 3, 31, 23), dt.datetime(2024, 5, 31, 23, 59, 59, 999999), dt.datetime(2024, 6, 1)
    trades = spark.createDataFrame([
        trade(1, "a", "X", "TSD1", 2, 10, march), trade(2, "a", "X", "TSD2", "3.5", "4.000000001", may), trade(3, "a", "X", "TSD1", 9, 9, june, "TST2"),
        trade(4, "b", "X", "TSD2", 7, 1, june), trade(5, "b", None, "TSD2", 7, 1, june), trade(6, "b", "X", "TSD2", 7, None, june),
    ], TRADES)
    transfers = spark.createDataFrame([
        ("p1", "a", "b", "X", Decimal(2), "PTST1", may), ("p2", "a", None, "USD", Decimal(5), "PTST1", may),
        ("p3", "a", "a", "X", Decimal(1), "PTST1", june), ("p4", "a", "b", "X", Decimal(1), "PTST2", june),
    ], "transfer_id string, sender_id string, receiver_id string, token_id string, amount decimal(38,9), status_id string, transfer_created_time timestamp")
    tokens = spark.createDataFrame([("USD", "Stablecoin"), ("X", "Other")], "token_id string, category string")
    monthly = statements.monthly_statements(statements.movements(trades, transfers))
    got = statements.with_month_end_values(monthly, trades, tokens).collect()
    numbers = lambda r: tuple(None if v is None else float(v) for v in r[3:])
    assert sorted((r.user_id, r.token_id, r.month.month, *numbers(r)) for r in got) == [
        # opening, bought, sold, received, sent, closing, price, value
        ("a", "USD", 5, 0, 0, 0, 0, 5, -5, 1, -5), ("a", "USD", 6, -5, 0, 0, 0, 0, -5, 1, -5),
        ("a", "X", 3, 0, 10, 0, 0, 0, 10, 2, 20), ("a", "X", 4, 10, 0, 0, 0, 0, 10, 2, 20),
        ("a", "X", 5, 10, 0, 4.000000001, 0, 2, 3.999999999, 3.5, 14), ("a", "X", 6, 3.999999999, 0, 0, 1, 1, 3.999999999, 7, 28),
        ("b", "X", 5, 0, 0, 0, 2, 0, 2, 3.5, 7), ("b", "X", 6, 2, 0, 1, 0, 0, 1, 7, 7),
    ]


def test_statements_match_reference_sql(spark, small_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    got, cols = rows_of(statements.account_statements_monthly(spark, small_dir).drop("value_usd"))
    assert got == duck_rows(con, statements.ACCOUNT_STATEMENTS_MONTHLY_SQL, cols)


def files_of(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def detail_store(spark, root):
    """A made-up store: user 'new' and token 'N' were unknown when their details were loaded."""
    store, clock = TableStore(spark, root), RunClock()
    at = lambda df: df.withColumn("updated_at", clock.stamp())
    store.write("user_dim", at(spark.createDataFrame([("old", "East", None)], "user_id string, region string, signup_date date")), clock.run_id, load_date_of="updated_at")
    store.write("token_dim", at(spark.createDataFrame([("T", "Tee", "Coin")], "token_id string, token_name string, category string")), clock.run_id, load_date_of="updated_at")
    trades = [("t1", "old", "East", "T", "Tee", "Coin", hour(0)), ("t2", "new", None, "T", "Tee", "Coin", hour(800)), ("t2", "new", None, "N", None, None, hour(800)), ("t3", "never", None, None, None, None, hour(0))]
    trades = spark.createDataFrame(trades, "trade_id string, user_id string, region string, token_id string, token_name string, category string, trade_created_time timestamp")
    store.merge("trade_details", trades, clock.run_id, "trade_id", "trade_created_time")
    transfers = [("p1", "old", "East", "new", None, "T", "Tee", "Coin"), ("p2", "old", "East", None, None, "N", None, None), ("p3", "old", "East", "old", "East", "T", "Tee", "Coin")]
    transfers = at(spark.createDataFrame(transfers, "transfer_id string, sender_id string, sender_region string, receiver_id string, receiver_region string, token_id string, token_name string, category string"))
    store.write("transfer_details", transfers, clock.run_id, load_date_of="updated_at")
    return store, clock
