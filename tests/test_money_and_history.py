"""As-of joins, profits, traced funds, churn accuracy and user history against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque
from decimal import Decimal

import duckdb
import pytest

from coinlake.operators.arrivals import earliest_arrivals
from coinlake.operators.asof import as_of_join
from coinlake.plans import money
from coinlake.plans.behavior import area_under_curve
from coinlake.plans.history import add_extract, read_user_history
from coinlake.sources.raw import RAW_TABLES
from tests.helpers import duck_rows, rows_of

DAY = dt.datetime(2024, 5, 1)
minute = lambda n: DAY + dt.timedelta(minutes=n)


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, so that groups reach over several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_as_of_join_takes_the_latest_earlier_row(spark, many_ranges):
    rng = random.Random(1)
    key = lambda: rng.choice(["busy"] * 8 + ["rare", "other", None])
    asks = [(i, key(), rng.choice([minute(rng.randrange(300)), None]) if i % 9 == 0 else minute(rng.randrange(300))) for i in range(400)]
    asks += [(900, "unheard-of", minute(5)), (901, "late", minute(5)), (0, *asks[0][1:])]
    known = [(f"t{rng.randrange(10**6)}", key(), minute(rng.randrange(300)), Decimal(i)) for i in range(300)] + [("z", "late", minute(6), Decimal(1))]
    got = as_of_join(
        spark.createDataFrame(asks, "id int, token string, time timestamp"),
        spark.createDataFrame(known, "trade string, token string, at timestamp, price decimal(18,9)"),
        "token", "time", "at", ["price", "at"], "trade",
    )
    want = []
    for i, token, time in asks:
        fits = [(at, trade, price) for trade, t, at, price in known if t is not None and t == token and time and at <= time]
        last = max(fits, default=(None, None, None))
        want.append((i, token, time, last[2], last[0]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


FACTS = "trade_id string, user_id string, token_id string, side_id string, price_usd decimal(18,9), quantity decimal(19,9), status_id string, trade_created_time timestamp"


def profits(trades):
    """A queue of bought units for each user and token."""
    found = defaultdict(lambda: [Decimal(0)] * 4)
    held = defaultdict(deque)
    for _, user, token, side, price, quantity, _, _ in sorted(trades, key=lambda t: (t[7], t[0])):
        queue, sums = held[user, token], found[user, token]
        if side == "TSD1":
            queue.append([quantity, price])
            continue
        while quantity and queue:
            taken = min(quantity, queue[0][0])
            sums[0], sums[2], sums[3] = sums[0] + taken, sums[2] + taken * price, sums[3] + taken * queue[0][1]
            quantity -= taken
            queue[0][0] -= taken
            if not queue[0][0]:
                queue.popleft()
        sums[1] += quantity
    for pair in held.keys() | found.keys():
        matched, unmatched, proceeds, cost = found[pair]
        left = held[pair]
        yield (*pair, matched, unmatched, proceeds, cost, proceeds - cost, sum((q for q, _ in left), Decimal(0)), sum((q * p for q, p in left), Decimal(0)))


def test_profit_equals_a_queue_of_purchases(spark, many_ranges):
    rng = random.Random(2)
    money_of = lambda most: Decimal(rng.randrange(1, most)) / 10**9
    trades = [
        (f"t{i:04d}", rng.choice(["maker"] * 9 + ["u1", "u2"]), rng.choice("XXXY"), rng.choice(["TSD1", "TSD2"]), money_of(10**13), money_of(10**12), "TST1", minute(rng.randrange(200)))
        for i in range(900)
    ]
    odd = [("a", "maker", None, "TSD1", Decimal(1), Decimal(1), "TST1", DAY), ("b", "maker", "X", "TSD1", Decimal(1), Decimal(1), "TST2", DAY),
           ("c", "maker", "X", "TSD1", None, Decimal(1), "TST1", DAY), ("d", "maker", "X", "TSD1", Decimal(1), Decimal(0), "TST1", DAY)]
    only = [("e", "u3", "X", "TSD2", Decimal(2), Decimal(3), "TST1", DAY), ("f", "u3", "X", "TSD1", Decimal(2), Decimal(3), "TST1", minute(1)), ("g", "u4", "Y", "TSD2", Decimal(2), Decimal(3), "TST1", DAY)]
    got = money.realized_profit(spark.createDataFrame(trades + odd + only, FACTS)).collect()
    assert sorted(map(tuple, got)) == sorted(profits(trades + only))


def reached(links, starts):
    times = {}
    for network, node, time in starts:
        if node and time < times.get((network, node), dt.datetime.max):
            times[network, node] = time
    changed = True
    while changed:
        changed = False
        for network, source, target, time in links:
            if source and target and times.get((network, source), dt.datetime.max) < time < times.get((network, target), dt.datetime.max):
                times[network, target], changed = time, True
    return {(*key, time) for key, time in times.items()}


def test_funds_reach_whom_later_transfers_lead_to(spark):
    rng = random.Random(3)
    node = lambda: rng.choice([None, *range(40)])
    links = [(rng.choice("XY"), node() and f"n{node()}", node() and f"n{node()}", minute(rng.randrange(60))) for _ in range(150)]
    links += [("Z", f"c{i}", f"c{i + 1}", minute(i)) for i in range(1, 52)] + [("Z", "c1", "same", minute(1)), ("Z", "same", "never", minute(1))]
    starts = [("X", "n1", minute(3)), ("X", "n1", minute(9)), ("Y", "n2", minute(0)), ("Y", None, minute(0)), ("Z", "c1", minute(0))]
    got = earliest_arrivals(spark.createDataFrame(links, "network string, source string, target string, time timestamp"), spark.createDataFrame(starts, "network string, node string, time timestamp"))
    assert set(map(tuple, got.collect())) == reached(links, starts)


def test_traced_users_with_what_they_sent_on(spark):
    row = lambda i, a, b, amount, at, status="PTST1": (f"p{i}", a, b, "X", Decimal(amount), status, minute(at))
    transfers = [row(1, "a", "b", 900, 5), row(2, "b", "c", 4, 5), row(3, "b", "d", 6, 7), row(4, "b", "d", 6, 7), row(5, "d", "e", 1, 8, "PTST2"), row(6, "d", "b", 1, 9)]
    facts = spark.createDataFrame(transfers, "transfer_id string, sender_id string, receiver_id string, token_id string, amount decimal(38,9), status_id string, transfer_created_time timestamp")
    got = money.trace_funds(facts, facts.where("transfer_id = 'p1'")).collect()
    assert sorted(map(tuple, got)) == [("X", "b", minute(5), True, Decimal(12)), ("X", "d", minute(7), False, Decimal(1))]


def test_top_counterparty_of_each_sender(spark):
    valued = [("a", "x", 2), ("a", "y", 1), ("a", "y", 1), ("a", "a", 9), ("a", None, 9), (None, "a", 9), ("b", "x", None), ("b", "x", 0), ("c", "z", 5)]
    frame = spark.createDataFrame([(s, r, None if v is None else Decimal(v)) for s, r, v in valued], "sender_id string, receiver_id string, value_usd decimal(38,6)")
    assert sorted(map(tuple, money.top_counterparties(frame).collect())) == [("a", Decimal(4), 2, "x", Decimal(2), 0.5), ("c", Decimal(5), 1, "z", Decimal(5), 1.0)]


def test_transfer_values_match_reference_sql(spark, small_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    got, cols = rows_of(money.transfer_usd_value(spark, small_dir).drop("value_usd"))
    assert got == duck_rows(con, money.TRANSFER_USD_VALUE_SQL, cols)


def test_accuracy_counts_pairs(spark, many_ranges):
    rng = random.Random(4)
    rows = [(rng.randrange(12) / 11, rng.random() < 0.3) for _ in range(200)]
    pairs = [(a > b) + (a == b) / 2 for a, hit in rows if hit for b, other in rows if not other]
    assert area_under_curve(spark.createDataFrame(rows, "score double, hit boolean"), "score", "hit") == pytest.approx(sum(pairs) / len(pairs))
    assert area_under_curve(spark.createDataFrame([(0.5, True)], "score double, hit boolean"), "score", "hit") is None


def test_user_history_keeps_versions_and_keys(spark, scratch_dir):
    path, first, second = f"{scratch_dir}/history", dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    load = lambda day, *rows: add_extract(spark, path, spark.createDataFrame(rows, "user_id string, region string, signup_date date"), day)
    load(first, ("a", "North", first), ("a", "East", None), ("b", None, None), ("c", "West", None), (None, "West", None))
    before = {r.user_id: r.user_key for r in read_user_history(spark, path).collect()}
    for _ in range(2):  # loading again changes nothing
        load(second, ("a", "South", first), ("b", None, None), ("d", "West", None))
    got = read_user_history(spark, path).collect()
    assert sorted((r.user_id, r.region or "", r.valid_from, r.valid_to or "", r.is_current) for r in got) == [
        ("a", "North", first, second, False), ("a", "South", second, "", True), ("b", "", first, "", True), ("c", "West", first, "", True), ("d", "West", second, "", True),
    ]
    assert len({r.user_key for r in got}) == 5 and all(before[r.user_id] == r.user_key for r in got if r.valid_from == first)
    with pytest.raises(ValueError):
        load(dt.date(2024, 1, 1), ("a", "West", None))
