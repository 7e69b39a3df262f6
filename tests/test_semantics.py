"""Hand-built cases for the warehouse's semantic rules.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from coinlake.operators.incremental import high_water_mark, newer_than, upsert
from coinlake.plans import marts
from coinlake.plans.checks import key_checks
from coinlake.plans.pipeline import Warehouse
from coinlake.session import RunClock, prepare
from tests.helpers import raw_frame

CLOCK = RunClock.of("2024-06-01T00:00:00+00:00")
TOKENS = [("AAA", "Alpha", "layer-1"), ("BBB", "Beta", "meme coin"), ("IDLE", "Idle", "Utility")]
USERS = [("U1", "north", "2024-01-01"), ("U2", "north", "2024-01-01"), ("U3", "south", "2024-01-01")]


def trade(tid, user, token, amount_usd, status="FILLED", created="2024-01-10 10:00:00", updated=None, side="BUY"):
    return (tid, user, token, side, "1", str(amount_usd), status, created, updated or created)


def transfer(xid, sender, receiver, token, amount, status="SUCCESS", created="2024-01-10 10:00:00"):
    return (xid, sender, receiver, token, str(amount), status, created, created)


def warehouse(spark, trades=(), transfers=(), users=USERS, tokens=TOKENS):
    prepare(spark)
    raw = {
        "raw_users": raw_frame(spark, "raw_users", list(users)),
        "raw_tokens": raw_frame(spark, "raw_tokens", list(tokens)),
        "raw_trades": raw_frame(spark, "raw_trades", list(trades)),
        "raw_p2p_transfers": raw_frame(spark, "raw_p2p_transfers", list(transfers)),
    }
    return Warehouse(spark, raw, CLOCK)


def test_notional_is_exact_and_bad_numbers_are_quarantined(spark):
    rows = [
        ("T1", "U1", "AAA", "BUY", "0.00000123", "1.5", "FILLED", "2024-01-01 1:00:00", "2024-01-01 1:00:00"),
        ("T2", "U1", "AAA", "BUY", "1", "abc", "FILLED", "2024-01-01 1:00:00", "2024-01-01 1:00:00"),
        ("T3", "U1", "AAA", "BUY", "1", "10000000000", "FILLED", "2024-01-01 1:00:00", "2024-01-01 1:00:00"),
    ]
    wh = warehouse(spark, trades=rows)
    facts = wh.table("trade_facts").collect()
    assert [(r["trade_id"], r["trade_amount_usd"]) for r in facts] == [("T1", decimal.Decimal("0.000001845000000000"))]
    bad = sorted((r["row_id"], r["column_name"]) for r in wh.quarantine().collect())
    assert bad == [("T2", "quantity"), ("T3", "quantity")]


def test_pareto_share_is_compared_as_double(spark):
    rows = [trade("A", "U1", "AAA", 5000000), trade("B", "U2", "AAA", 3099996), trade("C", "U3", "AAA", 1900004)]
    out = marts.user_pareto_monthly(warehouse(spark, trades=rows).table("trade_details"), CLOCK)
    flags = {r["user_id"]: r["is_pareto"] for r in out.collect()}
    assert flags == {"U1": 1, "U2": 1, "U3": 0}


def test_pareto_ties_share_one_cumulative_value(spark):
    users = USERS + [("U4", "south", "2024-01-01")]
    rows = [trade("A", "U1", "AAA", 50), trade("B", "U2", "AAA", 20), trade("C", "U3", "AAA", 20), trade("D", "U4", "AAA", 10)]
    out = marts.user_pareto_monthly(warehouse(spark, trades=rows, users=users).table("trade_details"), CLOCK)
    got = sorted((r["user_id"], round(r["pctg_pareto"], 6), r["ranks"], r["is_pareto"]) for r in out.collect())
    assert got == [("U1", 0.5, 1, 1), ("U2", 0.9, 2, 0), ("U3", 0.9, 3, 0), ("U4", 1.0, 4, 0)]


def test_padded_trade_status_is_not_filled_but_transfer_status_is_trimmed(spark):
    wh = warehouse(
        spark,
        trades=[trade("A", "U1", "AAA", 1, status=" filled")],
        transfers=[transfer("X", "U1", "U2", "AAA", 1, status=" success")],
    )
    assert wh.table("trade_facts").first()["status_id"] == "TST2"
    assert wh.table("transfer_facts").first()["status_id"] == "PTST1"


def test_third_status_repeats_the_second_key_and_the_check_reports_it(spark):
    rows = [trade("A", "U1", "AAA", 1), trade("B", "U1", "AAA", 1, status="FAILED"), trade("C", "U1", "AAA", 1, status="PENDING")]
    wh = warehouse(spark, trades=rows, transfers=[transfer("X", "U1", "U2", "AAA", 1)])
    report = {(r["table_name"], r["check_name"]): r["violations"] for r in key_checks(wh).collect()}
    assert report[("trade_status_dim", "unique")] == 1
    assert report[("trade_details", "unique")] == 2  # B and C repeat once per TST2 label


def test_latest_version_wins_and_transfers_keep_repeats(spark):
    rows = [
        trade("A", "U1", "AAA", 1, status="FAILED", created="2024-01-10 10:00:00", updated="2024-01-10 10:00:00"),
        trade("A", "U1", "AAA", 1, status="FILLED", created="2024-01-10 10:00:00", updated="2024-01-10 10:05:00"),
    ]
    xs = [transfer("X", "U1", "U2", "AAA", 1), transfer("X", "U1", "U2", "AAA", 1)]
    wh = warehouse(spark, trades=rows, transfers=xs)
    assert [r["status_id"] for r in wh.table("trade_facts").collect()] == ["TST1"]
    assert wh.table("transfer_facts").count() == 2
    report = {(r["table_name"], r["check_name"]): r["violations"] for r in key_checks(wh).collect()}
    assert report[("transfer_facts", "unique")] == 1


def test_tie_on_update_time_is_broken_by_the_other_columns(spark):
    rows = [
        trade("A", "U1", "AAA", 1, status="FILLED", updated="2024-01-10 10:05:00"),
        trade("A", "U1", "AAA", 1, status="FAILED", updated="2024-01-10 10:05:00"),
    ]
    facts = warehouse(spark, trades=rows).table("trade_facts").collect()
    assert [r["status_id"] for r in facts] == ["TST1"]  # 'FILLED' > 'FAILED', descending


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    prepare(spark)
    mark = dt.datetime(2024, 1, 1, 10, 0)
    delta = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 9, 59)), ("b", dt.datetime(2024, 1, 1, 10, 0)), ("c", dt.datetime(2024, 1, 1, 10, 1))],
        "k string, t timestamp",
    )
    stored = high_water_mark(delta.where(F.col("t") <= mark), "t")
    assert [r["k"] for r in newer_than(delta, "t", stored).collect()] == ["c"]
    assert [r["k"] for r in newer_than(delta, "t", stored, dt.timedelta(seconds=1)).collect()] == ["b", "c"]
    assert sorted(r["k"] for r in newer_than(delta, "t", None).collect()) == ["a", "b", "c"]


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    delta = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], "k string, v int")
    got = sorted(upsert(target, delta, "k").collect(), key=lambda r: (r["k"] or "", r["v"]))
    assert [(r["k"], r["v"]) for r in got] == [(None, 1), (None, 2), ("a", 1), ("b", 2), ("c", 2)]
    keyed = delta.where(F.col("k").isNotNull())  # NULL keys never match, so only keyed rows replay cleanly
    once = upsert(target, keyed, "k")
    again = upsert(once, keyed, "k")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_token_shares_use_rounded_volumes(spark):
    rows = [trade("A", "U1", "AAA", "1.4"), trade("B", "U1", "BBB", "2.5"), trade("C", "U1", "ZZZ", "9")]
    wh = warehouse(spark, trades=rows)
    out = {r["token_id"]: (int(r["volume"]), round(r["pct_volume"], 6)) for r in wh.table("token_summary").collect()}
    assert out == {"AAA": (1, 0.25), "BBB": (3, 0.75), "IDLE": (0, 0.0)}


def test_first_touch_ties_go_to_p2p_as_trader(spark):
    t = "2024-01-10 10:00:00"
    wh = warehouse(
        spark,
        trades=[trade("A", "U1", "AAA", 1, created=t)],
        transfers=[transfer("X", "U1", "U2", "AAA", 1, created=t)],
    )
    j = {r["user_id"]: r for r in wh.table("user_journey").collect()}
    assert (j["U1"]["start_from"], j["U1"]["start_as"]) == ("P2P", "Trader")
    assert (j["U2"]["start_from"], j["U2"]["start_as"], j["U2"]["signup_date"]) == ("P2P", "Receiver", None)
    assert j["U1"]["signup_date"] == dt.date(2024, 1, 1)


def test_region_denominators(spark):
    users = [(f"J{i}", "north", "2024-01-01") for i in range(2)] + [(f"F{i}", "north", "2024-01-01") for i in range(3)]
    rows = [trade(f"t{u[0]}", u[0], "AAA", 1, created=("2024-01-05 1:00:00" if u[0].startswith("J") else "2024-02-05 1:00:00"))
            for u in users]
    wh = warehouse(spark, trades=rows, users=users)
    first = {(r["first_month"].month, r["diff"]): r["retention_rate"] for r in wh.table("region_retention").collect()}
    own = {(r["first_month"].month, r["diff"]): r["retention_rate"]
           for r in marts.region_retention(wh.events(), CLOCK, denominator="cohort").collect()}
    assert first[(2, 0)] == 1.5
    assert own[(2, 0)] == 1.0


def test_category_retention_fills_gaps_but_region_retention_does_not(spark):
    rows = [trade("A", "U1", "AAA", 1, created="2024-01-05 1:00:00"), trade("B", "U1", "AAA", 1, created="2024-03-05 1:00:00")]
    wh = warehouse(spark, trades=rows)
    region = sorted((r["diff"], r["total_users"]) for r in wh.table("region_retention").collect())
    category = sorted((r["diff"], r["total_customers"]) for r in wh.table("category_retention").collect())
    assert region == [(0, 1), (2, 1)]
    assert category == [(0, 1), (1, 0), (2, 1)]


@pytest.mark.parametrize("exact", [True, False])
def test_outlier_fence(spark, exact):
    xs = [transfer(f"X{i}", "U1", "U2", "AAA", a) for i, a in enumerate([1, 2, 3, 4, 100])]
    wh = warehouse(spark, transfers=xs)
    out = marts.transfer_volume_outliers(wh.table("transfer_details"), exact=exact).collect()
    assert [(r["transfer_id"], r["upper_outlier"], r["pct_diff_to_outlier"]) for r in out] == [("X4", 7.0, 1329.0)]
