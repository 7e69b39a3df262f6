"""Jobs without a SQL statement, checked against exact or brute-force versions
and, for the churn score, against held-out outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coinlake.plans import analytics, behavior, models
from coinlake.plans.pipeline import Warehouse


def test_approx_active_users_within_error(spark, small_dir):
    exact = {r["month"]: r for r in analytics.monthly_active_users(spark, small_dir).collect()}
    approx = {r["month"]: r for r in analytics.approx_monthly_active_users(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for m, e in exact.items():
        for c in ("traders", "senders", "receivers", "active_users"):
            assert abs(approx[m][c] - e[c]) <= max(0.05 * e[c], 2)


def test_heavy_hitters_against_exact_shares(spark, small_dir):
    facts = Warehouse.from_dir(spark, small_dir).table("trade_facts")
    rows = facts.where((F.col("status_id") == "TST1") & F.col("user_id").isNotNull() & F.col("trade_amount_usd").isNotNull())
    per_user = {r["user_id"]: float(r["v"]) for r in rows.groupBy("user_id").agg(F.sum("trade_amount_usd").alias("v")).collect()}
    total = sum(per_user.values())
    got = {r["user_id"]: r["share"] for r in behavior.heavy_hitter_traders(spark, small_dir).collect()}
    for u, v in per_user.items():
        share = v / total
        if share >= 0.01:
            assert u in got
        if share < 0.009:
            assert u not in got
    for u, s in got.items():
        assert abs(s - per_user[u] / total) <= 0.001


def test_approx_quartiles_rank_error(spark, small_dir):
    details = Warehouse.from_dir(spark, small_dir).table("transfer_details")
    ok = details.where((F.col("status") == "SUCCESS") & F.col("amount").isNotNull() & F.col("token_id").isNotNull())
    values = {}
    for r in ok.select("token_id", F.col("amount").cast("double").alias("a")).collect():
        values.setdefault(r["token_id"], []).append(r["a"])
    for r in models.approx_token_amount_quartiles(spark, small_dir).collect():
        vals = sorted(values[r["token_id"]])
        n = len(vals)
        assert r["transfers"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = sum(1 for v in vals if v < r[name]) + 1
            hi = sum(1 for v in vals if v <= r[name])
            assert lo <= hi and min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.001 * n + 1


def test_transfer_rings_match_union_find(spark, small_dir):
    from tests.test_operators import _components

    facts = Warehouse.from_dir(spark, small_dir).table("transfer_facts").where(F.col("status_id") == "PTST1")
    edges = [(r["sender_id"], r["receiver_id"]) for r in facts.select("sender_id", "receiver_id").collect()]
    want = _components(edges)
    got = {r["user_id"]: r for r in behavior.transfer_rings(spark, small_dir).collect()}
    assert {u: r["component_id"] for u, r in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["component_size"] == sizes[r["component_id"]] for r in got.values())
    pairs = {tuple(sorted(e)) for e in edges if e[0] and e[1] and e[0] != e[1]}
    per_comp = {}
    for a, _ in pairs:
        per_comp[want[a]] = per_comp.get(want[a], 0) + 1
    assert all(r["edges"] == per_comp[r["component_id"]] for r in got.values())


def test_churn_score_beats_chance_on_held_out_outcomes(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    wh = Warehouse.from_dir(spark, small_dir)
    events = behavior.successful_events(wh.table("trade_facts"), wh.table("transfer_facts"))
    last = events.agg(F.max("event_time").alias("t")).first()["t"]
    horizon = dt.timedelta(days=90)
    # Trained on the horizon two back, scored at one horizon back, checked on the last horizon.
    model = behavior.churn_model(events, last - 2 * horizon, horizon)
    scored = behavior.score_churn(model, events, last - horizon, horizon)
    truth = behavior.churn_labels(events, last - horizon, last)
    labelled = scored.join(truth, "user_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(labelled)
    assert auc > 0.6
    out = behavior.churn_likelihood(spark, small_dir)
    assert out.where("recency_days > 90 or trades < active_months").count() == 0
    assert out.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_churn_scores_read_activity_that_was_computed_once(spark, small_dir):
    plan = behavior.churn_likelihood(spark, small_dir)._jdf.queryExecution().toString()
    assert "raw_trades" not in plan and "trade_updated_time" not in plan
