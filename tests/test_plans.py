"""Physical plans keep the properties the jobs are built for at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from coinlake.plans import analytics, behavior, checks, models
from coinlake.plans.pipeline import Warehouse


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def table(name):
    """A job that plans one table without writing it."""

    def job(spark, data_dir):
        return Warehouse.from_dir(spark, data_dir).table(name)

    job.__name__ = name
    return job


TABLES = ["trade_details", "transfer_details", "token_summary", "user_pareto_monthly", "user_journey", "region_retention", "category_retention"]
JOBS = [
    *[table(name) for name in TABLES], models.transfer_volume_outliers,
    analytics.monthly_active_users, analytics.transfer_net_flow, analytics.top_traders, checks.duplicate_keys,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products_or_row_udfs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_small_dimensions_are_broadcast(spark, small_dir):
    plan = plan_of(table("trade_details")(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3  # tokens, sides and statuses after their size check


def test_exact_quartiles_do_not_buffer_a_token_in_one_task(spark, small_dir):
    plan = plan_of(models.token_amount_quartiles(spark, small_dir))
    assert "percentile(" not in plan  # no per-group percentile buffer
    assert "RangePartitioning" in plan or "Scan ExistingRDD" in plan  # ranked over range partitions


def test_heavy_hitters_read_their_input_once(spark, small_dir):
    plan = plan_of(behavior.heavy_hitter_traders(spark, small_dir))
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan  # only the stored summaries are left to read
    assert "BatchEvalPython" not in plan


def test_users_are_joined_only_for_what_is_asked(spark, small_dir):
    def joins(job):
        return len(re.findall(r"\b(?:SortMerge|BroadcastHash|ShuffledHash)Join\b", plan_of(job(spark, small_dir))))

    assert joins(table("user_journey")) == 1  # the signup date
    assert joins(analytics.monthly_active_users) == 0


def test_staging_tests_each_layout_once(spark, small_dir):
    plan = Warehouse.from_dir(spark, small_dir).table("stage_trades")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4  # two numbers and two times


def test_key_checks_keep_no_wide_rows(spark, small_dir):
    plan = checks.key_check_report(spark, small_dir)._jdf.queryExecution().withCachedData().toString()
    assert "InMemoryRelation" in plan
    assert not re.search(r"InMemoryRelation \[[^\]]*(sender_region|token_name#\d+, category#\d+, side_id)", plan)
