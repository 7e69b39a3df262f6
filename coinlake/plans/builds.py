"""Entry points that build and refresh the whole warehouse.

``build_warehouse`` writes every staging, warehouse and mart table in
dependency order, each after the tables it reads, then the quarantine and the
key-check report. Each finished table is recorded in the store's manifest
under the run's id; started again with the same run time, the build keeps the
finished tables and replaces any half-written one whole.

``refresh_warehouse`` is the daily run: it rebuilds staging and dimensions over
both extracts, merges the fact and detail tables above their high-water marks
and rebuilds the marts from the merged details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.operators.incremental import high_water_mark, newer_than, upsert
from coinlake.plans import warehouse
from coinlake.plans.checks import key_checks
from coinlake.plans.pipeline import BUILD_ORDER, Warehouse, load_raw
from coinlake.session import RunClock, new_run_folder, prepare
from coinlake.sources.tables import TableStore

REPORT_SCHEMA = "table_name string, rows bigint"


def _report(spark: SparkSession, written: dict[str, int], order=BUILD_ORDER) -> DataFrame:
    rows = [(name, int(written[name])) for name in order if name in written]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    clock: RunClock,
    tables=BUILD_ORDER,
    with_checks: bool = True,
) -> Warehouse:
    """Write ``tables`` (by default all 18) into ``store``; resumes a run of the same clock."""
    wh = Warehouse(spark, raw, clock, store=store)
    for name in tables:
        wh.table(name)
    if with_checks and tables == BUILD_ORDER:
        if "quarantine" not in wh.finished:
            store.write("quarantine", wh.rejected_rows(), clock.run_id)
        if "key_check_report" not in wh.finished:
            store.write("key_check_report", key_checks(wh), clock.run_id)
    return wh


def warehouse_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Build all 18 tables from the raw extracts in ``data_dir``; one row per table
    with its row count. Tables go to ``out_dir`` (a new folder under the shared work
    folder by default)."""
    prepare(spark)
    store = TableStore(spark, out_dir or new_run_folder(spark, "warehouse"))
    wh = build_warehouse(spark, load_raw(spark, data_dir), store, RunClock.of(run_ts))
    return _report(spark, wh.written)


def refresh_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    previous: TableStore,
    store: TableStore,
    clock: RunClock,
) -> Warehouse:
    """The daily incremental run from the tables in ``previous`` into ``store``.

    ``raw`` holds the raw tables including the next extract. Staging and
    dimensions are rebuilt in full; facts and details are the previous tables
    merged with rows above their marks; marts are rebuilt from the merged details.
    """
    current = Warehouse(spark, raw, clock, store=store)
    for name in ("stage_users", "stage_tokens", "stage_trades", "stage_transfers",
                 "user_dim", "token_dim", "trade_side_dim", "trade_status_dim", "transfer_status_dim"):
        current.table(name)

    prev_trades = previous.read("trade_facts")
    prev_transfers = previous.read("transfer_facts")
    trade_mark = high_water_mark(prev_trades, "trade_updated_time")
    transfer_mark = high_water_mark(prev_transfers, "transfer_updated_time")

    new_trades = warehouse.trade_facts(newer_than(current.table("stage_trades"), "trade_updated_time", trade_mark), clock)
    new_transfers = warehouse.encode_transfers(
        newer_than(current.table("stage_transfers"), "transfer_updated_time", transfer_mark), clock
    )
    current.builders["trade_facts"] = lambda: upsert(prev_trades, new_trades, "trade_id")
    current.builders["transfer_facts"] = lambda: upsert(prev_transfers, new_transfers, "transfer_id")
    facts = current.table("trade_facts")
    tfacts = current.table("transfer_facts")

    prev_td = previous.read("trade_details")
    prev_xd = previous.read("transfer_details")
    td_mark = high_water_mark(prev_td, "trade_updated_time")
    xd_mark = high_water_mark(prev_xd, "transfer_updated_time")
    td_new = warehouse.trade_details(
        newer_than(facts, "trade_updated_time", td_mark),
        current.table("user_dim"), current.table("token_dim"),
        current.table("trade_side_dim"), current.table("trade_status_dim"), clock,
    )
    xd_new = warehouse.transfer_details(
        newer_than(tfacts, "transfer_updated_time", xd_mark),
        current.table("user_dim"), current.table("token_dim"), current.table("transfer_status_dim"), clock,
    )
    current.builders["trade_details"] = lambda: upsert(prev_td, td_new, "trade_id")
    current.builders["transfer_details"] = lambda: upsert(prev_xd, xd_new, "transfer_id")
    for name in BUILD_ORDER:
        current.table(name)
    if "quarantine" not in current.finished:
        store.write("quarantine", current.rejected_rows(), clock.run_id)
    if "key_check_report" not in current.finished:
        store.write("key_check_report", key_checks(current), clock.run_id)
    return current


def incremental_build(
    spark: SparkSession, data_dir: str, previous_dir: str | None = None, out_dir: str | None = None, run_ts=None
) -> DataFrame:
    """The daily run over the next extract, starting from the first extract's build.

    Without ``previous_dir`` the first-extract build is made first. Returns one row
    per written table with its row count after the run.
    """
    prepare(spark)
    clock = RunClock.of(run_ts)
    if previous_dir is None:
        previous = TableStore(spark, new_run_folder(spark, "warehouse"))
        build_warehouse(spark, load_raw(spark, data_dir), previous, clock)
    else:
        previous = TableStore(spark, previous_dir)
    store = TableStore(spark, out_dir or new_run_folder(spark, "warehouse"))
    wh = refresh_warehouse(spark, load_raw(spark, data_dir, with_increments=True), previous, store, clock)
    return _report(spark, wh.written)
