"""Streams, restarts and whole-warehouse builds on the smallest data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coinlake.plans import staging, warehouse
from coinlake.plans.builds import build_warehouse, incremental_build, warehouse_build
from coinlake.plans.incremental import trade_facts_full_refresh, trade_facts_partition_merge
from coinlake.plans.pipeline import BUILD_ORDER, Warehouse, load_raw
from coinlake.session import RunClock, prepare
from coinlake.sources.raw import ingest_csv_extract, read_raw
from coinlake.sources.tables import TableStore
from coinlake.streaming import alerts
from coinlake.streaming.fact_stream import StreamFolders, current_facts, current_hourly_volume, run_fact_stream
from coinlake.streaming import merge_sink
from tests.helpers import raw_frame, rows_of


def _deliver(df, source, parts, start):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{source}/file_{start + i:04d}")
    return start + parts


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint.replace("file:", ""), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_trade_stream_with_restart_equals_full_refresh(spark, small_dir, scratch_dir):
    prepare(spark)
    source, folders = f"{scratch_dir}/source", StreamFolders(f"{scratch_dir}/stream")
    n = _deliver(read_raw(spark, small_dir, "raw_trades"), source, 3, 0)
    run_fact_stream(spark, "trades", f"{source}/file_*", folders, max_files_per_trigger=1, hourly_volume=True)
    _forget_last_commit(folders.checkpoint)  # as if the run stopped before recording its last batch
    _deliver(read_raw(spark, small_dir, "raw_trades_increment"), source, 2, n)
    run_fact_stream(spark, "trades", f"{source}/file_*", folders, max_files_per_trigger=1, hourly_volume=True)
    got, _ = rows_of(current_facts(spark, "trades", folders))
    want, _ = rows_of(trade_facts_full_refresh(spark, small_dir))
    assert got == want
    hourly, _ = rows_of(current_hourly_volume(spark, folders))
    facts = trade_facts_full_refresh(spark, small_dir).where(F.col("status_id") == "TST1")
    expected = facts.groupBy("token_id", F.date_trunc("hour", "trade_created_time").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("filled_trades"), F.sum("trade_amount_usd").cast("decimal(38,18)").alias("volume_usd")
    )
    assert hourly == rows_of(expected)[0]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_transfer_stream_keeps_latest_version(spark, small_dir, scratch_dir, grain):
    prepare(spark)
    source, folders = f"{scratch_dir}/source", StreamFolders(f"{scratch_dir}/stream")
    n = _deliver(read_raw(spark, small_dir, "raw_p2p_transfers"), source, 2, 0)
    _deliver(read_raw(spark, small_dir, "raw_p2p_transfers_increment"), source, 1, n)
    run_fact_stream(spark, "transfers", f"{source}/file_*", folders, max_files_per_trigger=1, grain=grain)
    got = current_facts(spark, "transfers", folders)
    assert got.count() == got.select("transfer_id").distinct().count()
    both = Warehouse.from_dir(spark, small_dir, with_increments=True).table("stage_transfers")
    assert got.count() == both.select("transfer_id").distinct().count()


@pytest.mark.parametrize("few", [True, False])
def test_batches_are_staged_once_and_merged(spark, scratch_dir, monkeypatch, few):
    """Made-up transfers: one gets a later version in another month, one an earlier version, one ties, one is new."""
    prepare(spark)
    monkeypatch.setattr(merge_sink, "bounded", lambda df: (df.persist(), few))
    staged_rows = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        staged_rows.add(1)
        return value

    sink = merge_sink.LatestVersionSink(
        target=f"{scratch_dir}/target", quarantine=f"{scratch_dir}/quarantine", pending=f"{scratch_dir}/pending",
        key="transfer_id", created="transfer_created_time", order=warehouse.transfer_version_order,
        stage=lambda raw, clock: staging.stage_transfers(raw, clock).withColumn("transfer_id", counted("transfer_id")),
        reject=lambda raw: staging.quarantine(raw, "raw_p2p_transfers"), clock=RunClock(),
    )

    def transfer(name, created, updated, amount="1"):
        return (name, "U1", "U2", "KRL", amount, "SUCCESS", f"{created} 10:00:00", f"{updated} 10:00:00")

    first = [transfer(name, "2024-01-05", "2024-03-01") for name in ("LATER", "EARLIER", "TIE")] + [transfer("STAYS", "2024-02-05", "2024-03-01")]
    then = [
        transfer("LATER", "2024-04-05", "2024-04-06", "2"), transfer("EARLIER", "2024-01-05", "2024-02-01", "2"),
        transfer("TIE", "2024-01-05", "2024-03-01"), transfer("NEW", "2024-01-09", "2024-01-09"), transfer("WRONG", "2024-01-09", "2024-01-09", "x"),
    ]
    sink(raw_frame(spark, "raw_p2p_transfers", first), 0)
    sink(raw_frame(spark, "raw_p2p_transfers", then), 1)
    got = merge_sink.read_target(spark, sink.target).select("transfer_id", F.col("amount").cast("int"), F.month("transfer_created_time")).collect()
    assert sorted(map(tuple, got)) == [("EARLIER", 1, 1), ("LATER", 2, 4), ("NEW", 1, 1), ("STAYS", 1, 2), ("TIE", 1, 1)]
    assert staged_rows.value == len(first) + len(then) - 1


def test_alert_stream_uses_only_earlier_batches(spark, small_dir, scratch_dir):
    prepare(spark)
    source = f"{scratch_dir}/source"
    _deliver(read_raw(spark, small_dir, "raw_p2p_transfers"), source, 3, 0)
    q = alerts.start_alert_stream(spark, f"{source}/file_*", f"{scratch_dir}/out", max_files_per_trigger=1)
    q.awaitTermination()
    out = alerts.read_alerts(spark, f"{scratch_dir}/out")
    assert out.where(F.col("batch") == 0).count() == 0  # nothing seen before the first batch
    assert out.where(F.col("amount").cast("double") <= F.col("upper_outlier")).count() == 0


def test_build_restart_and_refresh(spark, small_dir, scratch_dir):
    prepare(spark)
    clock = RunClock()
    store = TableStore(spark, f"{scratch_dir}/wh")
    upto = BUILD_ORDER.index("transfer_facts") + 1
    build_warehouse(spark, load_raw(spark, small_dir), store, clock, tables=BUILD_ORDER[:upto], with_checks=False)
    store.read("trade_facts").limit(3).write.mode("overwrite").parquet(store.path("trade_details"))  # half-written
    resumed = {r["table_name"]: r["rows"] for r in warehouse_build(spark, small_dir, f"{scratch_dir}/wh", clock.utc).collect()}
    fresh = {r["table_name"]: r["rows"] for r in warehouse_build(spark, small_dir, f"{scratch_dir}/wh2", clock.utc).collect()}
    assert resumed == fresh and len(fresh) == 18
    assert rows_of(store.read("trade_details"))[0] == rows_of(TableStore(spark, f"{scratch_dir}/wh2").read("trade_details"))[0]
    once = {r["table_name"]: r["rows"] for r in incremental_build(spark, small_dir, f"{scratch_dir}/wh2", f"{scratch_dir}/inc1").collect()}
    twice = {r["table_name"]: r["rows"] for r in incremental_build(spark, small_dir, f"{scratch_dir}/inc1", f"{scratch_dir}/inc2").collect()}
    assert once == twice


def test_partition_merge_rewrites_only_touched_months(spark, small_dir, scratch_dir):
    out = trade_facts_partition_merge(spark, small_dir, work_dir=f"{scratch_dir}/facts").collect()
    assert any(r["rewritten"] for r in out) and not all(r["rewritten"] for r in out)


def test_csv_round_trip_keeps_text_and_sets_bad_lines_aside(spark, small_dir, scratch_dir):
    raw = read_raw(spark, small_dir, "raw_trades")
    opts = dict(header=True, quote='"', escape='"', nullValue="", emptyValue='""',
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    raw.coalesce(2).write.options(**opts).mode("overwrite").csv(f"{scratch_dir}/in/a")
    # A made-up malformed line: too few fields.
    spark.createDataFrame([(",".join(raw.columns),), ("TRX,U1,AAA",)], "value string").coalesce(1).write.text(f"{scratch_dir}/in/b")
    loaded = ingest_csv_extract(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out")
    assert rows_of(loaded)[0] == rows_of(raw)[0]
    assert spark.read.parquet(f"{scratch_dir}/out/raw_trades_bad_records").count() == 1


def test_jobs_over_a_stored_build_equal_jobs_over_raw(spark, small_dir, scratch_dir):
    from coinlake.plans import marts

    clock = RunClock()
    warehouse_build(spark, small_dir, f"{scratch_dir}/wh", clock.utc)
    stored = Warehouse.from_store(spark, f"{scratch_dir}/wh", clock.utc)
    lazy = Warehouse.from_dir(spark, small_dir, clock.utc)
    for name in ("token_summary", "user_journey", "category_retention"):
        assert rows_of(stored.table(name))[0] == rows_of(lazy.table(name))[0]
    a = marts.region_retention(stored.events(), clock, denominator="cohort")
    b = marts.region_retention(lazy.events(), clock, denominator="cohort")
    assert rows_of(a)[0] == rows_of(b)[0]
