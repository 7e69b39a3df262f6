"""Stored tables: only finished ones are read, partitions are merged exactly, runs start from them.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import pathlib
import time

import pytest
from pyspark.sql import functions as F

from coinlake.operators.incremental import high_water_mark, newer_than
from coinlake.plans import incremental, staging, warehouse
from coinlake.plans.builds import build_warehouse
from coinlake.plans.pipeline import BUILD_ORDER, Warehouse
from coinlake.session import RunClock, prepare, work_root
from coinlake.sources.raw import ingest_csv_extract
from coinlake.sources.tables import TableStore, change_rows, merge_parts, write_table
from tests.helpers import raw_frame, rows_of

CLOCK = RunClock.of("2024-06-01T00:00:00+00:00")


def test_unfinished_tables_are_refused(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("whole", spark.range(3), "run")
    spark.range(2).write.parquet(store.path("half"))
    again = TableStore(spark, scratch_dir)
    assert again.read("whole").count() == 3
    with pytest.raises(ValueError, match="no finished table"):
        again.read("half")
    failing = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        again.write("whole", failing, "next run")
    with pytest.raises(ValueError, match="no finished table"):
        TableStore(spark, scratch_dir).read("whole")


def test_incremental_jobs_start_from_a_stored_build(spark, small_dir, scratch_dir):
    prepare(spark)
    wh = Warehouse.from_dir(spark, small_dir, CLOCK.utc)
    upto = BUILD_ORDER.index("transfer_details") + 1
    build_warehouse(spark, wh.raw, TableStore(spark, scratch_dir), CLOCK, BUILD_ORDER[:upto], with_checks=False)
    for job in (incremental.trade_facts_incremental, incremental.trade_details_incremental, incremental.late_trade_rows):
        assert rows_of(job(spark, small_dir, previous_dir=scratch_dir))[0] == rows_of(job(spark, small_dir))[0]


def test_a_trade_that_changes_its_month_is_kept_once(spark, scratch_dir):
    facts = "trade_id string, trade_created_time timestamp, month date"
    prepare(spark)
    old = spark.sql("""select * from values ('A', timestamp'2024-01-05', date'2024-01-01'),
        ('B', timestamp'2024-02-05', date'2024-02-01'), ('C', timestamp'2024-03-05', date'2024-03-01') t(trade_id, trade_created_time, month)""")
    write_table(old.to(spark.createDataFrame([], facts).schema), f"{scratch_dir}/t", partition_by=["month"])
    untouched = set(glob.glob(f"{scratch_dir}/t/month=2024-03-01/*.parquet"))
    moved = spark.sql("select 'A' trade_id, timestamp'2024-02-07' trade_created_time")
    report = {str(r["month"]): (r["rows"], r["rewritten"]) for r in incremental.partition_merge(spark, f"{scratch_dir}/t", moved).collect()}
    left = spark.read.parquet(f"{scratch_dir}/t").select("trade_id", F.col("month").cast("string")).collect()
    assert sorted(map(tuple, left)) == [("A", "2024-02-01"), ("B", "2024-02-01"), ("C", "2024-03-01")]
    assert report == {"2024-02-01": (2, True), "2024-03-01": (1, False)}
    assert set(glob.glob(f"{scratch_dir}/t/month=2024-03-01/*.parquet")) == untouched


def test_files_stay_sorted_with_several_load_dates(spark, scratch_dir):
    rows = spark.range(2000).select(
        (F.hash("id") % 1000).alias("k"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, int(id % 2))").alias("at")
    )
    write_table(rows, f"{scratch_dir}/t", cluster_by=["k"], load_date_of="at")
    files = glob.glob(f"{scratch_dir}/t/load_date=*/*.parquet")
    assert len({f.split("load_date=")[1][:10] for f in files}) == 2
    for file in files:
        keys = [r["k"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert keys == sorted(keys)


def test_marks_do_not_depend_on_the_drivers_time_zone(spark, monkeypatch):
    prepare(spark)
    # 06:30 UTC lies in the hour that New York's clocks repeat.
    stored = spark.sql("select timestamp'2024-11-03 06:30:00' as at")
    later = spark.sql("select explode(array(timestamp'2024-11-03 06:30:00', timestamp'2024-11-03 06:30:01')) as at")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = newer_than(later, "at", high_water_mark(stored, "at")).select(F.col("at").cast("string")).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r[0] for r in found] == ["2024-11-03 06:30:01"]


def test_quoted_csv_fields_load_unchanged(spark, scratch_dir):
    lines = ["token_id,token_name,category", '"x,y\\","a ""b"", c",plain', "only,two"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/in")
    loaded = ingest_csv_extract(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", "raw_tokens")
    assert [tuple(r) for r in loaded.collect()] == [("x,y\\", 'a "b", c', "plain")]
    assert [r["line"] for r in spark.read.parquet(f"{scratch_dir}/out/raw_tokens_bad_records").collect()] == ["only,two"]


def test_merging_leaves_other_parts_alone(spark, scratch_dir):
    """Rows are replaced wherever they are; a part that loses all its rows becomes empty."""
    store = TableStore(spark, scratch_dir)
    rows = lambda *own: spark.createDataFrame([(i, at and dt.datetime(2024, at, 3), v) for i, at, v in own], "id int, created timestamp, v string")
    files = lambda: {str(p) for p in pathlib.Path(store.path("t")).rglob("*.parquet")}
    store.merge("t", rows((1, 1, "a"), (2, 1, "a"), (3, 2, "a"), (4, 3, "a"), (5, None, "a")), "run-1", "id", "created")
    before = files()
    store.merge("t", rows((3, 3, "b"), (6, 4, "b"), (6, 4, "b")), "run-2", "id", "created")
    assert len(before & files()) == 2  # January's, and that of rows without a time
    want = [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "a"), (6, "b"), (6, "b")]
    assert sorted((r.id, r.v) for r in store.read("t").collect()) == want
    after = files()
    store.merge("t", rows(), "run-3", "id", "created")
    assert files() == after and store.finished()["t"] == 7


def test_details_are_dealt_out_in_ranges_before_labels_repeat_them(spark):
    stamp = RunClock()
    facts = spark.range(0, 200, numPartitions=4).selectExpr(
        "cast(id + 1000 as string) trade_id", "'U1' user_id", "'T1' token_id", "'TSD1' side_id", "'TST2' status_id", "cast(1 as decimal(18,9)) price_usd",
        "cast(1 as decimal(19,9)) quantity", "cast(1 as decimal(38,18)) trade_amount_usd", "timestamp'2025-01-01' trade_created_time",
        "timestamp'2025-01-01' trade_updated_time", "timestamp_ntz'2025-01-01' updated_at",
    )
    users, tokens = spark.sql("select 'U1' user_id, 'North' region"), spark.sql("select 'T1' token_id, 'Coin' token_name, 'Pay' category")
    sides, statuses = spark.sql("select 'TSD1' side_id, 'BUY' side"), spark.sql("select 'TST2' status_id, explode(array('FAILED', 'VOID')) status")
    details = warehouse.trade_details(facts, users, tokens, sides, statuses, stamp, range_by=["trade_id"])
    assert details.count() == 400
    plan = details._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("status_id") < plan.index("RepartitionByExpression")  # the labels' join lies above
    ends = details.groupBy(F.spark_partition_id().alias("p")).agg(F.min("trade_id").alias("low"), F.max("trade_id").alias("high")).orderBy("low").collect()
    assert all(a.high < b.low for a, b in zip(ends, ends[1:]))


def rows_copied(spark, work) -> int:
    """Rows in the copies that ``work`` leaves beside the tables."""
    folders = lambda: set(glob.glob(f"{work_root(spark).removeprefix('file:')}/copies/*"))
    before = folders()
    work()
    return sum(spark.read.parquet(folder).count() for folder in folders() - before)


def test_merging_copies_only_the_new_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_table(spark.sql("select id, 'old' v, if(id = 9, null, id div 4) part from range(10)"), path, partition_by=["part"])
    new = spark.sql("select 1L id, 'new' v, 0L part union all select 8, 'new', 1 union all select 9, 'new', 1")
    assert rows_copied(spark, lambda: merge_parts(spark, path, new, "id", "part")) == 3
    rows = {r.id: (r.v, r.part) for r in spark.read.parquet(path).collect()}
    # Parts 2 and NULL lost their only rows.
    assert rows == {n: ("new", n // 8) if n in (1, 8, 9) else ("old", n // 4) for n in range(10)}
    assert spark.read.parquet(path).count() == 10


def test_changed_rows_stay_in_their_place(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_table(spark.sql("select id, 'old' v, id div 50 load_date from range(0, 100, 1, 4)"), path, partition_by=["load_date"])
    after = spark.read.parquet(path).withColumn("is_new", F.col("id") == 7).withColumn("v", F.when(F.col("is_new"), "new").otherwise(F.col("v")))
    changed = []
    assert rows_copied(spark, lambda: changed.append(change_rows(spark, path, after, "is_new"))) == 0
    assert changed == [1]
    assert {r.id: r.v for r in spark.read.parquet(path).collect()} == {n: "new" if n == 7 else "old" for n in range(100)}


def test_trade_facts_are_moved_once_to_where_they_are_stored(spark):
    """Made-up trades: one with three versions, two of which tie on time, and one repeated row."""
    prepare(spark)

    def trade(name, updated, price="1"):
        return (name, "U1", "KRL", "BUY", price, "2", "FILLED", "2024-01-05 10:00:00", f"{updated} 10:00:00")

    rows = [trade("A", "2024-01-05"), trade("A", "2024-01-06", "3"), trade("A", "2024-01-06", "2"), trade("B", "2024-01-05"), trade("B", "2024-01-05")]
    staged = staging.stage_trades(raw_frame(spark, "raw_trades", rows), CLOCK)
    facts = warehouse.trade_facts(staged, CLOCK, in_ranges=True)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(trade_id") == 1
    assert sorted((r.trade_id, int(r.price_usd)) for r in facts.collect()) == [("A", 3), ("B", 1)]
