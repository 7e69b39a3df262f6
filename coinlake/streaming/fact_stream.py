"""Trade and transfer facts kept current from raw files arriving in a folder.

Files carry the raw all-string columns. Each micro-batch is staged (invalid
rows quarantined) and merged by id, the latest version winning, into a
period-partitioned table of staged rows; the fact view encodes it. Progress is
checkpointed, so a restarted query resumes with the first unrecorded batch and
the idempotent sink absorbs a replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.calendar import hour_start
from coinlake.plans import staging, warehouse
from coinlake.session import RunClock, prepare
from coinlake.sources.raw import CSV_DIALECT, RAW_SCHEMAS
from coinlake.sources.tables import empty_partitions, write_table
from coinlake.streaming.merge_sink import GRAINS, PARTITION, LatestVersionSink, read_target


@dataclass(frozen=True)
class StreamFolders:
    """Where a fact stream keeps its target, quarantine, pending merges and checkpoint."""

    root: str

    @property
    def target(self) -> str:
        return f"{self.root}/target"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def pending(self) -> str:
        return f"{self.root}/pending"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_volume"


KINDS = {
    "trades": dict(
        raw="raw_trades", key="trade_id", created="trade_created_time",
        order=warehouse.trade_version_order, stage=staging.stage_trades,
    ),
    "transfers": dict(
        raw="raw_p2p_transfers", key="transfer_id", created="transfer_created_time",
        order=warehouse.transfer_version_order, stage=staging.stage_transfers,
    ),
}


def hourly_filled_volume(staged_latest: DataFrame) -> DataFrame:
    """Per token and UTC hour: filled trades and USD volume of the current versions."""
    facts = warehouse.encode_trades(staged_latest, RunClock())
    filled = facts.where(F.col("status_id") == "TST1")
    return filled.groupBy("token_id", hour_start("trade_created_time").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("filled_trades"),
        F.sum("trade_amount_usd").cast("decimal(38,18)").alias("volume_usd"),
    )


def _hourly_updater(folders: StreamFolders, grain: str):
    def update(spark: SparkSession, fresh: DataFrame, touched: DataFrame) -> None:
        # Recompute the touched periods from their new content; other periods stay.
        agg = hourly_filled_volume(fresh.drop(PARTITION)).withColumn(PARTITION, GRAINS[grain]("hour"))
        write_table(agg.hint("rebalance", PARTITION), folders.hourly, partition_by=[PARTITION], dynamic=True)
        # A period whose last filled trade was reversed has no volume left.
        empty_partitions(touched.join(agg.select(PARTITION).distinct(), on=PARTITION, how="left_anti"), PARTITION, agg, folders.hourly)

    return update


def start_fact_stream(
    spark: SparkSession,
    kind: str,
    source_dir: str,
    folders: StreamFolders,
    run_ts=None,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    hourly_volume: bool = False,
    grain: str = "month",
) -> StreamingQuery:
    """Start the stream over every file (present and arriving) of ``source_dir``.

    Runs until all available files are processed (``availableNow``); start it
    again later to pick up new files from the checkpoint. ``grain`` sets the
    target's partitions ("month" or "day"); keep it the same across restarts.
    """
    prepare(spark)
    spec = KINDS[kind]
    clock = RunClock.of(run_ts)
    reader = spark.readStream.schema(RAW_SCHEMAS[spec["raw"]]).format(source_format)
    if source_format == "csv":
        reader = reader.options(**CSV_DIALECT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source_dir)
    sink = LatestVersionSink(
        target=folders.target,
        quarantine=folders.quarantine,
        pending=folders.pending,
        key=spec["key"],
        created=spec["created"],
        order=spec["order"],
        stage=spec["stage"],
        reject=lambda df, t=spec["raw"]: staging.quarantine(df, t),
        clock=clock,
        on_published=_hourly_updater(folders, grain) if hourly_volume else None,
        grain=grain,
    )
    return (
        raw.writeStream.foreachBatch(sink)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_fact_stream(spark: SparkSession, kind: str, source_dir: str, folders: StreamFolders, **options) -> None:
    """Start the stream and wait until it has processed every available file."""
    query = start_fact_stream(spark, kind, source_dir, folders, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def current_facts(spark: SparkSession, kind: str, folders: StreamFolders, run_ts=None) -> DataFrame:
    """The fact table as the stream has merged it so far."""
    prepare(spark)
    stored = read_target(spark, folders.target)
    clock = RunClock.of(run_ts)
    if stored is None:
        raise ValueError(f"no {kind} target at {folders.target}")
    stored = stored.drop(PARTITION)
    if kind == "trades":
        return warehouse.encode_trades(stored, clock)
    return warehouse.encode_transfers(stored, clock)


def current_hourly_volume(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(folders.hourly).drop(PARTITION)


def quarantined(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(folders.quarantine).drop("batch")
