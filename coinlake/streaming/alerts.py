"""Outlier alerts on arriving transfers against fences learned from the past.

For every micro-batch, each successful transfer is compared with its token's
upper fence q3 + 1.5 (q3 - q1) computed from all successful transfers seen in
earlier batches. The per-token state is a mergeable KLL quantile sketch, so
the state stays a few kilobytes per token however long the stream runs. Alerts
and the state after each batch are written to folders named after the batch,
which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.codes import TRANSFER_STATUS_CODES, two_valued_code
from coinlake.plans import staging
from coinlake.session import RunClock, prepare
from coinlake.sources.raw import RAW_SCHEMAS
from coinlake.sources.tables import write_table

IQR_K = 1.5
SKETCH_K = 400


def _latest_state(spark: SparkSession, state_dir: str, before: int) -> DataFrame | None:
    try:
        states = spark.read.parquet(state_dir)
    except AnalysisException:
        return None
    prior = states.where(F.col("batch") < before)
    last = prior.agg(F.max("batch").alias("b")).first()["b"]
    if last is None:
        return None
    return prior.where(F.col("batch") == last).drop("batch")


def alert_batch(batch: DataFrame, state: DataFrame | None, clock: RunClock) -> tuple[DataFrame, DataFrame]:
    """Alerts of one batch against ``state`` and the state after the batch."""
    staged = staging.stage_transfers(batch, clock)
    ok = staged.where(
        (two_valued_code("status", TRANSFER_STATUS_CODES) == "PTST1")
        & F.col("token_id").isNotNull()
        & F.col("amount").isNotNull()
    )
    batch_sketch = ok.groupBy("token_id").agg(F.kll_sketch_agg_double(F.col("amount").cast("double"), SKETCH_K).alias("sketch"))
    if state is None:
        alerts = ok.limit(0).select(
            "transfer_id", "token_id", "amount", "transfer_created_time",
            F.lit(None).cast("double").alias("upper_outlier"), F.lit(None).cast("bigint").alias("seen_before"),
        )
        return alerts, batch_sketch
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.75)))
    fences = state.select(
        "token_id",
        (q[1] + F.lit(IQR_K) * (q[1] - q[0])).alias("upper_outlier"),
        F.kll_sketch_get_n_double("sketch").alias("seen_before"),
    )
    alerts = ok.join(F.broadcast(fences), on="token_id").where(F.col("amount").cast("double") > F.col("upper_outlier"))
    alerts = alerts.select("transfer_id", "token_id", "amount", "transfer_created_time", "upper_outlier", "seen_before")
    merged = state.unionByName(batch_sketch).groupBy("token_id").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return alerts, merged


def start_alert_stream(
    spark: SparkSession, source_dir: str, out_dir: str, run_ts=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    prepare(spark)
    clock = RunClock.of(run_ts)
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_p2p_transfers"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        s.conf.set("spark.sql.session.timeZone", "UTC")
        state = _latest_state(s, f"{out_dir}/state", batch_id)
        alerts, new_state = alert_batch(batch, state, clock)
        write_table(alerts, f"{out_dir}/alerts/batch={batch_id}")
        write_table(new_state, f"{out_dir}/state/batch={batch_id}")

    return (
        reader.load(source_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts")
