"""An idempotent latest-version merge sink for ``foreachBatch``.

The target holds staged rows partitioned by the UTC period (month by default,
or day for very large streams) of their created time. For each micro-batch the sink

1. stages the raw rows and writes the unparseable values to the batch's own
   quarantine folder (a replayed batch overwrites the same folder, so each
   invalid row is recorded once);
2. computes the new content of every period the batch touches (periods of its
   rows and of the stored rows with the same keys) into a pending folder
   named after the batch, marked complete by Spark's success file;
3. publishes the pending periods into the target with a dynamic partition
   overwrite, leaving every other period's files untouched.

A row replaces the stored version only if it wins under the version order; on a
full tie the stored row stays. Replaying a batch therefore changes nothing, and
if a run stops during step 3 the replay publishes the finished pending folder
again instead of recomputing it from a half-published target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start, utc_day
from coinlake.operators.dedup import latest_per_key
from coinlake.operators.lookup import bounded
from coinlake.session import RunClock, work_root
from coinlake.sources.tables import empty_partitions, write_table


# The target's partition column: the UTC period (month or day) of the created time.
PARTITION = "created_period"
GRAINS = {"month": month_start, "day": utc_day}


def _by_period(df: DataFrame) -> DataFrame:
    """Group rows of a period into few tasks before a partitioned write, so each
    period gets few files; adaptive execution still splits one that is too large."""
    return df.hint("rebalance", PARTITION)


def _has_success(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path + "/_SUCCESS").count()
        return True
    except AnalysisException:
        return False


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class LatestVersionSink:
    """foreachBatch handler merging staged rows into a period-partitioned target.

    ``grain`` is "month" or "day": a day rewrites less per batch on a very large
    table, a month keeps far fewer partitions on a small one.
    """

    target: str
    quarantine: str
    pending: str
    key: str
    created: str
    order: Callable[[], Sequence[Column]]
    stage: Callable[[DataFrame, RunClock], DataFrame]
    reject: Callable[[DataFrame], DataFrame]
    clock: RunClock
    on_published: Callable[[SparkSession, DataFrame, DataFrame], None] | None = None
    grain: str = "month"

    def _period(self) -> Column:
        return GRAINS[self.grain](self.created)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        work_root(spark)  # names the checkpoint folder
        write_table(self.reject(batch), f"{self.quarantine}/batch={batch_id}")
        pending = f"{self.pending}/batch={batch_id}"
        if not _has_success(spark, pending):
            staged = self.stage(batch, self.clock).drop("ingested_at")
            self._prepare(spark, staged, pending)
        fresh = spark.read.parquet(pending)
        # Periods whose stored rows have all moved to others. A batch touches few periods, and noted them when it was prepared.
        periods = fresh.select(PARTITION).distinct()
        emptied = spark.read.schema(periods.schema).parquet(self._touched(pending)).join(periods, PARTITION, "left_anti").checkpoint()
        # Pending files hold one period each, so they need no second regrouping.
        write_table(fresh, self.target, partition_by=[PARTITION], dynamic=True)
        empty_partitions(emptied, PARTITION, fresh, self.target)
        if self.on_published is not None:
            self.on_published(spark, fresh, periods.union(emptied))

    def _touched(self, pending: str) -> str:
        return f"{self.pending}/periods/{pending.rsplit('/', 1)[-1]}"

    def _prepare(self, spark: SparkSession, staged: DataFrame, pending: str) -> None:
        # Kept typed, so that no text is parsed twice.
        staged = staged.withColumn(PARTITION, self._period()).persist()
        stored, keys = read_target(spark, self.target), None
        if stored is None:
            fresh, periods = latest_per_key(staged, self.key, self.order()), staged.select(PARTITION).distinct()
        else:
            keys, small_keys = bounded(staged.select(self.key).distinct())
            met = stored.select(self.key, PARTITION).join(F.broadcast(keys) if small_keys else keys, on=self.key, how="left_semi")
            periods, small = bounded(staged.select(PARTITION).union(met.select(PARTITION)).distinct())
            touched = stored.join(F.broadcast(periods) if small else periods, on=PARTITION, how="left_semi")
            fresh = self._merged(touched, staged, keys if small_keys else None)
        # Before the rows: a finished pending folder then always has its periods.
        write_table(periods.coalesce(1), self._touched(pending))
        write_table(_by_period(fresh), pending, partition_by=[PARTITION])
        for kept in (staged, periods, keys):
            if kept is not None:
                kept.unpersist()

    def _merged(self, stored: DataFrame, staged: DataFrame, few_keys: DataFrame | None) -> DataFrame:
        """The latest version of every key in both; on a full tie the stored row stays.

        The keys of a small batch are broadcast, so that only stored rows with one of them are shuffled. For a large
        batch, one comparison of all rows is cheaper than finding those rows first.
        """
        untouched = None
        if few_keys is not None:
            untouched = stored.join(F.broadcast(few_keys), on=self.key, how="left_anti")
            stored = stored.join(F.broadcast(few_keys), on=self.key, how="left_semi")
        contest = stored.withColumn("_stored", F.lit(1)).unionByName(staged.withColumn("_stored", F.lit(0)))
        winners = latest_per_key(contest, self.key, [*self.order(), F.col("_stored").desc()]).drop("_stored")
        return winners if untouched is None else untouched.unionByName(winners)
