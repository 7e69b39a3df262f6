"""Session settings, the run clock and the shared work folder.

All times in the data are UTC, so every job pins the session time zone to UTC
before it builds a plan; month and day boundaries then never depend on where the
Spark driver happens to run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AUDIT_ZONE = "Asia/Jakarta"
WORK_SUBDIR = "coinlake_work"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


@dataclass(frozen=True)
class RunClock:
    """One run time for a whole job, so all audit stamps of a run agree.

    ``utc`` is an aware UTC datetime. The audit stamp written to the tables is the
    same instant as wall-clock time in Asia/Jakarta, stored as ``timestamp_ntz``.
    """

    utc: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @staticmethod
    def of(run_ts: dt.datetime | str | None) -> "RunClock":
        if run_ts is None:
            return RunClock()
        if isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts)
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        return RunClock(run_ts.astimezone(dt.timezone.utc))

    @property
    def local_text(self) -> str:
        local = self.utc.astimezone(ZoneInfo(AUDIT_ZONE))
        return local.strftime("%Y-%m-%d %H:%M:%S.%f")

    def stamp(self) -> Column:
        """The audit stamp as a ``timestamp_ntz`` literal (zone independent)."""
        return F.lit(self.local_text).cast("timestamp_ntz")

    @property
    def run_id(self) -> str:
        return self.utc.strftime("%Y%m%dT%H%M%S%fZ")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes and for checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. When a session has none (a
    local test session), the session's warehouse folder stands in, and it is also
    registered as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    base = named or current
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the whole cluster shares.")
        base = spark.conf.get("spark.sql.warehouse.dir")
    root = base.rstrip("/") + "/" + WORK_SUBDIR
    if not current:
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"
