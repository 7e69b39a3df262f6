"""One run of the warehouse over a set of raw extracts.

``Warehouse`` builds each table of the warehouse from the tables it reads, once
per run, with one run clock for all audit stamps. Without a store the tables
are lazy DataFrames and Spark plans any query over them end to end. With a
store each table is written when first needed and read back from storage, so
later layers read compact Parquet with exact sizes, lineage stays short and
an interrupted build can resume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from coinlake.operators.activity import activity
from coinlake.plans import marts, staging, warehouse
from coinlake.session import RunClock, prepare
from coinlake.sources.raw import read_raw
from coinlake.sources.tables import TableStore

# The tables of a full build, each after the tables it reads.
BUILD_ORDER = (
    "stage_users",
    "stage_tokens",
    "stage_trades",
    "stage_transfers",
    "user_dim",
    "token_dim",
    "trade_side_dim",
    "trade_status_dim",
    "transfer_status_dim",
    "trade_facts",
    "transfer_facts",
    "trade_details",
    "transfer_details",
    "token_summary",
    "user_pareto_monthly",
    "user_journey",
    "region_retention",
    "category_retention",
)

# Storage layout of each written table: clustering columns and whether it is
# partitioned by load date (the date of its audit stamp).
LAYOUT: dict[str, tuple[tuple[str, ...], bool]] = {
    "stage_users": ((), False),
    "stage_tokens": ((), False),
    "stage_trades": ((), False),
    "stage_transfers": ((), False),
    "user_dim": (("user_id",), True),
    "token_dim": (("token_id",), True),
    "trade_side_dim": (("side_id",), True),
    "trade_status_dim": (("status_id",), True),
    "transfer_status_dim": (("status_id",), True),
    "trade_facts": (("trade_id", "user_id", "token_id", "side_id"), True),
    "transfer_facts": (("transfer_id", "sender_id", "receiver_id", "token_id"), True),
    "trade_details": (("trade_id", "user_id", "token_id"), True),
    "transfer_details": (("transfer_id", "sender_id", "receiver_id"), True),
    "token_summary": (("token_id",), True),
    "user_pareto_monthly": (("month", "user_id"), True),
    "user_journey": (("user_id",), True),
    "region_retention": (("region",), True),
    "category_retention": (("category",), True),
}

# Staged tables the detail tables read several times (facts and code
# dimensions); without a store they are kept after their first use.
DETAIL_INPUTS = {
    "trade_details": ("stage_trades",),
    "transfer_details": ("stage_transfers",),
}

RAW_INPUTS = {
    "stage_users": "raw_users",
    "stage_tokens": "raw_tokens",
    "stage_trades": "raw_trades",
    "stage_transfers": "raw_p2p_transfers",
}


def load_raw(spark: SparkSession, data_dir: str, with_increments: bool = False) -> dict[str, DataFrame]:
    """The four raw inputs; with increments, trades and transfers include the next extract."""
    raw = {name: read_raw(spark, data_dir, name) for name in ("raw_users", "raw_tokens", "raw_trades", "raw_p2p_transfers")}
    if with_increments:
        raw["raw_trades"] = raw["raw_trades"].unionByName(read_raw(spark, data_dir, "raw_trades_increment"))
        raw["raw_p2p_transfers"] = raw["raw_p2p_transfers"].unionByName(
            read_raw(spark, data_dir, "raw_p2p_transfers_increment")
        )
    return raw


class Warehouse:
    """The warehouse's tables for one run over ``raw``."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        clock: RunClock | None = None,
        store: TableStore | None = None,
        overrides: dict[str, DataFrame] | None = None,
        builders: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = prepare(spark)
        self.raw = raw
        self.clock = clock or RunClock()
        self.store = store
        self._tables: dict[str, DataFrame] = dict(overrides or {})
        self.builders: dict[str, Callable[[], DataFrame]] = dict(builders or {})
        self.written: dict[str, int] = {}
        self.on_written: Callable[[str], None] | None = None
        self.data_dir: str | None = None
        self._finished: dict[str, int] | None = None
        self.reused: set[str] = set()
        # Tables built in the ranges of their layout, because they are about to be stored.
        self.in_ranges: set[str] = set()

    @classmethod
    def from_dir(
        cls, spark: SparkSession, data_dir: str, run_ts: dt.datetime | str | None = None, with_increments: bool = False
    ) -> "Warehouse":
        prepare(spark)
        wh = cls(spark, load_raw(spark, data_dir, with_increments), RunClock.of(run_ts))
        wh.data_dir = data_dir
        return wh

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str, run_ts: dt.datetime | str | None = None) -> "Warehouse":
        """The tables of a finished build, read from storage instead of recomputed.

        Marts and checks built on it scan the stored Parquet (typed, clustered,
        with exact sizes for the planner) rather than re-parsing raw text.
        """
        prepare(spark)
        store = TableStore(spark, store_dir)
        done = store.finished()
        stored = {name: store.read(name) for name in BUILD_ORDER if name in done}
        return cls(spark, {}, RunClock.of(run_ts), overrides=stored)

    # -- access ---------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.store is not None and name in self.finished:
                # Written by an earlier attempt of this same run: reuse, do not rewrite.
                self._tables[name] = self.store.read(name)
                self.written[name] = self.finished[name]
                return self._tables[name]
            if self.store is not None and name in ("trade_facts", "trade_details") and name not in self.builders:
                self.in_ranges.add(name)
            build = self.builders.get(name) or getattr(self, "_build_" + name)
            df = build()
            if self.store is not None and name in LAYOUT:
                df = self._persist(name, df)
            elif name in self.reused:
                # Parsed once per run, then shared by every table that reads it.
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._tables[name] = df
        return self._tables[name]

    @property
    def finished(self) -> dict[str, int]:
        """Tables this run already wrote completely (read from the store's manifest)."""
        if self._finished is None:
            self._finished = self.store.finished(self.clock.run_id) if self.store is not None else {}
        return self._finished

    def write_to(self, store: TableStore, name: str) -> DataFrame:
        """One table of this run, written to ``store`` in its layout and read back."""
        if name == "trade_details" and name not in self._tables and name not in self.builders:
            self.in_ranges.add(name)
        self._write(store, name, self.table(name))
        return store.read(name)

    def _write(self, store: TableStore, name: str, df: DataFrame) -> int:
        cluster_by, by_load_date = LAYOUT[name]
        stamp = "updated_at" if "updated_at" in df.columns else ("ingested_at" if "ingested_at" in df.columns else None)
        return store.write(
            name, df, self.clock.run_id, cluster_by=cluster_by, load_date_of=stamp if by_load_date else None, in_ranges=name in self.in_ranges
        )

    def _persist(self, name: str, df: DataFrame) -> DataFrame:
        self.written[name] = self._write(self.store, name, df)
        if self.on_written:
            self.on_written(name)
        return self.store.read(name)

    def events(self, segments: tuple[str, ...] = ("region", "category")) -> DataFrame:
        """Successful activity of every user in every role, with the attributes in ``segments``.

        Consumers only take minima, maxima and distinct months of it, so when the
        detail tables are built in this run the events come straight from the
        filled and successful facts, filtered before the user and token lookups.
        (A filled fact's detail rows all carry status 'FILLED', and a successful
        transfer's all carry 'SUCCESS'.) Detail tables that are stored or merged
        keep their own attributes and are read as they are.
        """
        name = "_events_" + "_".join(segments)
        if name not in self._tables:
            built_here = self.store is None and not {"trade_details", "transfer_details"} & (
                set(self.builders) | set(self._tables)
            )
            if built_here:
                trades, transfers = warehouse.successful_activity_details(
                    self.table("trade_facts"),
                    self.table("transfer_facts"),
                    self.table("user_dim") if "region" in segments else None,
                    self.table("token_dim") if "category" in segments else None,
                )
            else:
                trades, transfers = self.table("trade_details"), self.table("transfer_details")
            self._tables[name] = activity(trades, transfers, segments)
        return self._tables[name]

    # -- staging --------------------------------------------------------------

    def _build_stage_users(self):
        return staging.stage_users(self.raw["raw_users"], self.clock)

    def _build_stage_tokens(self):
        return staging.stage_tokens(self.raw["raw_tokens"], self.clock)

    def _build_stage_trades(self):
        return staging.stage_trades(self.raw["raw_trades"], self.clock)

    def _build_stage_transfers(self):
        return staging.stage_transfers(self.raw["raw_p2p_transfers"], self.clock)

    def quarantine(self) -> DataFrame:
        """Every raw value of this run's inputs that fails its staging type."""
        parts = [
            staging.quarantine(self.raw[raw_name], raw_name)
            for raw_name in ("raw_users", "raw_trades", "raw_p2p_transfers")
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rejected_rows(self) -> DataFrame:
        """Every raw row that staging leaves out, once and whole; columns that its table lacks are NULL."""
        users, trades, transfers = (staging.rejected_rows(self.raw[t], t) for t in ("raw_users", "raw_trades", "raw_p2p_transfers"))
        return users.unionByName(trades, allowMissingColumns=True).unionByName(transfers, allowMissingColumns=True)

    # -- warehouse ------------------------------------------------------------

    def _build_user_dim(self):
        return warehouse.user_dim(self.table("stage_users"), self.clock)

    def _build_token_dim(self):
        return warehouse.token_dim(self.table("stage_tokens"), self.clock)

    def _build_trade_side_dim(self):
        return warehouse.trade_side_dim(self.table("stage_trades"), self.clock)

    def _build_trade_status_dim(self):
        return warehouse.trade_status_dim(self.table("stage_trades"), self.clock)

    def _build_transfer_status_dim(self):
        return warehouse.transfer_status_dim(self.table("stage_transfers"), self.clock)

    def _build_trade_facts(self):
        return warehouse.trade_facts(self.table("stage_trades"), self.clock, in_ranges="trade_facts" in self.in_ranges)

    def _build_transfer_facts(self):
        return warehouse.encode_transfers(self.table("stage_transfers"), self.clock)

    def _build_trade_details(self):
        self.reused.update(DETAIL_INPUTS["trade_details"])
        return warehouse.trade_details(
            self.table("trade_facts"),
            self.table("user_dim"),
            self.table("token_dim"),
            self.table("trade_side_dim"),
            self.table("trade_status_dim"),
            self.clock,
            range_by=LAYOUT["trade_details"][0] if "trade_details" in self.in_ranges else (),
        )

    def _build_transfer_details(self):
        self.reused.update(DETAIL_INPUTS["transfer_details"])
        return warehouse.transfer_details(
            self.table("transfer_facts"),
            self.table("user_dim"),
            self.table("token_dim"),
            self.table("transfer_status_dim"),
            self.clock,
        )

    # -- marts ----------------------------------------------------------------

    def _build_token_summary(self):
        return marts.token_summary(self.table("trade_details"), self.table("token_dim"), self.clock)

    def _build_user_pareto_monthly(self):
        return marts.user_pareto_monthly(self.table("trade_details"), self.clock)

    def _build_user_journey(self):
        return marts.user_journey(self.events(()), self.table("user_dim"), self.clock)

    def _build_region_retention(self):
        return marts.region_retention(self.events(("region",)), self.clock)

    def _build_category_retention(self):
        return marts.category_retention(self.events(("category",)), self.clock)
