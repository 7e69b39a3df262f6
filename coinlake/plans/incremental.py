"""Incremental runs: the next extract merged above the stored high-water mark.

The previous target is the table built from the first extract; the delta is
the staged next extract. Only delta rows strictly above the target's greatest
update time count (a late row at or below it is lost, which ``late_trade_rows``
reports and ``trade_facts_lookback`` repairs). Merges are keyed upserts:
matched rows are replaced, new rows inserted, nothing deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.calendar import month_start
from coinlake.operators.dedup import latest_per_key
from coinlake.operators.incremental import at_or_below, high_water_mark, merge_latest, newer_than, upsert
from coinlake.plans import staging, warehouse
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.sql_layers import (
    TRADE_ORDER,
    layers,
    staged_trades_select,
    staged_transfers_select,
    trade_facts_select,
    with_layers,
)
from coinlake.session import new_run_folder
from coinlake.sources.raw import read_raw
from coinlake.sources.tables import MARKS, TableStore, merge_parts, write_table

STAGED_TRADE_COLUMNS = [
    "trade_id", "user_id", "token_id", "side", "price_usd", "quantity", "status", "trade_created_time", "trade_updated_time",
]


class NextExtract:
    """The first-extract warehouse plus the staged next extract, with one run clock.

    ``previous_dir`` names a stored build to start from; without it, the tables of the
    first extract are planned anew from its raw text.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_ts=None, previous_dir: str | None = None):
        if previous_dir is None:
            self.base = Warehouse.from_dir(spark, data_dir, run_ts)
        else:
            self.base = Warehouse.from_store(spark, previous_dir, run_ts)
        self.spark = spark
        self.clock = self.base.clock
        self.trades = staging.stage_trades(read_raw(spark, data_dir, "raw_trades_increment"), self.clock)
        self.transfers = staging.stage_transfers(read_raw(spark, data_dir, "raw_p2p_transfers_increment"), self.clock)
        self._marks: dict[str, int | None] = {}

    def trade_mark(self) -> int | None:
        """Greatest update time of the stored trade facts (latest versions keep the maximum)."""
        if "trade" not in self._marks:
            self._marks["trade"] = high_water_mark(self.base.table("stage_trades"), "trade_updated_time")
        return self._marks["trade"]

    def transfer_mark(self) -> int | None:
        if "transfer" not in self._marks:
            self._marks["transfer"] = high_water_mark(self.base.table("transfer_facts"), "transfer_updated_time")
        return self._marks["transfer"]

    def trade_delta(self) -> DataFrame:
        return newer_than(self.trades, "trade_updated_time", self.trade_mark())

    def transfer_delta(self) -> DataFrame:
        return newer_than(self.transfers, "transfer_updated_time", self.transfer_mark())

    def merged_trade_facts(self) -> DataFrame:
        delta = warehouse.trade_facts(self.trade_delta(), self.clock)
        return upsert(self.base.table("trade_facts"), delta, "trade_id")

    def merged_transfer_facts(self) -> DataFrame:
        delta = warehouse.encode_transfers(self.transfer_delta(), self.clock)
        return upsert(self.base.table("transfer_facts"), delta, "transfer_id")

    def current(self) -> Warehouse:
        """Staging and dimensions rebuilt over both extracts, facts merged incrementally."""
        return Warehouse(
            self.spark,
            {},
            self.clock,
            overrides={
                "stage_users": self.base.table("stage_users"),
                "stage_tokens": self.base.table("stage_tokens"),
                "stage_trades": self.base.table("stage_trades").unionByName(self.trades),
                "stage_transfers": self.base.table("stage_transfers").unionByName(self.transfers),
                "trade_facts": self.merged_trade_facts(),
                "transfer_facts": self.merged_transfer_facts(),
            },
        )


def merged_in_store(nx: NextExtract, name: str, target: DataFrame, delta: DataFrame, out_dir: str | None) -> DataFrame:
    """The target table, stored by month, with ``delta`` merged into the months that it touches; its new mark is stored too.

    ``out_dir`` is a folder for this table alone. A finished table there is taken as the target of an earlier attempt.
    """
    kind = name.split("_")[0]
    store = TableStore(nx.spark, out_dir or new_run_folder(nx.spark, name))
    if name not in store.finished():
        store.merge(name, target, nx.clock.run_id, f"{kind}_id", f"{kind}_created_time")
    store.merge(name, delta, nx.clock.run_id, f"{kind}_id", f"{kind}_created_time")
    merged = store.read(name)
    mark = high_water_mark(merged, f"{kind}_updated_time")
    store.write(MARKS, nx.spark.createDataFrame([(name, mark)], "table_name string, mark long"), nx.clock.run_id)
    return merged


def trade_facts_incremental(
    spark: SparkSession, data_dir: str, run_ts=None, previous_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Trade facts after merging the next extract above the stored high-water mark."""
    nx = NextExtract(spark, data_dir, run_ts, previous_dir)
    return merged_in_store(nx, "trade_facts", nx.base.table("trade_facts"), warehouse.trade_facts(nx.trade_delta(), nx.clock), out_dir)


def transfer_facts_incremental(
    spark: SparkSession, data_dir: str, run_ts=None, previous_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Transfer facts after merging the next extract above the stored high-water mark."""
    nx = NextExtract(spark, data_dir, run_ts, previous_dir)
    delta = warehouse.encode_transfers(nx.transfer_delta(), nx.clock)
    return merged_in_store(nx, "transfer_facts", nx.base.table("transfer_facts"), delta, out_dir)


def trade_facts_full_refresh(spark: SparkSession, data_dir: str, run_ts=None, out_dir: str | None = None) -> DataFrame:
    """Trade facts rebuilt from both extracts at once, so late rows are kept."""
    store = TableStore(spark, out_dir or new_run_folder(spark, "trade_facts"))
    return Warehouse.from_dir(spark, data_dir, run_ts, with_increments=True).write_to(store, "trade_facts")


def transfer_merge_conflicts(spark: SparkSession, data_dir: str, previous_dir: str | None = None) -> DataFrame:
    """Transfer ids whose merge is ambiguous: several new rows match one stored transfer."""
    nx = NextExtract(spark, data_dir, previous_dir=previous_dir)
    delta = nx.transfer_delta().groupBy("transfer_id").agg(F.count(F.lit(1)).cast("bigint").alias("delta_rows"))
    delta = delta.where(F.col("delta_rows") >= 2)
    target = nx.base.table("transfer_facts").groupBy("transfer_id").agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
    return delta.join(target, on="transfer_id", how="inner")


def _merged_details(nx: NextExtract, kind: str, out_dir: str | None) -> DataFrame:
    cur = nx.current()
    if kind == "trade":
        target = nx.base.table("trade_details")
        mark = nx.trade_mark()
        facts = newer_than(cur.table("trade_facts"), "trade_updated_time", mark)
        new = warehouse.trade_details(
            facts, cur.table("user_dim"), cur.table("token_dim"), cur.table("trade_side_dim"),
            cur.table("trade_status_dim"), nx.clock,
        )
        return merged_in_store(nx, "trade_details", target, new, out_dir)
    target = nx.base.table("transfer_details")
    mark = nx.transfer_mark()
    facts = newer_than(cur.table("transfer_facts"), "transfer_updated_time", mark)
    new = warehouse.transfer_details(
        facts, cur.table("user_dim"), cur.table("token_dim"), cur.table("transfer_status_dim"), nx.clock
    )
    return merged_in_store(nx, "transfer_details", target, new, out_dir)


def trade_details_incremental(
    spark: SparkSession, data_dir: str, run_ts=None, previous_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Trade details after enriching only the facts above the table's mark and merging them."""
    return _merged_details(NextExtract(spark, data_dir, run_ts, previous_dir), "trade", out_dir)


def transfer_details_incremental(
    spark: SparkSession, data_dir: str, run_ts=None, previous_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Transfer details after enriching only the facts above the table's mark and merging them."""
    return _merged_details(NextExtract(spark, data_dir, run_ts, previous_dir), "transfer", out_dir)


def trades_above_mark(spark: SparkSession, data_dir: str, previous_dir: str | None = None) -> DataFrame:
    """Staged rows of the next extract strictly above the trade facts' high-water mark."""
    return NextExtract(spark, data_dir, previous_dir=previous_dir).trade_delta().select(*STAGED_TRADE_COLUMNS)


def late_trade_rows(spark: SparkSession, data_dir: str, previous_dir: str | None = None) -> DataFrame:
    """Next-extract trade rows at or below the mark, which an incremental run drops."""
    nx = NextExtract(spark, data_dir, previous_dir=previous_dir)
    mark = nx.trade_mark()
    late = at_or_below(nx.trades, "trade_updated_time", mark).select(*STAGED_TRADE_COLUMNS)
    counted = late.groupBy(*STAGED_TRADE_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("rows_in_extract"))
    known = nx.base.table("trade_facts").select("trade_id", F.lit(True).alias("_known")).distinct()
    out = counted.join(known, on="trade_id", how="left")
    lag = F.floor((F.lit(mark) - F.unix_micros("trade_updated_time")) / 1_000_000)
    return out.select(
        "trade_id",
        "trade_created_time",
        "trade_updated_time",
        "status",
        F.col("_known").isNull().alias("is_new_trade"),
        lag.cast("bigint").alias("lag_seconds"),
        "rows_in_extract",
    )


def trade_facts_lookback(
    spark: SparkSession, data_dir: str, lookback_days: float = 7.0, run_ts=None, previous_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Incremental merge that also accepts rows up to ``lookback_days`` below the mark;
    a delta row replaces the stored version only when it is the later version."""
    nx = NextExtract(spark, data_dir, run_ts, previous_dir)
    bound = dt.timedelta(days=lookback_days)
    delta = newer_than(nx.trades, "trade_updated_time", nx.trade_mark(), lookback=bound)
    stored = warehouse.latest_trades(nx.base.table("stage_trades"))
    merged = merge_latest(stored, latest_per_key(delta, "trade_id", warehouse.trade_version_order()), "trade_id",
                          warehouse.trade_version_order())
    result = Warehouse(spark, {}, nx.clock, overrides={"trade_facts": warehouse.encode_trades(merged, nx.clock)})
    return result.write_to(TableStore(spark, out_dir or new_run_folder(spark, "trade_facts")), "trade_facts")


def incremental_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades where the incrementally merged facts differ from a full rebuild."""
    inc = NextExtract(spark, data_dir).merged_trade_facts().drop("updated_at")
    full = Warehouse.from_dir(spark, data_dir, with_increments=True).table("trade_facts").drop("updated_at")
    cols = [c for c in inc.columns if c != "trade_id"]
    i = inc.select("trade_id", F.lit(True).alias("_in_i"), *[F.col(c).alias("i_" + c) for c in cols])
    f = full.select("trade_id", F.lit(True).alias("_in_f"), *[F.col(c).alias("f_" + c) for c in cols])
    both = i.join(f, on="trade_id", how="full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("i_" + c).eqNullSafe(F.col("f_" + c))
    reason = (
        F.when(F.col("_in_i").isNull(), "missing_in_incremental")
        .when(F.col("_in_f").isNull(), "missing_in_full")
        .otherwise("different_version")
    )
    return both.where(F.col("_in_i").isNull() | F.col("_in_f").isNull() | ~same).select(
        "trade_id",
        reason.alias("reason"),
        F.col("i_trade_updated_time").alias("incremental_updated_time"),
        F.col("f_trade_updated_time").alias("full_updated_time"),
    )


def partition_merge(
    spark: SparkSession, target_path: str, delta: DataFrame, key: str = "trade_id"
) -> DataFrame:
    """Merge ``delta`` into a fact table stored in created-month partitions.

    Only the months that receive a delta row or lose a replaced row are
    rewritten (dynamic partition overwrite); other partitions keep their files.
    Returns one row per month: rows after the merge and whether it was rewritten.
    """
    touched = merge_parts(spark, target_path, delta.withColumn("month", month_start("trade_created_time")), key, "month")
    after = spark.read.parquet(target_path).groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    flags = spark.createDataFrame([(month, True) for month in touched], "month date, rewritten boolean")
    return after.join(flags, on="month", how="left").select(
        "month", "rows", F.coalesce(F.col("rewritten"), F.lit(False)).alias("rewritten")
    )


def trade_facts_partition_merge(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the first-load trade facts by created month, merge the next extract into
    them rewriting only the touched months, and report every month."""
    nx = NextExtract(spark, data_dir)
    folder = work_dir or new_run_folder(spark, "trade_facts_by_month")
    target = nx.base.table("trade_facts").withColumn("month", month_start("trade_created_time"))
    write_table(target, folder, partition_by=["month"])
    delta = warehouse.trade_facts(nx.trade_delta(), nx.clock)
    return partition_merge(spark, folder, delta)


# -- the same results in DuckDB SQL over the raw tables, for checking ------------------


_BOTH_TRADES = "(SELECT * FROM raw_trades UNION ALL SELECT * FROM raw_trades_increment)"
_BOTH_TRANSFERS = "(SELECT * FROM raw_p2p_transfers UNION ALL SELECT * FROM raw_p2p_transfers_increment)"

TRADE_FACTS_FULL_REFRESH_SQL = layers(_BOTH_TRADES, _BOTH_TRANSFERS) + "SELECT * FROM trade_facts"

_TRADE_DELTA = f"""
, inc AS ({staged_trades_select('raw_trades_increment')})
, mark AS (SELECT max(trade_updated_time) AS m FROM trade_facts)
, delta AS (SELECT inc.* FROM inc, mark WHERE mark.m IS NULL OR inc.trade_updated_time > mark.m)
, delta_facts AS ({trade_facts_select('delta')})
, merged AS (
  SELECT f.* FROM trade_facts f ANTI JOIN delta_facts d ON f.trade_id = d.trade_id
  UNION ALL SELECT * FROM delta_facts
)
"""
TRADE_FACTS_INCREMENTAL_SQL = with_layers(_TRADE_DELTA + "SELECT * FROM merged")

_TRANSFER_DELTA = f"""
, xinc AS ({staged_transfers_select('raw_p2p_transfers_increment')})
, xmark AS (SELECT max(transfer_updated_time) AS m FROM transfer_facts)
, xdelta AS (SELECT xinc.* FROM xinc, xmark WHERE xmark.m IS NULL OR xinc.transfer_updated_time > xmark.m)
, xdelta_facts AS (
  SELECT transfer_id, sender_id, receiver_id, token_id, amount,
    CASE WHEN status = 'SUCCESS' THEN 'PTST1' ELSE 'PTST2' END AS status_id, transfer_created_time, transfer_updated_time
  FROM xdelta
)
"""
TRANSFER_FACTS_INCREMENTAL_SQL = with_layers(_TRANSFER_DELTA + """
SELECT f.* FROM transfer_facts f ANTI JOIN xdelta_facts d ON f.transfer_id = d.transfer_id
UNION ALL SELECT * FROM xdelta_facts""")

TRANSFER_MERGE_CONFLICTS_SQL = with_layers(_TRANSFER_DELTA + """
, d AS (SELECT transfer_id, CAST(count(*) AS BIGINT) AS delta_rows FROM xdelta GROUP BY transfer_id HAVING count(*) >= 2)
, t AS (SELECT transfer_id, CAST(count(*) AS BIGINT) AS target_rows FROM transfer_facts GROUP BY transfer_id)
SELECT d.transfer_id, delta_rows, target_rows FROM d JOIN t ON d.transfer_id = t.transfer_id""")

TRADES_ABOVE_MARK_SQL = with_layers(_TRADE_DELTA + "SELECT * FROM delta")

LATE_TRADE_ROWS_SQL = with_layers(_TRADE_DELTA + """
, late AS (
  SELECT trade_id, user_id, token_id, side, price_usd, quantity, status, trade_created_time, trade_updated_time,
    CAST(count(*) AS BIGINT) AS rows_in_extract
  FROM inc, mark WHERE inc.trade_updated_time <= mark.m GROUP BY ALL
)
SELECT late.trade_id, trade_created_time, trade_updated_time, status,
  late.trade_id NOT IN (SELECT trade_id FROM trade_facts) AS is_new_trade,
  CAST(floor((epoch_us(mark.m) - epoch_us(trade_updated_time)) / 1000000) AS BIGINT) AS lag_seconds, rows_in_extract
FROM late, mark""")

TRADE_FACTS_LOOKBACK_SQL = with_layers(f"""
, inc AS ({staged_trades_select('raw_trades_increment')})
, mark AS (SELECT max(trade_updated_time) AS m FROM stage_trades)
, candidates AS (
  SELECT *, 1 AS stored FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {TRADE_ORDER}) AS rn FROM stage_trades) WHERE rn = 1
  UNION ALL
  SELECT inc.*, 0 AS rn, 0 AS stored FROM inc, mark WHERE inc.trade_updated_time > mark.m - INTERVAL 7 DAY
), winners AS (
  SELECT * EXCLUDE (rn2) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {TRADE_ORDER}, stored DESC) AS rn2 FROM candidates)
  WHERE rn2 = 1
)
SELECT trade_id, user_id, token_id, CASE WHEN side = 'BUY' THEN 'TSD1' ELSE 'TSD2' END AS side_id,
  price_usd, quantity, CAST(price_usd * quantity AS DECIMAL(38,18)) AS trade_amount_usd,
  CASE WHEN status = 'FILLED' THEN 'TST1' ELSE 'TST2' END AS status_id, trade_created_time, trade_updated_time
FROM winners""")

INCREMENTAL_DRIFT_REPORT_SQL = with_layers(_TRADE_DELTA + f"""
, stage_all AS ({staged_trades_select(_BOTH_TRADES)})
, full_facts AS ({trade_facts_select('stage_all')})
, cmp AS (
  SELECT coalesce(i.trade_id, f.trade_id) AS trade_id, i.trade_id IS NOT NULL AS in_i, f.trade_id IS NOT NULL AS in_f,
    i.trade_updated_time AS incremental_updated_time, f.trade_updated_time AS full_updated_time,
    (i.user_id IS NOT DISTINCT FROM f.user_id AND i.token_id IS NOT DISTINCT FROM f.token_id
     AND i.side_id IS NOT DISTINCT FROM f.side_id AND i.price_usd IS NOT DISTINCT FROM f.price_usd
     AND i.quantity IS NOT DISTINCT FROM f.quantity AND i.trade_amount_usd IS NOT DISTINCT FROM f.trade_amount_usd
     AND i.status_id IS NOT DISTINCT FROM f.status_id AND i.trade_created_time IS NOT DISTINCT FROM f.trade_created_time
     AND i.trade_updated_time IS NOT DISTINCT FROM f.trade_updated_time) AS same
  FROM merged i FULL JOIN full_facts f ON i.trade_id = f.trade_id
)
SELECT trade_id, CASE WHEN NOT in_i THEN 'missing_in_incremental' WHEN NOT in_f THEN 'missing_in_full'
  ELSE 'different_version' END AS reason, incremental_updated_time, full_updated_time
FROM cmp WHERE NOT in_i OR NOT in_f OR NOT same""")

TRADE_DETAILS_INCREMENTAL_SQL = with_layers(_TRADE_DELTA + f"""
, stage_all AS ({staged_trades_select(_BOTH_TRADES)})
, side_all AS (SELECT DISTINCT CASE WHEN side = 'BUY' THEN 'TSD1' ELSE 'TSD2' END AS side_id, side FROM stage_all)
, status_all AS (
  SELECT DISTINCT CASE WHEN status = 'FILLED' THEN 'TST1' ELSE 'TST2' END AS status_id, status FROM stage_all
)
, fresh AS (
  SELECT f.trade_id, f.user_id, u.region, f.token_id, t.token_name, t.category, f.side_id, sd.side, f.status_id,
    st.status, f.price_usd, f.quantity, f.trade_amount_usd, f.trade_created_time, f.trade_updated_time
  FROM merged f
  LEFT JOIN user_dim u ON f.user_id = u.user_id
  LEFT JOIN token_dim t ON f.token_id = t.token_id
  LEFT JOIN side_all sd ON f.side_id = sd.side_id
  LEFT JOIN status_all st ON f.status_id = st.status_id
  WHERE f.trade_updated_time > (SELECT max(trade_updated_time) FROM trade_details)
)
SELECT d.* FROM trade_details d ANTI JOIN fresh n ON d.trade_id = n.trade_id
UNION ALL SELECT * FROM fresh""")

TRANSFER_DETAILS_INCREMENTAL_SQL = with_layers(_TRANSFER_DELTA + f"""
, xmerged AS (
  SELECT f.* FROM transfer_facts f ANTI JOIN xdelta_facts d ON f.transfer_id = d.transfer_id
  UNION ALL SELECT * FROM xdelta_facts
)
, xstage_all AS ({staged_transfers_select(_BOTH_TRANSFERS)})
, xstatus_all AS (
  SELECT DISTINCT CASE WHEN status = 'SUCCESS' THEN 'PTST1' ELSE 'PTST2' END AS status_id, status FROM xstage_all
)
, fresh AS (
  SELECT f.transfer_id, f.sender_id, su.region AS sender_region, f.receiver_id, ru.region AS receiver_region,
    f.token_id, t.token_name, t.category, f.amount, f.status_id, st.status, f.transfer_created_time, f.transfer_updated_time
  FROM xmerged f
  LEFT JOIN user_dim su ON f.sender_id = su.user_id
  LEFT JOIN user_dim ru ON f.receiver_id = ru.user_id
  LEFT JOIN token_dim t ON f.token_id = t.token_id
  LEFT JOIN xstatus_all st ON f.status_id = st.status_id
  WHERE f.transfer_updated_time > (SELECT max(transfer_updated_time) FROM transfer_details)
)
SELECT d.* FROM transfer_details d ANTI JOIN fresh n ON d.transfer_id = n.transfer_id
UNION ALL SELECT * FROM fresh""")
