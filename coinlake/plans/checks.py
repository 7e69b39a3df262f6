"""Data-quality jobs: the key assertions of the built tables, the quarantine of
unparseable raw values, completeness, duplicate keys, orphans and odd codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.operators import quality as q
from coinlake.operators.lookup import bounded
from coinlake.plans import marts, staging
from coinlake.plans.pipeline import Warehouse
from coinlake.plans.sql_layers import date_sql, decimal_sql, timestamp_sql, with_layers
from coinlake.plans.warehouse import latest_trades
from coinlake.session import new_run_folder
from coinlake.sources.raw import read_raw
from coinlake.sources.tables import TableStore

# (table, key column) pairs asserted not NULL and unique after every build.
KEY_COLUMNS = [
    ("user_dim", "user_id"),
    ("token_dim", "token_id"),
    ("trade_side_dim", "side_id"),
    ("trade_status_dim", "status_id"),
    ("transfer_status_dim", "status_id"),
    ("trade_facts", "trade_id"),
    ("transfer_facts", "transfer_id"),
    ("trade_details", "trade_id"),
    ("transfer_details", "transfer_id"),
    ("token_summary", "token_id"),
    ("user_journey", "user_id"),
]
# Tables whose rows must be unique on a combination of columns.
KEY_COMBINATIONS = [
    ("user_pareto_monthly", ("month", "user_id")),
    ("region_retention", ("region", "first_month", "diff")),
    ("category_retention", ("category", "first_month", "diff")),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_checks(wh: Warehouse) -> DataFrame:
    """One row per assertion (26): violations counted and whether it passed."""
    rows = []
    for table, col in KEY_COLUMNS:
        rows.append(q.key_column_report(wh.table(table), table, col))
    for table, cols in KEY_COMBINATIONS:
        rows.append(q.count_row(q.unique_combination_violations(wh.table(table), cols), table, "unique_combination", cols))
    outliers = marts.transfer_volume_outliers(wh.table("transfer_details"))
    rows.append(q.count_row(outliers, "transfer_details", "unusual_transfer_volume", ["transfer_id"]))
    return _union(rows).withColumn("passed", F.col("violations") == 0)


def key_check_report(spark: SparkSession, data_dir: str, build_dir: str | None = None) -> DataFrame:
    """Run the key assertions on every built table and report violations per assertion.

    ``build_dir`` names a stored build to check; without it, the tables are planned from raw text.
    """
    if build_dir is not None:
        return key_checks(Warehouse.from_store(spark, build_dir))
    wh = Warehouse.from_dir(spark, data_dir)
    # Tables read by several checks or tables: keep each after its first use. The detail tables have several wide rows for
    # each fact, of which every check needs few columns, so they are cheaper to join again than to keep.
    wh.reused |= {"trade_facts", "transfer_facts", "user_dim", "token_dim"}
    for segments in ((), ("region",), ("category",)):
        wh.events(segments)  # before the detail tables are asked for, so that it comes from the facts
    return key_checks(wh)


def raw_validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw value, over both extracts, that fails its staging type; stored as table ``raw_validation_report``."""
    tables = ["raw_users", "raw_trades", "raw_p2p_transfers", "raw_trades_increment", "raw_p2p_transfers_increment"]
    wh = Warehouse.from_dir(spark, data_dir)
    store = TableStore(spark, out_dir or new_run_folder(spark, "raw_validation_report"))
    store.write("raw_validation_report", _union([staging.quarantine(read_raw(spark, data_dir, t), t) for t in tables]), wh.clock.run_id)
    return store.read("raw_validation_report")


STAGED = ("stage_users", "stage_tokens", "stage_trades", "stage_transfers")


def null_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of every staged table (audit stamp left out)."""
    wh = Warehouse.from_dir(spark, data_dir)
    parts = []
    for name in STAGED:
        df = wh.table(name)
        cols = [c for c in df.columns if c != "ingested_at"]
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        long = counts.select(F.lit(name).alias("table_name"), "_total", F.posexplode(pairs).alias("_i", "p"))
        parts.append(
            long.select(
                "table_name",
                F.col("p.column_name").alias("column_name"),
                F.col("p.null_rows").cast("bigint").alias("null_rows"),
                F.col("_total").cast("bigint").alias("total_rows"),
                F.coalesce(F.try_divide(F.col("p.null_rows").cast("double"), F.col("_total").cast("double")), F.lit(0.0)).alias(
                    "null_share"
                ),
            )
        )
    return _union(parts)


STAGED_KEYS = [
    ("stage_users", "user_id"),
    ("stage_tokens", "token_id"),
    ("stage_trades", "trade_id"),
    ("stage_transfers", "transfer_id"),
]


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys occurring more than once after staging: repeats and conflicting versions."""
    wh = Warehouse.from_dir(spark, data_dir)
    parts = []
    for name, key in STAGED_KEYS:
        df = wh.table(name)
        cols = [c for c in df.columns if c != "ingested_at"]
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).cast("bigint").alias("occurrences"),
            F.count_distinct(F.struct(*cols)).cast("bigint").alias("distinct_rows"),
        )
        parts.append(
            per_key.where(F.col("occurrences") > 1).select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "occurrences", "distinct_rows"
            )
        )
    return _union(parts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows pointing to users or tokens missing from the dimensions."""
    wh = Warehouse.from_dir(spark, data_dir)
    users = wh.table("user_dim").select(F.col("user_id").alias("_ref")).distinct()
    tokens, small = bounded(wh.table("token_dim").select(F.col("token_id").alias("_ref")).distinct())
    tokens = F.broadcast(tokens) if small else tokens
    refs = [
        ("trade_facts", "user_id", users),
        ("trade_facts", "token_id", tokens),
        ("transfer_facts", "sender_id", users),
        ("transfer_facts", "receiver_id", users),
        ("transfer_facts", "token_id", tokens),
    ]
    parts = []
    for table, col, dim in refs:
        # Count per value first, so the anti-join sees one row per distinct id.
        per_value = wh.table(table).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("fact_rows")
        )
        missing = per_value.join(dim, per_value["value"] == dim["_ref"], "left_anti")
        parts.append(missing.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "fact_rows"))
    return _union(parts)


# Labels each staged code column is expected to hold.
EXPECTED_CODES = [
    ("stage_trades", "side", ("BUY", "SELL")),
    ("stage_trades", "status", ("FILLED", "FAILED")),
    ("stage_transfers", "status", ("SUCCESS", "FAILED")),
]


def unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side and status labels outside the expected sets, NULL included, with row counts."""
    wh = Warehouse.from_dir(spark, data_dir)
    parts = []
    for table, col, expected in EXPECTED_CODES:
        df = wh.table(table)
        odd = df.where(F.col(col).isNull() | ~F.col(col).isin(*expected))
        parts.append(
            odd.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"
            )
        )
    return _union(parts)


def trade_version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose latest versions tie on update time but disagree, and the version kept."""
    wh = Warehouse.from_dir(spark, data_dir)
    staged = wh.table("stage_trades").drop("ingested_at")
    latest_time = F.max("trade_updated_time").over(Window.partitionBy("trade_id"))
    top = staged.withColumn("_latest", latest_time).where(
        F.col("trade_updated_time").eqNullSafe(F.col("_latest"))
    ).drop("_latest")
    cols = top.columns
    ties = top.groupBy("trade_id").agg(
        F.max("trade_updated_time").alias("trade_updated_time"),
        F.count_distinct(F.struct(*cols)).cast("bigint").alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    ).where(F.col("versions") >= 2)
    keeper = staged.join(ties.select("trade_id"), "trade_id", "left_semi")
    kept_rows = latest_trades(keeper).select("trade_id", F.col("status").alias("kept_status"))
    return ties.join(kept_rows, "trade_id", "left").select(
        "trade_id", "trade_updated_time", "versions", "statuses", "kept_status"
    )


# -- the same results in DuckDB SQL over the raw tables, for checking ------------------



def _failing(table: str, key: str, column: str, parsed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS raw_value "
        f"FROM {table} WHERE {column} IS NOT NULL AND {parsed} IS NULL"
    )


def _raw_validation_sql() -> str:
    parts = [_failing("raw_users", "user_id", "signup_date", date_sql("signup_date"))]
    for t in ("raw_trades", "raw_trades_increment"):
        parts += [
            _failing(t, "trade_id", "price_usd", decimal_sql("price_usd", 18, 9)),
            _failing(t, "trade_id", "quantity", decimal_sql("quantity", 19, 9)),
            _failing(t, "trade_id", "trade_created_time", timestamp_sql("trade_created_time")),
            _failing(t, "trade_id", "trade_updated_time", timestamp_sql("trade_updated_time")),
        ]
    for t in ("raw_p2p_transfers", "raw_p2p_transfers_increment"):
        parts += [
            _failing(t, "transfer_id", "amount", decimal_sql("amount", 38, 9)),
            _failing(t, "transfer_id", "transfer_created_time", timestamp_sql("transfer_created_time")),
            _failing(t, "transfer_id", "transfer_updated_time", timestamp_sql("transfer_updated_time")),
        ]
    return "\nUNION ALL\n".join(parts)


RAW_VALIDATION_REPORT_SQL = _raw_validation_sql()

_STAGED_COLUMNS = {
    "stage_users": ["user_id", "region", "signup_date"],
    "stage_tokens": ["token_id", "token_name", "category"],
    "stage_trades": ["trade_id", "user_id", "token_id", "side", "price_usd", "quantity", "status",
                     "trade_created_time", "trade_updated_time"],
    "stage_transfers": ["transfer_id", "sender_id", "receiver_id", "token_id", "amount", "status",
                        "transfer_created_time", "transfer_updated_time"],
}

NULL_VALUE_PROFILE_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) AS BIGINT) AS total_rows, "
    f"coalesce(count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 0) AS null_share FROM {t}"
    for t, cols in _STAGED_COLUMNS.items() for c in cols
))

DUPLICATE_KEYS_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {cols[0]} AS key_value, CAST(count(*) AS BIGINT) AS occurrences, "
    f"CAST(count(DISTINCT ({', '.join(cols)})) AS BIGINT) AS distinct_rows FROM {t} "
    f"WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1"
    for t, cols in _STAGED_COLUMNS.items()
))

ORPHAN_REFERENCES_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS fact_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {dk} FROM {d} WHERE {dk} IS NOT NULL) GROUP BY {c}"
    for t, c, d, dk in [
        ("trade_facts", "user_id", "user_dim", "user_id"),
        ("trade_facts", "token_id", "token_dim", "token_id"),
        ("transfer_facts", "sender_id", "user_dim", "user_id"),
        ("transfer_facts", "receiver_id", "user_dim", "user_id"),
        ("transfer_facts", "token_id", "token_dim", "token_id"),
    ]
))

UNEXPECTED_CODES_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in EXPECTED_CODES
))

TRADE_VERSION_TIES_SQL = with_layers("""
, top AS (
  SELECT * FROM (SELECT *, max(trade_updated_time) OVER (PARTITION BY trade_id) AS latest FROM stage_trades)
  WHERE trade_updated_time = latest
), ties AS (
  SELECT trade_id, max(trade_updated_time) AS trade_updated_time,
    CAST(count(DISTINCT (trade_id, user_id, token_id, side, price_usd, quantity, status, trade_created_time, trade_updated_time)) AS BIGINT) AS versions,
    list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
  FROM top GROUP BY trade_id HAVING versions >= 2
), kept AS (
  SELECT trade_id, status AS kept_status FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY trade_updated_time DESC NULLS LAST, user_id DESC NULLS LAST,
      token_id DESC NULLS LAST, side DESC NULLS LAST, price_usd DESC NULLS LAST, quantity DESC NULLS LAST,
      status DESC NULLS LAST, trade_created_time DESC NULLS LAST) AS rn FROM stage_trades) WHERE rn = 1
)
SELECT ties.trade_id, trade_updated_time, versions, statuses, kept_status FROM ties LEFT JOIN kept USING (trade_id)""")
