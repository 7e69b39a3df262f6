"""Jobs that return one table of the warehouse, built from the raw extracts in
``data_dir`` (``<data_dir>/<raw table>.parquet``).

Each job takes ``(spark, data_dir)`` and an optional ``run_ts`` for the audit stamps. Jobs with an
``out_dir`` write their table there (by default in a new folder below the shared work folder) and return it as
stored; the other jobs return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coinlake.plans import marts, staging
from coinlake.plans.pipeline import RAW_INPUTS, Warehouse
from coinlake.plans.sql_layers import with_layers
from coinlake.session import new_run_folder
from coinlake.sources.tables import TableStore

RunTs = dt.datetime | str | None


def _table(spark: SparkSession, data_dir: str, name: str, run_ts: RunTs, out_dir: str | None) -> DataFrame:
    wh = Warehouse.from_dir(spark, data_dir, run_ts)
    store = TableStore(spark, out_dir or new_run_folder(spark, name))
    if name in RAW_INPUTS:
        store.write("quarantine", staging.rejected_rows(wh.raw[RAW_INPUTS[name]], RAW_INPUTS[name]), wh.clock.run_id)
    return wh.write_to(store, name)


def stage_users(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Raw users cleaned and typed; rows with an invalid signup date are quarantined."""
    return _table(spark, data_dir, "stage_users", run_ts, out_dir)


def stage_tokens(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Raw tokens with upper-case tickers and title-cased names and categories."""
    return _table(spark, data_dir, "stage_tokens", run_ts, out_dir)


def stage_trades(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Raw trades typed; rows with an unparseable price, quantity or time are quarantined."""
    return _table(spark, data_dir, "stage_trades", run_ts, out_dir)


def stage_transfers(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Raw P2P transfers typed; rows with an unparseable amount or time are quarantined."""
    return _table(spark, data_dir, "stage_transfers", run_ts, out_dir)


def user_dim(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """The user dimension, replaced in full each run."""
    return _table(spark, data_dir, "user_dim", run_ts, out_dir)


def token_dim(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """The token dimension, replaced in full each run."""
    return _table(spark, data_dir, "token_dim", run_ts, out_dir)


def trade_side_dim(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Observed trade sides with their two-valued code."""
    return _table(spark, data_dir, "trade_side_dim", run_ts, out_dir)


def trade_status_dim(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Observed trade statuses with their two-valued code."""
    return _table(spark, data_dir, "trade_status_dim", run_ts, out_dir)


def transfer_status_dim(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Observed transfer statuses with their two-valued code."""
    return _table(spark, data_dir, "transfer_status_dim", run_ts, out_dir)


def trade_facts(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """First load of the trade facts: latest version per trade, encoded, with USD notional."""
    return _table(spark, data_dir, "trade_facts", run_ts, out_dir)


def transfer_facts(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """First load of the transfer facts: status encoded, every row kept."""
    return _table(spark, data_dir, "transfer_facts", run_ts, out_dir)


def trade_details(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Trade facts with region, token, side and status labels."""
    return _table(spark, data_dir, "trade_details", run_ts, out_dir)


def transfer_details(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Transfer facts with both parties' regions, token attributes and status label."""
    return _table(spark, data_dir, "transfer_details", run_ts, out_dir)


def token_summary(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Per token: filled trades and USD volume with shares — does trading rest on a few tokens?"""
    return _table(spark, data_dir, "token_summary", run_ts, out_dir)


def user_pareto_monthly(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Per month and user: filled volume, cumulative share, rank and the top-81% flag."""
    return _table(spark, data_dir, "user_pareto_monthly", run_ts, out_dir)


def user_journey(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Per active user: first and last time in each role, first product and role."""
    return _table(spark, data_dir, "user_journey", run_ts, out_dir)


def region_retention(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Monthly retention by region, divided by the region's earliest cohort."""
    return _table(spark, data_dir, "region_retention", run_ts, out_dir)


def region_retention_by_cohort(spark: SparkSession, data_dir: str, run_ts: RunTs = None) -> DataFrame:
    """Monthly retention by region, each cohort divided by its own size."""
    wh = Warehouse.from_dir(spark, data_dir, run_ts)
    return marts.region_retention(wh.events(("region",)), wh.clock, denominator="cohort")


def category_retention(spark: SparkSession, data_dir: str, run_ts: RunTs = None, out_dir: str | None = None) -> DataFrame:
    """Monthly retention by token category, empty months filled with 0."""
    return _table(spark, data_dir, "category_retention", run_ts, out_dir)


def token_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: exact quartiles of successful transfer amounts and the upper fence."""
    wh = Warehouse.from_dir(spark, data_dir)
    return marts.token_amount_fences(wh.table("transfer_details"), exact=True)


def approx_token_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: approximate quartiles (rank error within 0.1%) for very large tokens."""
    wh = Warehouse.from_dir(spark, data_dir)
    return marts.token_amount_fences(wh.table("transfer_details"), exact=False)


def transfer_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transfers above their token's interquartile fence, with the percent excess."""
    wh = Warehouse.from_dir(spark, data_dir)
    return marts.transfer_volume_outliers(wh.table("transfer_details"), exact=True)


def approx_transfer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``transfer_volume_outliers`` but with approximate quartiles."""
    wh = Warehouse.from_dir(spark, data_dir)
    out = marts.transfer_volume_outliers(wh.table("transfer_details"), exact=False)
    return out.select("transfer_id", "token_id", "amount", "upper_outlier")


# -- the same results in DuckDB SQL over the raw tables, for checking ------------------


STAGE_USERS_SQL = with_layers("SELECT * FROM stage_users")
STAGE_TOKENS_SQL = with_layers("SELECT * FROM stage_tokens")
STAGE_TRADES_SQL = with_layers("SELECT * FROM stage_trades")
STAGE_TRANSFERS_SQL = with_layers("SELECT * FROM stage_transfers")
USER_DIM_SQL = with_layers("SELECT * FROM user_dim")
TOKEN_DIM_SQL = with_layers("SELECT * FROM token_dim")
TRADE_SIDE_DIM_SQL = with_layers("SELECT * FROM trade_side_dim")
TRADE_STATUS_DIM_SQL = with_layers("SELECT * FROM trade_status_dim")
TRANSFER_STATUS_DIM_SQL = with_layers("SELECT * FROM transfer_status_dim")
TRADE_FACTS_SQL = with_layers("SELECT * FROM trade_facts")
TRANSFER_FACTS_SQL = with_layers("SELECT * FROM transfer_facts")
TRADE_DETAILS_SQL = with_layers("SELECT * FROM trade_details")
TRANSFER_DETAILS_SQL = with_layers("SELECT * FROM transfer_details")

TOKEN_SUMMARY_SQL = with_layers("""
, per_token AS (
  SELECT token_id, count(DISTINCT trade_id) AS trade, CAST(round(sum(trade_amount_usd), 0) AS DECIMAL(38,0)) AS volume
  FROM trade_details WHERE status = 'FILLED' GROUP BY token_id
), out AS (
  SELECT d.token_id, CAST(coalesce(p.trade, 0) AS BIGINT) AS trade, CAST(coalesce(p.volume, 0) AS DECIMAL(38,0)) AS volume
  FROM token_dim d LEFT JOIN per_token p ON d.token_id = p.token_id
)
SELECT token_id, trade, coalesce(trade / nullif(sum(trade) OVER (), 0), 0) AS pct_trade, volume,
  coalesce(CAST(volume AS DOUBLE) / nullif(CAST(sum(volume) OVER () AS DOUBLE), 0), 0) AS pct_volume
FROM out""")


def monthly_pareto_sql(item: str) -> str:
    return with_layers(f"""
, totals AS (
  SELECT CAST(date_trunc('month', trade_created_time) AS DATE) AS month, {item},
    CAST(sum(trade_amount_usd) AS DECIMAL(38,18)) AS total_trade_amount
  FROM trade_details WHERE status = 'FILLED' GROUP BY ALL
), ranked AS (
  SELECT *,
    CAST(sum(total_trade_amount) OVER (PARTITION BY month ORDER BY total_trade_amount DESC NULLS LAST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
      / nullif(CAST(sum(total_trade_amount) OVER (PARTITION BY month) AS DOUBLE), 0) AS pctg_pareto,
    CAST(row_number() OVER (PARTITION BY month ORDER BY total_trade_amount DESC NULLS LAST, {item} ASC NULLS FIRST) AS BIGINT) AS ranks
  FROM totals
)
SELECT month, {item}, total_trade_amount, pctg_pareto, ranks,
  CAST(CASE WHEN pctg_pareto < 0.81 OR ranks = 1 THEN 1 ELSE 0 END AS BIGINT) AS is_pareto
FROM ranked""")


USER_PARETO_MONTHLY_SQL = monthly_pareto_sql("user_id")

JOURNEYS_CTE = """
, j AS (
  SELECT user_id,
    min(CASE WHEN role = 'sender' THEN event_time END) AS min_sender_time,
    max(CASE WHEN role = 'sender' THEN event_time END) AS max_sender_time,
    min(CASE WHEN role = 'receiver' THEN event_time END) AS min_receiver_time,
    max(CASE WHEN role = 'receiver' THEN event_time END) AS max_receiver_time,
    min(CASE WHEN role = 'trader' THEN event_time END) AS min_trade_time,
    max(CASE WHEN role = 'trader' THEN event_time END) AS max_trade_time
  FROM events GROUP BY user_id
), signups AS (
  SELECT user_id, min(signup_date) AS signup_date FROM user_dim WHERE user_id IS NOT NULL GROUP BY user_id
), journey AS (
  SELECT j.user_id, CASE WHEN j.min_trade_time IS NOT NULL THEN s.signup_date END AS signup_date,
    CASE WHEN min_trade_time IS NOT NULL
      AND (min_sender_time IS NULL OR min_trade_time < min_sender_time)
      AND (min_receiver_time IS NULL OR min_trade_time < min_receiver_time) THEN 'Trade' ELSE 'P2P' END AS start_from,
    CASE WHEN min_sender_time IS NOT NULL
      AND (min_receiver_time IS NULL OR min_sender_time < min_receiver_time)
      AND (min_trade_time IS NULL OR min_sender_time < min_trade_time) THEN 'Sender'
      WHEN min_receiver_time IS NOT NULL
      AND (min_sender_time IS NULL OR min_receiver_time < min_sender_time)
      AND (min_trade_time IS NULL OR min_receiver_time < min_trade_time) THEN 'Receiver'
      ELSE 'Trader' END AS start_as,
    min_sender_time, max_sender_time, min_receiver_time, max_receiver_time, min_trade_time, max_trade_time,
    min_trade_time IS NOT NULL AS is_trade,
    (min_sender_time IS NOT NULL OR min_receiver_time IS NOT NULL) AS is_p2p
  FROM j LEFT JOIN signups s ON j.user_id = s.user_id
)
"""

USER_JOURNEY_SQL = with_layers(JOURNEYS_CTE + "SELECT * FROM journey")


def cohort_sql(segment: str, denominator: str, dense: bool, users_name: str = "total_users", source: str = "events") -> str:
    seg_filter = f"AND {segment} IS NOT NULL" if segment else ""
    seg_col = f"{segment} AS seg" if segment else "'all' AS seg"
    grid = (
        """
, grid AS (
  SELECT seg, first_month, CAST(unnest(generate_series(0, max(diff))) AS BIGINT) AS diff FROM counts GROUP BY seg, first_month
), filled AS (
  SELECT g.seg, g.first_month, g.diff, coalesce(c.total_users, 0) AS total_users
  FROM grid g LEFT JOIN counts c ON g.seg = c.seg AND g.first_month = c.first_month AND g.diff = c.diff
)"""
        if dense
        else """
, filled AS (SELECT * FROM counts)"""
    )
    if denominator == "cohort":
        size = "max(CASE WHEN diff = 0 THEN total_users END) OVER (PARTITION BY seg, first_month)"
    else:
        size = "first_value(total_users) OVER (PARTITION BY seg ORDER BY first_month, diff)"
    return f"""
, months AS (
  SELECT DISTINCT user_id, {seg_col}, CAST(date_trunc('month', event_time) AS DATE) AS month
  FROM {source} WHERE user_id IS NOT NULL AND event_time IS NOT NULL {seg_filter}
), firsts AS (
  SELECT user_id, seg, min(month) AS first_month FROM months GROUP BY user_id, seg
), counts AS (
  SELECT m.seg, f.first_month, CAST(datediff('month', f.first_month, m.month) AS BIGINT) AS diff,
    CAST(count(DISTINCT m.user_id) AS BIGINT) AS total_users
  FROM months m JOIN firsts f ON m.user_id = f.user_id AND m.seg = f.seg GROUP BY ALL
){grid}
, rated AS (SELECT *, CAST({size} AS BIGINT) AS size FROM filled)
SELECT seg, first_month, diff, CAST(total_users AS BIGINT) AS {users_name}, size,
  CAST(((200 * total_users + size) // (2 * size)) AS DOUBLE) / 100 AS retention_rate
FROM rated"""


def cohort_query_sql(segment: str, denominator: str, dense: bool, select: str, source: str = "events", prefix: str = "") -> str:
    body = prefix + cohort_sql(segment, denominator, dense, source=source).replace("SELECT seg, first_month, diff", ", final AS (SELECT seg, first_month, diff", 1)
    return with_layers(body + ")\n" + select)


REGION_RETENTION_SQL = cohort_query_sql(
    "region", "segment_first", False,
    "SELECT seg AS region, first_month, diff, total_users, size AS total_users_first_month, retention_rate FROM final",
)
REGION_RETENTION_BY_COHORT_SQL = cohort_query_sql(
    "region", "cohort", False,
    "SELECT seg AS region, first_month, diff, total_users, size AS total_users_first_month, retention_rate FROM final",
)
CATEGORY_RETENTION_SQL = cohort_query_sql(
    "category", "cohort", True,
    "SELECT seg AS category, first_month, diff, total_users AS total_customers, size AS total_users_first_month, "
    "retention_rate FROM final",
)

QUARTILES_CTE = """
, quartiles AS (
  SELECT token_id, CAST(count(*) AS BIGINT) AS transfers,
    quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
  FROM transfer_details WHERE status = 'SUCCESS' AND amount IS NOT NULL AND token_id IS NOT NULL GROUP BY token_id
), fences AS (SELECT *, q3 + 1.5 * (q3 - q1) AS upper_outlier FROM quartiles)
"""
TOKEN_AMOUNT_QUARTILES_SQL = with_layers(QUARTILES_CTE + "SELECT * FROM fences")
TRANSFER_VOLUME_OUTLIERS_SQL = with_layers(QUARTILES_CTE + """
SELECT d.transfer_id, d.transfer_created_time, d.sender_id, d.receiver_id, d.token_id, d.amount, f.upper_outlier,
  round((CAST(d.amount AS DOUBLE) / nullif(f.upper_outlier, 0) - 1) * 100, 0) AS pct_diff_to_outlier
FROM transfer_details d JOIN fences f ON d.token_id = f.token_id
WHERE d.status = 'SUCCESS' AND CAST(d.amount AS DOUBLE) > f.upper_outlier""")
