"""The warehouse layers written as DuckDB SQL, for checking the Spark jobs.

Each job that plain SQL can state has a ``*_SQL`` constant beside it, built
on the common-table expressions here (staging, dimensions, facts, details and
successful activity). The SQL reads the raw tables as views named after them
and leaves out the audit stamps, which depend on the run time.
"""

from __future__ import annotations


def _title(expr: str) -> str:
    """Title case: upper-case a letter after white space or ASCII punctuation."""
    return (
        f"array_to_string(list_transform(generate_series(1, length({expr})), lambda i: "
        f"CASE WHEN i = 1 OR regexp_matches(substr({expr}, i::BIGINT - 1, 1), '^[[:space:][:punct:]]$') "
        f"THEN upper(substr({expr}, i, 1)) ELSE lower(substr({expr}, i, 1)) END), '')"
    )


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def decimal_sql(expr: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]{{0,9}})?') THEN TRY_CAST({expr} AS DECIMAL({p},{s})) END)"


def timestamp_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?') "
        f"THEN try_strptime({expr}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END)"
    )


def date_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"


def _ok(raw: str, parsed: str) -> str:
    return f"({raw} IS NULL OR {parsed} IS NOT NULL)"


def staged_trades_select(source: str) -> str:
    checks = " AND ".join(
        [
            _ok("price_usd", decimal_sql("price_usd", 18, 9)),
            _ok("quantity", decimal_sql("quantity", 19, 9)),
            _ok("trade_created_time", timestamp_sql("trade_created_time")),
            _ok("trade_updated_time", timestamp_sql("trade_updated_time")),
        ]
    )
    return f"""SELECT upper(trade_id) AS trade_id, upper(user_id) AS user_id, upper(token_id) AS token_id,
      upper(side) AS side, {decimal_sql('price_usd', 18, 9)} AS price_usd, {decimal_sql('quantity', 19, 9)} AS quantity,
      upper(status) AS status, {timestamp_sql('trade_created_time')} AS trade_created_time,
      {timestamp_sql('trade_updated_time')} AS trade_updated_time
    FROM {source} WHERE {checks}"""


def staged_transfers_select(source: str) -> str:
    checks = " AND ".join(
        [
            _ok("amount", decimal_sql("amount", 38, 9)),
            _ok("transfer_created_time", timestamp_sql("transfer_created_time")),
            _ok("transfer_updated_time", timestamp_sql("transfer_updated_time")),
        ]
    )
    return f"""SELECT upper(transfer_id) AS transfer_id, upper(sender_id) AS sender_id, upper(receiver_id) AS receiver_id,
      upper(token_id) AS token_id, {decimal_sql('amount', 38, 9)} AS amount, upper({_trim('status')}) AS status,
      {timestamp_sql('transfer_created_time')} AS transfer_created_time, {timestamp_sql('transfer_updated_time')} AS transfer_updated_time
    FROM {source} WHERE {checks}"""


TRADE_ORDER = (
    "trade_updated_time DESC NULLS LAST, user_id DESC NULLS LAST, token_id DESC NULLS LAST, side DESC NULLS LAST, "
    "price_usd DESC NULLS LAST, quantity DESC NULLS LAST, status DESC NULLS LAST, trade_created_time DESC NULLS LAST"
)
TRANSFER_ORDER = (
    "transfer_updated_time DESC NULLS LAST, sender_id DESC NULLS LAST, receiver_id DESC NULLS LAST, "
    "token_id DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST, transfer_created_time DESC NULLS LAST"
)


def trade_facts_select(staged: str) -> str:
    return f"""SELECT trade_id, user_id, token_id, CASE WHEN side = 'BUY' THEN 'TSD1' ELSE 'TSD2' END AS side_id,
      price_usd, quantity, CAST(price_usd * quantity AS DECIMAL(38,18)) AS trade_amount_usd,
      CASE WHEN status = 'FILLED' THEN 'TST1' ELSE 'TST2' END AS status_id, trade_created_time, trade_updated_time
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {TRADE_ORDER}) AS rn FROM {staged}) WHERE rn = 1"""


def layers(trades_source: str = "raw_trades", transfers_source: str = "raw_p2p_transfers") -> str:
    """WITH-clause of every layer from staging to successful activity."""
    return f"""WITH
stage_users AS (
  SELECT upper(user_id) AS user_id, {_title(_trim('region'))} AS region, {date_sql('signup_date')} AS signup_date
  FROM raw_users WHERE {_ok('signup_date', date_sql('signup_date'))}
),
stage_tokens AS (
  SELECT upper(token_id) AS token_id, {_title(_trim('token_name'))} AS token_name, {_title(_trim('category'))} AS category
  FROM raw_tokens
),
stage_trades AS ({staged_trades_select(trades_source)}),
stage_transfers AS ({staged_transfers_select(transfers_source)}),
user_dim AS (SELECT user_id, region, signup_date FROM stage_users),
token_dim AS (SELECT token_id, token_name, category FROM stage_tokens),
trade_side_dim AS (SELECT DISTINCT CASE WHEN side = 'BUY' THEN 'TSD1' ELSE 'TSD2' END AS side_id, side FROM stage_trades),
trade_status_dim AS (
  SELECT DISTINCT CASE WHEN status = 'FILLED' THEN 'TST1' ELSE 'TST2' END AS status_id, status FROM stage_trades
),
transfer_status_dim AS (
  SELECT DISTINCT CASE WHEN status = 'SUCCESS' THEN 'PTST1' ELSE 'PTST2' END AS status_id, status FROM stage_transfers
),
trade_facts AS ({trade_facts_select('stage_trades')}),
transfer_facts AS (
  SELECT transfer_id, sender_id, receiver_id, token_id, amount,
    CASE WHEN status = 'SUCCESS' THEN 'PTST1' ELSE 'PTST2' END AS status_id, transfer_created_time, transfer_updated_time
  FROM stage_transfers
),
trade_details AS (
  SELECT f.trade_id, f.user_id, u.region, f.token_id, t.token_name, t.category, f.side_id, sd.side, f.status_id,
    st.status, f.price_usd, f.quantity, f.trade_amount_usd, f.trade_created_time, f.trade_updated_time
  FROM trade_facts f
  LEFT JOIN user_dim u ON f.user_id = u.user_id
  LEFT JOIN token_dim t ON f.token_id = t.token_id
  LEFT JOIN trade_side_dim sd ON f.side_id = sd.side_id
  LEFT JOIN trade_status_dim st ON f.status_id = st.status_id
),
transfer_details AS (
  SELECT f.transfer_id, f.sender_id, su.region AS sender_region, f.receiver_id, ru.region AS receiver_region,
    f.token_id, t.token_name, t.category, f.amount, f.status_id, st.status, f.transfer_created_time, f.transfer_updated_time
  FROM transfer_facts f
  LEFT JOIN user_dim su ON f.sender_id = su.user_id
  LEFT JOIN user_dim ru ON f.receiver_id = ru.user_id
  LEFT JOIN token_dim t ON f.token_id = t.token_id
  LEFT JOIN transfer_status_dim st ON f.status_id = st.status_id
),
events AS (
  SELECT user_id, 'trader' AS role, trade_created_time AS event_time, region, category
  FROM trade_details WHERE status = 'FILLED'
  UNION ALL
  SELECT sender_id, 'sender', transfer_created_time, sender_region, category FROM transfer_details WHERE status = 'SUCCESS'
  UNION ALL
  SELECT receiver_id, 'receiver', transfer_created_time, receiver_region, category FROM transfer_details WHERE status = 'SUCCESS'
)
"""


def with_layers(select: str) -> str:
    return layers() + select
