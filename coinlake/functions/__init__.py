"""Column-level building blocks: text cleaning, strict parsing, calendar buckets,
code keys and exact ratios. All are built-in Spark expressions, so they stay in
whole-stage code generation."""

from coinlake.functions.calendar import hour_start, month_start, months_between_starts, utc_day
from coinlake.functions.codes import SIDE_CODES, TRADE_STATUS_CODES, TRANSFER_STATUS_CODES, two_valued_code
from coinlake.functions.parsing import parse_date, parse_decimal, parse_timestamp
from coinlake.functions.ratios import fraction, half_up_rate
from coinlake.functions.text import title_case, trim_space

__all__ = [
    "SIDE_CODES",
    "TRADE_STATUS_CODES",
    "TRANSFER_STATUS_CODES",
    "fraction",
    "half_up_rate",
    "hour_start",
    "month_start",
    "months_between_starts",
    "parse_date",
    "parse_decimal",
    "parse_timestamp",
    "title_case",
    "trim_space",
    "two_valued_code",
    "utc_day",
]
