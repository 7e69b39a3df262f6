"""Column functions: text cleaning, strict parsing, calendar buckets, ratios."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from coinlake.functions import calendar, parsing, ratios, text
from coinlake.session import RunClock, prepare


def test_title_case_starts_words_after_space_and_punctuation(spark):
    rows = [("play-to-EARN",), ("\tDeFi\t",), ("oddLot.io",), ("FROGO",), ("meme  coin",), ("1inch",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(text.title_case(text.trim_space("s"))).collect()]
    assert got == ["Play-To-Earn", "Defi", "Oddlot.Io", "Frogo", "Meme  Coin", "1inch", "", None]


def test_trim_space_strips_unicode_white_space(spark):
    df = spark.createDataFrame([("  x y\t\n",), ("  ",)], "s string")
    assert [r[0] for r in df.select(text.trim_space("s")).collect()] == ["x y", ""]


def test_decimal_parsing_is_strict(spark):
    prepare(spark)
    rows = [("0.00000123",), ("N/A",), ("1,5",), ("-",), ("1234567890",), ("12.1234567891",), ("+3.5",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    parsed = df.select(parsing.parse_decimal("s", 18, 9).alias("v"), parsing.fails(F.col("s"), parsing.parse_decimal("s", 18, 9)).alias("bad"))
    got = [(r["v"], r["bad"]) for r in parsed.collect()]
    assert got == [
        (decimal.Decimal("0.000001230"), False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),  # ten integer digits do not fit decimal(18,9)
        (None, True),  # more than nine decimals
        (decimal.Decimal("3.500000000"), False),
        (None, False),
    ]


def test_timestamp_parsing_accepts_one_digit_hours_and_fractions(spark):
    prepare(spark)
    rows = [("2024-03-04 7:05:09",), ("2024-03-04 17:05:09.123",), ("2024/12/17 7:36:25",), ("2024-02-30 1:00:00",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parsing.parse_timestamp("s")).collect()]
    assert got == [
        dt.datetime(2024, 3, 4, 7, 5, 9),
        dt.datetime(2024, 3, 4, 17, 5, 9, 123000),
        None,
        None,
        None,
    ]


def test_dates_must_be_real(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-1-05",)], "s string")
    assert [r[0] for r in df.select(parsing.parse_date("s")).collect()] == [dt.date(2024, 2, 29), None, None]


def test_half_up_rate_is_exact(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (5, 0), (3, 2)], "a long, b long")
    got = [r[0] for r in df.select(ratios.half_up_rate("a", "b")).collect()]
    assert got == [0.15, 0.33, 0.67, None, 1.5]


def test_month_start_uses_utc_and_audit_stamp_uses_jakarta(spark):
    prepare(spark)
    clock = RunClock.of("2024-01-31T20:00:00+00:00")
    df = spark.createDataFrame([("2024-01-31 20:00:00",)], "s string").select(parsing.parse_timestamp("s").alias("t"))
    row = df.select(calendar.month_start("t").alias("m"), clock.stamp().alias("a")).first()
    assert row["m"] == dt.date(2024, 1, 1)
    assert row["a"] == dt.datetime(2024, 2, 1, 3, 0)
