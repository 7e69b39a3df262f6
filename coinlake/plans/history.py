"""The user dimension with its history, kept across extracts.

Each extract adds only the versions it brings, in a folder of its own, and nothing stored is ever
rewritten. When a version ended follows from the user's next one, so it is worked out on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "user_key long, user_id string, region string, signup_date date, valid_from date"


def read_user_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version: ``valid_to`` is the day on which the next one began, NULL for the current one."""
    try:
        versions = spark.read.schema(VERSION).parquet(path)
    except AnalysisException:
        versions = spark.createDataFrame([], VERSION)
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from", "user_key"))
    return versions.select(*versions.columns, following.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def add_extract(spark: SparkSession, path: str, users: DataFrame, day: dt.date) -> None:
    """Store new versions of the users whose region or signup date differs from their current one.

    ``users`` may name a user several times; the greatest region counts, then the latest signup date.
    Users that an extract lacks stay as they are. A version keeps its ``user_key`` for ever. Loading
    an extract again adds nothing; one older than the newest stored is an error, since history would have to change.
    """
    history = read_user_history(spark, path)
    newest, last_key = history.agg(F.max("valid_from"), F.max("user_key")).first()
    if newest and day < newest:
        raise ValueError(f"The extract of {day} comes after that of {newest}.")
    latest = users.where("user_id is not null").groupBy("user_id").agg(F.max(F.struct("region", "signup_date")).alias("latest"))
    current = history.where("is_current").select("user_id", F.struct("region", "signup_date").alias("current"))
    changed = latest.join(current, "user_id", "left").where(~F.col("latest").eqNullSafe(F.col("current")))
    key = F.lit((last_key or 0) + 1) + F.monotonically_increasing_id()
    added = changed.select(key.alias("user_key"), "user_id", "latest.region", "latest.signup_date", F.lit(day).alias("valid_from"))
    added.write.mode("append").partitionBy("valid_from").parquet(path)
