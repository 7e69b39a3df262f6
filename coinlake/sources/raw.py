"""The raw extracts, read with a declared all-string schema.

The source exports every column as text; typing, trimming and case rules are
the staging jobs' business, so nothing is inferred here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


USERS = _strings("user_id", "region", "signup_date")
TOKENS = _strings("token_id", "token_name", "category")
TRADES = _strings(
    "trade_id", "user_id", "token_id", "side", "price_usd", "quantity", "status",
    "trade_created_time", "trade_updated_time",
)
TRANSFERS = _strings(
    "transfer_id", "sender_id", "receiver_id", "token_id", "amount", "status",
    "transfer_created_time", "transfer_updated_time",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_users": USERS,
    "raw_users_increment": USERS,
    "raw_tokens": TOKENS,
    "raw_tokens_increment": TOKENS,
    "raw_trades": TRADES,
    "raw_trades_increment": TRADES,
    "raw_p2p_transfers": TRANSFERS,
    "raw_p2p_transfers_increment": TRANSFERS,
}
RAW_TABLES = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw extract stored as Parquet (``<data_dir>/<table>.parquet``)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


CORRUPT_COLUMN = "_malformed_line"
#: Quotes inside a quoted field are doubled; a backslash is an ordinary character.
CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"'}


def read_raw_csv(spark: SparkSession, folder: str, table: str = "raw_trades") -> DataFrame:
    """Read every headed CSV file of a folder (or glob) as one raw table.

    Columns are declared as strings before reading, so no value is re-typed and
    outer spaces and case survive. An empty field is NULL. A line whose field
    count differs from the schema keeps its text in ``_malformed_line``; every
    other row has NULL there.
    """
    schema = RAW_SCHEMAS[table]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    return (
        spark.read.schema(with_corrupt)
        .options(**CSV_DIALECT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def ingest_csv_extract(spark: SparkSession, folder: str, out_dir: str, table: str = "raw_trades") -> DataFrame:
    """Load every CSV file of ``folder`` into the raw table ``<out_dir>/<table>``.

    The files are parsed once into a landing copy; well-formed rows become the
    raw table and malformed lines go to ``<out_dir>/<table>_bad_records``.
    Returns the written raw table.
    """
    from pyspark.sql import functions as F

    landing = f"{out_dir}/{table}_parsed"
    read_raw_csv(spark, folder, table).write.mode("overwrite").parquet(landing)
    parsed = spark.read.parquet(landing)
    names = RAW_SCHEMAS[table].names
    parsed.where(F.col(CORRUPT_COLUMN).isNull()).select(*names).write.mode("overwrite").parquet(f"{out_dir}/{table}")
    parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("line")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/{table}_bad_records")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{out_dir}/{table}")
