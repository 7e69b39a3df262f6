"""Writing and re-reading the warehouse's tables.

A table is a Parquet folder under a store root. Writes replace the folder as a
whole (a half-written folder from a failed attempt is overwritten, never
appended to). After a table is written the store records it in a small
manifest with its row count and the run it belongs to, so a restarted build can
tell finished tables from unfinished ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators.lookup import bounded
from coinlake.session import new_run_folder

LOAD_DATE = "load_date"
DELIVERY = "delivery"
CREATED_MONTH = "created_month"
#: The table of high-water marks in a store.
MARKS = "marks"
#: Spark's folder name for partitions of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Columns that only part a table's files; readers don't see them.
HIDDEN = (LOAD_DATE, DELIVERY, CREATED_MONTH)


def cluster(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Lay rows out by the clustering columns: range partitions, sorted inside.

    Files then hold narrow, non-overlapping key ranges, so Parquet min/max
    statistics prune row groups for filters and joins on those columns.
    """
    if not cluster_by:
        return df
    return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    load_date_of: str | None = None,
    dynamic: bool = False,
    in_ranges: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    ``load_date_of`` names a timestamp column whose date becomes a ``load_date``
    partition column (the audit stamp's date). ``dynamic`` replaces only the
    partitions present in ``df`` and leaves the others untouched. ``in_ranges`` says that the
    rows are already dealt out in ranges of ``cluster_by``, and only need sorting.
    """
    parts = list(partition_by)
    if load_date_of:
        df = df.withColumn(LOAD_DATE, F.to_date(F.col(load_date_of)))
        parts = [LOAD_DATE, *parts]
    # Partition columns lead the sort: Spark would otherwise sort by them again and lose the clustering.
    order = [*parts, *cluster_by] if cluster_by else []
    df = df.sortWithinPartitions(*order) if in_ranges else cluster(df, order)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def empty_partitions(values: DataFrame, column: str, like: DataFrame, path: str) -> None:
    """Overwrite partitions that lost all their rows: a dynamic overwrite leaves them as they were.

    ``values`` holds the partitions' values in ``column``, and ``like`` has the table's columns.
    """
    nothing = like.drop(column).where(F.lit(False))
    for row in values.select(F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))).collect():
        nothing.write.mode("overwrite").parquet(f"{path}/{column}={row[0]}")


def stored_copy(df: DataFrame, part: str | None = None) -> DataFrame:
    """``df`` as written to a new folder, parted by ``part`` if given.

    Rows read from a table must be kept elsewhere before that table is overwritten. Parquet takes a fraction of
    the room that a checkpoint of the same rows does.
    """
    path = new_run_folder(df.sparkSession, "copies")
    write_table(df, path, partition_by=[part] if part else ())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_parts(spark: SparkSession, path: str, delta: DataFrame, key: str, part: str) -> list:
    """Put ``delta`` into the table at ``path``, stored in parts by ``part``; returns the parts it rewrote.

    Stored rows with a key of ``delta`` go, wherever they are; all rows of ``delta`` come in. Only parts that gain or
    lose a row are read whole and written again, so all other files stay as they are. Merging the same rows
    again after a failure gives the same table.
    """
    stored = spark.read.parquet(path)
    delta = stored_copy(delta.select(*stored.columns))
    keys, small = bounded(delta.select(key).distinct())
    met = keys.withColumn("_met", F.lit(True))
    goes = stored.select(key, part).join(F.broadcast(met) if small else met, key, "left")
    # One row for each month at most.
    losses = goes.groupBy(part).agg(F.count("_met").alias("lost"), (F.count("*") - F.count("_met")).alias("kept")).where("lost > 0").collect()
    gains = {row[0] for row in delta.select(part).distinct().collect()}
    parts = [*gains, *[row[0] for row in losses if row[0] not in gains]]
    if parts:
        among = F.col(part).isin([p for p in parts if p is not None]) | (F.col(part).isNull() & F.lit(None in parts))
        kept = stored.where(among).join(F.broadcast(keys) if small else keys, key, "left_anti")
        # Unless the join shuffled them, stored rows come as they lie: one part to a file.
        fresh = kept.unionByName(delta.hint("rebalance", part)) if small else kept.unionByName(delta).hint("rebalance", part)
        # A dynamic overwrite puts new files in place only once all are written, so it may read the parts that it replaces.
        write_table(fresh, path, partition_by=[part], dynamic=True)
        emptied = [(row[0],) for row in losses if row.kept == 0 and row[0] not in gains]
        empty_partitions(spark.createDataFrame(emptied, stored.select(part).schema), part, delta, path)
    keys.unpersist()
    return parts


def change_rows(spark: SparkSession, path: str, changed: DataFrame, flag: str, cluster_by: Sequence[str] = ()) -> int:
    """Put ``changed``, all rows of the table at ``path``, in the place of the stored ones; returns how many differ.

    ``flag`` is true for rows that differ from before. Of a table stored in parts, only parts with such a row
    are written again. Without ``cluster_by``, rows stay as they lie in the stored files.
    """
    part = next((c for c in HIDDEN if c in changed.columns), None)
    touched = changed.where(flag)
    if part is None:
        count = touched.count()
        if count:
            write_table(stored_copy(changed.drop(flag)), path, cluster_by=cluster_by)
        return count
    touched = touched.groupBy(part).count().collect()  # one for each day or month at most
    if touched:
        fresh = changed.where(F.col(part).isin([row[0] for row in touched])).drop(flag)
        # As in ``merge_parts``, the overwrite may read what it replaces.
        write_table(fresh, path, partition_by=[part], cluster_by=cluster_by, dynamic=True)
    return sum(row["count"] for row in touched)


class TableStore:
    """A folder of named tables plus a manifest of finished writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/_manifest/{name}"

    def read(self, name: str) -> DataFrame:
        """A finished table; one that is missing or half-written is an error."""
        if name not in self._written and name not in self.finished():
            raise ValueError(f"{self.path(name)} holds no finished table.")
        df = self.spark.read.parquet(self.path(name))
        return df.drop(*HIDDEN)

    def write(
        self,
        name: str,
        df: DataFrame,
        run_id: str,
        *,
        cluster_by: Sequence[str] = (),
        load_date_of: str | None = None,
        partition_by: Sequence[str] = (),
        in_ranges: bool = False,
    ) -> int:
        """Write a table whole, then record it as finished for ``run_id``.

        Until then the manifest lists it as unfinished, whatever an earlier run recorded.
        """
        self._written.discard(name)
        self.record(name, None, run_id)
        write_table(df, self.path(name), partition_by=partition_by, cluster_by=cluster_by, load_date_of=load_date_of, in_ranges=in_ranges)
        rows = self.spark.read.parquet(self.path(name)).count()
        self.record(name, rows, run_id)
        self._written.add(name)
        return rows

    def add(self, name: str, df: DataFrame, run_id: str, load_date_of: str) -> None:
        """Add rows to a finished table, in files of their own."""
        stored = self.spark.read.parquet(self.path(name))
        parts = [c for c in HIDDEN if c in stored.columns]
        rows = df.withColumn(LOAD_DATE, F.to_date(load_date_of)) if LOAD_DATE in parts else df
        rows.write.mode("append").partitionBy(*parts).parquet(self.path(name))
        self._finish(name, stored, run_id)

    def replace_part(self, name: str, df: DataFrame, run_id: str, part: str, value: str) -> None:
        """Write one part of a table; its other parts stay."""
        write_table(df.withColumn(part, F.lit(value)), self.path(name), partition_by=[part], dynamic=True)
        self._finish(name, df, run_id)

    def merge(self, name: str, delta: DataFrame, run_id: str, key: str, created: str) -> None:
        """Merge rows into a table stored by the month of ``created`` (see ``merge_parts``)."""
        # A number such as 202412; 0 for rows without a time.
        month = F.coalesce(F.date_format(created, "yyyyMM").cast("int"), F.lit(0))
        delta = delta.withColumn(CREATED_MONTH, month)
        if name in self.finished():
            merge_parts(self.spark, self.path(name), delta, key, CREATED_MONTH)
        else:
            write_table(delta.hint("rebalance", CREATED_MONTH), self.path(name), partition_by=[CREATED_MONTH])
        self._finish(name, delta, run_id)

    def _finish(self, name: str, like: DataFrame, run_id: str) -> None:
        self.record(name, self.spark.read.schema(like.schema).parquet(self.path(name)).count(), run_id)
        self._written.add(name)

    def record(self, name: str, rows: int | None, run_id: str) -> None:
        mark = self.spark.createDataFrame([(name, rows, run_id)], "table_name string, rows bigint, run_id string")
        mark.coalesce(1).write.mode("overwrite").json(self._manifest_path(name))

    def finished(self, run_id: str | None = None) -> dict[str, int]:
        """Tables recorded as finished, by ``run_id`` if given, with their row counts."""
        try:
            marks = self.spark.read.schema("table_name string, rows bigint, run_id string").json(
                f"{self.root}/_manifest/*"
            )
            rows = marks.where("rows is not null").collect()
        except AnalysisException:
            return {}
        return {r["table_name"]: int(r["rows"]) for r in rows if run_id in (None, r["run_id"])}
