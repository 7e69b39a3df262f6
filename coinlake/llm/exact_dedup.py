"""Find documents with the same text, moving only rows that may have a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import packed, unpacked

#: Bits in one row of the filter (the length of Spark's bitmaps), and the most rows it may have:
#: 64 MB, whatever the number of documents. Beyond that more rows than needed are compared exactly.
BUCKET_BITS = 32_768
MOST_BUCKETS = 16_384
BITS_PER_ROW = 16


def positions(digest: Column) -> list[Column]:
    return [digest.bitwiseAND(BUCKET_BITS - 1), F.shiftright(digest, 15).bitwiseAND(BUCKET_BITS - 1)]


def bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1


def mark_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are copies if their texts are identical; null counts as empty. Of each group the row with
    the largest id is kept, and ``keep_id`` is its id. Rows without an id lose to any other; of rows
    that share the largest id exactly one is kept.

    The first pass counts hashes in a Bloom filter's positions and keeps the positions that were
    hit more than once. In the second pass a row whose positions are not all among them has no
    copy and passes straight through; only the others are shuffled and grouped by SHA-256. A filter
    never misses a copy. ``docs`` must read the same rows in the same order each time, as stored
    tables do.
    """
    buckets = max(1, min(MOST_BUCKETS, docs.count() * BITS_PER_ROW // BUCKET_BITS + 1))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(
        packed(docs),
        F.col(f"`{doc_id}`").alias("id"),
        body.alias("body"),
        F.xxhash64(body).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
    ).withColumn("bucket", F.pmod(F.shiftrightunsigned("digest", 30), F.lit(buckets)))

    hits = rows.select("bucket", F.explode(F.array(*positions(F.col("digest")))).alias("position"))
    repeated = (
        hits.groupBy("bucket", "position").count().where("count > 1")
        .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bitmap"))
    )
    seen = [bit_is_set(F.col("bitmap"), p) for p in positions(F.col("digest"))]
    tested = rows.join(F.broadcast(repeated), "bucket", "left").select(
        "row", "id", "place", F.sha2("body", 256).alias("sha"), F.coalesce(seen[0] & seen[1], F.lit(False)).alias("maybe")
    )

    single = tested.where("not maybe").select("row", "sha", F.col("id").alias("keep"), F.lit(1).cast("long").alias("size"), F.lit(True).alias("kept"))
    several = tested.where("maybe")
    groups = several.groupBy("sha").agg(F.max(F.struct("id", "place")).alias("top"), F.count("*").alias("size"))
    copies = several.join(groups, "sha").select("row", "sha", F.col("top.id").alias("keep"), "size", (F.col("place") == F.col("top.place")).alias("kept"))
    return unpacked(
        single.unionByName(copies), keep_id=F.col("keep"), group_size=F.col("size"), kept=F.col("kept"), text_sha256=F.col("sha")
    )
