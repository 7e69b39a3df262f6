"""Join documents whose sets of word shingles are similar, by chosen paths.

Each run splits the documents by a sampled token: a document follows the shingle that
has the smallest hash under the run's own hash function, so similar documents mostly
take the same path. Buckets that are still large are split again by the next sampled
token. Small buckets, and those at the end of their path, are compared exactly, and
enough runs are made for the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.decontamination import words_of
from coinlake.llm.frames import keyed, stored, unpacked, whole_groups
from coinlake.llm.repeats import gram_hashes, mix
from coinlake.operators.graph import connected_components

#: A path has at most so many tokens. Buckets of up to SMALL documents are not split further.
DEPTH = 3
SMALL = 100
#: Members of a bucket that one task compares with as many others.
TILE = 256


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text is one shingle."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, words_of(text)), np.uint64)
    return np.unique(mix(gram_hashes(words, min(size, len(words))))) if len(words) else words


def sampled_tokens(batches: Iterator[pd.DataFrame], size: int, runs: int) -> Iterator[pd.DataFrame]:
    """Of each document: a hash of its set of shingles, and the tokens of each run's path."""
    seeds = mix(np.arange(1, runs * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        rows = []
        for doc, key, text in zip(batch["doc"], batch["key"], batch["text"]):
            own = shingles(text, size)
            if len(own):
                tokens = np.array([(own * s).min() for s in seeds]).view(np.int64)
                rows.append((doc, key, xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63, tokens))
        yield pd.DataFrame(rows, columns=["doc", "key", "node", "tokens"])


def compared_tile(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each member: documents linked to it here first, and the smallest node it hangs together with.

    Pairs that share a smaller bucket are counted there, not here.
    """
    tile = tile.drop_duplicates("node")
    count, bucket, crossing = len(tile), tile["bucket"].iloc[0], tile["low"].iloc[0] != tile["high"].iloc[0]

    def shared(parts: list[np.ndarray]) -> np.ndarray:
        """How many entries each two members have in common."""
        row = np.repeat(np.arange(count), [len(p) for p in parts])
        _, column, often = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        out = np.zeros((count, count), np.float32)
        use = often > 1
        number = np.cumsum(use) - 1
        row, column = row[use[column]], number[column[use[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(use.sum()), 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            part = np.zeros((count, 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            out += part @ part.T
        return out

    sets = [np.frombuffer(s, np.uint32) for s in tile["shingles"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    common = shared(sets)
    linked = common >= np.float32(least) * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if crossing:
        block = tile["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    earlier = [b[b < bucket] for b in map(np.asarray, tile["buckets"])]
    new = linked & (shared(earlier) == 0) if any(map(len, earlier)) else linked
    nodes = tile["node"].to_numpy(np.int64)
    root = nodes.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    copies = tile["copies"].to_numpy(np.float64)
    return pd.DataFrame({"node": nodes, "links": (new @ copies).astype(np.int64), "root": root})


def mark_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = 0.8, shingle: int = 5, recall: float = 0.995
) -> DataFrame:
    """Each row with ``class_id``, ``n_links`` and ``representative``.

    Documents are linked if the Jaccard similarity of their sets of ``shingle``-word runs (lower
    case, without punctuation) is at least ``similarity``. ``n_links`` counts a row's links, copies
    included. ``class_id`` is the smallest id that a chain of links leads to, and ``representative``
    is true for the row with that id (for identical rows of that id, all of them). ``recall`` is the least chance of
    finding a link, for a pair just at the threshold and in the largest buckets.

    Rows without a word are classes of their own. Rows without an id count as the largest id.
    Documents with equal sets travel as one, and large buckets are compared in tiles, so no task
    gets a whole group and no pair is written out.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))
    texts = keyed(docs, text, doc_id).select("doc", "key", F.col(f"row.`{text}`").cast("binary").alias("text"))
    sampled = stored(
        texts.mapInPandas(lambda b: sampled_tokens(b, shingle, runs), "doc long, key long, node long, tokens array<long>"), "paths"
    )
    first = F.min(F.struct("doc", "key", "tokens")).alias("first")
    sets = stored(sampled.groupBy("node").agg(first, F.count("*").alias("copies")).select("node", "copies", "first.*"), "sets")

    paths = sets.select("node", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "node", "run", F.slice("tokens", F.col("run") * DEPTH + 1, DEPTH).alias("path")
    )
    buckets = None
    for depth in range(1, DEPTH + 1):
        paths = paths.select("node", "run", "path", F.xxhash64("run", F.slice("path", 1, depth)).alias("bucket"))
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
        split = paths.join(sizes.where("size > 1"), "bucket")
        ready = split if depth == DEPTH else split.where(F.col("size") <= SMALL)
        ready = ready.select("node", "bucket", "size", "members")
        buckets = ready if buckets is None else buckets.unionByName(ready)
        paths = split.where(F.col("size") > SMALL)
    buckets = stored(buckets, "buckets")
    # Runs often give the same bucket again; one of them is enough.
    distinct = buckets.groupBy("size", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    kept = buckets.join(distinct, "bucket")
    members = kept.groupBy("node").agg(F.collect_list(F.struct("bucket", "size")).alias("own")).join(sets.drop("tokens"), "node")


    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique((shingles(t, shingle) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in texts], dtype=object)

    tiles = F.ceil(F.col("at.size") / TILE).cast("int")
    block = F.pmod(F.xxhash64("node"), tiles).cast("int")
    placed = (
        texts.join(members, ["doc", "key"])
        .select("node", "copies", hashed("text").alias("shingles"), F.col("own.bucket").alias("buckets"), F.explode("own").alias("at"))
        .select("node", "copies", "shingles", "buckets", F.col("at.bucket").alias("bucket"), block.alias("block"),
                F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("tile", F.xxhash64("bucket", "low", "high"))
        .drop("other")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in whole_groups(batches, "tile", 1000):
            found = [compared_tile(t, similarity) for _, t in chunk.groupby("tile", sort=False) if len(t) > 1]
            if found:
                yield pd.concat(found)

    links = stored(
        placed.repartition("tile").sortWithinPartitions("tile").mapInPandas(compared, "node long, links long, root long"), "links"
    )
    parts = connected_components(links.select("node", "root"), "node", "root")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = (
        sets.select("node", "doc", "key", "copies").join(parts, "node", "left").join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    heads = joined.groupBy("component").agg(F.min(F.struct("doc", "key")).alias("head"))
    classes = joined.join(heads, "component").select(
        "node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    found = sampled.select("doc", "key", "node").distinct().join(classes, "node")
    rows = keyed(docs, text, doc_id).join(found, ["doc", "key"], "left")
    return unpacked(
        rows,
        class_id=F.coalesce("head.doc", "doc"),
        n_links=F.coalesce("links", F.lit(0)),
        representative=F.coalesce((F.col("head.doc") == F.col("doc")) & (F.col("head.key") == F.col("key")), F.lit(True)),
    )
