"""Row identity, stored intermediate tables and column clashes, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.session import new_run_folder

#: Stands for a missing document id: such rows come after all others.
NO_ID = 2**63 - 1


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that working columns can't clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def unpacked(frame: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``row`` plus new ones; a new column replaces one of the same name."""
    taken = {c.lower() for c in new}
    kept = [c for c in frame.schema["row"].dataType.names if c.lower() not in taken]
    return frame.select(*[F.col(f"row.`{c}`") for c in kept], *[v.alias(k) for k, v in new.items()])


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells apart texts that share an id, in 32 bits; rows that agree in both get equal results anyway."""
    return F.shiftrightunsigned(F.xxhash64(text, doc_id.isNull()), 32)


def keyed(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Each row as ``row``, with ``doc`` (its id, or NO_ID) and ``key`` (see ``row_key``)."""
    ident = docs[f"`{doc_id}`"].cast("long")
    return docs.select(packed(docs), F.coalesce(ident, F.lit(NO_ID)).alias("doc"), row_key(ident, docs[f"`{text}`"]).alias("key"))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the cluster's shared folder and read back.

    Later steps then read it instead of computing it again, also after executors are lost.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def renamed_apart(frame: DataFrame) -> DataFrame:
    """The same columns as new ones to Spark, so that they can meet those of another frame from the same table."""
    return frame.select(*[F.col(f"`{c}`").alias(c) for c in frame.columns])


def hashed_sample(rows: DataFrame, text: str, most: int) -> DataFrame:
    """At most ``most`` different texts, those with the smallest hashes, each as its most frequent row.

    Copies of a text count once, so that they can't fill the sample. Only hashes are ranked, so no
    more texts go to the driver than the sample holds.
    """
    order = F.xxhash64(f"`{text}`")
    last = rows.select(order.alias("order")).distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]
    counted = rows.where(order <= F.lit(last)).groupBy(*[f"`{c}`" for c in rows.columns]).agg(F.count("*").alias("copies"))
    others = [F.col(f"`{c}`") for c in rows.columns if c != text]
    chosen = counted.groupBy(f"`{text}`").agg(F.max(F.struct("copies", *others)).alias("row")).orderBy(order).limit(most)
    return chosen.select(*[F.col(f"`{c}`" if c == text else f"row.`{c}`") for c in rows.columns])


def whole_groups(batches: Iterable[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Cut a partition sorted by ``key`` into frames of about ``rows`` rows that split no key."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        if size >= rows:
            last = held[-1][key].iloc[-1]
            keys = batch[key].to_numpy()
            end = int((keys == last).argmin()) if (keys != last).any() else len(batch)
            held.append(batch.iloc[:end])
            if end == len(batch):
                continue
            yield pd.concat(held, ignore_index=True)
            held, size, batch = [], 0, batch.iloc[end:]
        held.append(batch)
        size += len(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
