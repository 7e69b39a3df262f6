"""The documents that best match each item's words.

An item scores a document by the words they share; rare words count most, and a word counts less
the longer the document and the more often it has stood there already. All sums are whole numbers,
so the order of adding doesn't matter.

1. Documents are indexed in blocks of some megabytes: for each word of any item, which documents of
   the block hold it and how often.
2. Every word has an owner, by how many documents hold it. For each block, bundles of items pass
   through the owners from rare words to common ones. Each owner adds what its words contribute.
3. A bundle carries scores only of documents that can still be among the best: their score so far,
   plus the most that later owners can add, reaches what enough others have already. So common
   words, which nearly all documents hold, are added for few.
4. The best of each block are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.frames import NO_ID, renamed_apart, stored
from coinlake.llm.word_hashes import letter_table, text_groups, words_of_texts

#: Words are parted by every ASCII character that is neither a letter nor a digit.
TABLE = letter_table(lambda b: b < 128 and not chr(b).isalnum())
BLOCK_BYTES = 8_000_000
#: Items that pass through the owners together.
BUNDLE = 256
#: Most different words of items that are sent to every task, 8 bytes each. With more, all words are indexed.
WORDS_SENT = 1_000_000
#: An owner has the words that at most this share of all documents hold.
OWNERS = (0.02, 0.1, 0.3, 1.0)
#: No word adds more than its weight times this.
MOST = 1_000_000


def item_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words, text, _ = words_of_texts([t or b"" for t in batch["text"]], TABLE)
        yield pd.DataFrame({"item": batch["item"].to_numpy()[text], "word": words.view(np.int64)})


INDEX = {"block": "long", "word": "long", "n": "long", "total": "long", "docs": "binary", "times": "binary"}


def index_texts(batches: Iterable[pd.DataFrame], known: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """For each block and word, the documents (as places in the block) and how often each holds it.

    A block's first row has no word, but its documents' ids and lengths in words.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for group in text_groups(batch["text"], BLOCK_BYTES):
            ids = batch["doc"].to_numpy(np.int64)[start : start + len(group)]
            start, block = start + len(group), block + 1
            words, text, _ = words_of_texts(group, TABLE)
            sizes = np.bincount(text, minlength=len(group)).astype(np.int64)
            yield pd.DataFrame([(block, None, (sizes > 0).sum(), sizes.sum(), ids.tobytes(), sizes.tobytes())], columns=list(INDEX))
            if known is not None:
                wanted = known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words if len(known) else np.zeros(len(words), bool)
                words, text = words[wanted], text[wanted]
            order = np.lexsort((text, words))
            words, text = words[order], text[order].astype(np.uint32)
            first = np.flatnonzero((np.diff(words, prepend=~words[:1]) != 0) | (np.diff(text, prepend=text[:1]) != 0))
            times = np.diff(np.append(first, len(words))).astype(np.uint32)
            words, text = words[first], text[first]
            new = np.flatnonzero(np.diff(words, prepend=~words[:1]) != 0)
            ends = np.append(new[1:], len(words))[: len(new)]
            yield pd.DataFrame({
                "block": block,
                "word": words[new].view(np.int64),
                "n": ends - new,
                "total": 0,
                "docs": [text[a:b].tobytes() for a, b in zip(new, ends)],
                "times": [times[a:b].tobytes() for a, b in zip(new, ends)],
            })


CARRIED = "block long, bundle int, docs binary, sizes binary, items array<long>, later array<long>, places binary, scores binary"


def read_bundle(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the block's documents, and the score so far of each item (row) and document (column)."""
    docs = np.frombuffer(row["docs"], np.int64)
    scores = np.zeros((len(row["items"]), len(docs)), np.int64)
    scores.reshape(-1)[np.frombuffer(row["places"], np.int64)] = np.frombuffer(row["scores"], np.int64)
    return docs, scores


def least_of_best(scores: np.ndarray, top: int) -> np.ndarray:
    """For each item, the score that ``top`` documents reach; 0 if there are fewer."""
    if scores.shape[1] < top:
        return np.zeros(len(scores), np.int64)
    return np.partition(scores, -top, axis=1)[:, -top]


def add_words(bundles: pd.DataFrame, words: pd.DataFrame, owner: int, documents: int, total: int, top: int) -> pd.DataFrame:
    """Add what one owner's words contribute in one block, then drop documents that can't be among the best."""
    if not len(bundles):
        return bundles
    row = bundles.iloc[0].copy()
    _, scores = read_bundle(row)
    length = 100 - 90 + 90 * np.frombuffer(row["sizes"], np.int64) * documents // max(total, 1)
    for weight, items, docs, times in zip(words["weight"], words["items"], words["docs"], words["times"]):
        at, often = np.frombuffer(docs, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
        added = weight * (1_000_000_000 * often // (1000 * often + 8 * length[at]))
        scores[np.searchsorted(row["items"], items)[:, None], at] += added
    later = np.asarray(row["later"], np.int64).reshape(len(scores), len(OWNERS))[:, owner]
    able = scores + (later * MOST)[:, None] >= least_of_best(scores, top)[:, None]
    places = np.flatnonzero(able & (scores > 0))
    row["places"], row["scores"] = places.tobytes(), scores.reshape(-1)[places].tobytes()
    return pd.DataFrame([row])


def best_of_blocks(batches: Iterable[pd.DataFrame], top: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, row in batch.iterrows():
            docs, scores = read_bundle(row)
            item, doc = np.nonzero((scores > 0) & (scores >= least_of_best(scores, top)[:, None]))
            found = pd.DataFrame({"item": np.asarray(row["items"])[item], "doc": docs[doc], "score": scores[item, doc]})
            found = found.sort_values(["item", "score", "doc"], ascending=[True, False, True])
            yield found[found.groupby("item").cumcount() < top]


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """Each item's ``top`` documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are letters and digits, with A-Z in lower case; any character beyond ASCII counts as a letter.
    Whole texts are read, however long. Only scores above 0 count, so an item without words, or whose
    words no document has, gets no row; equal scores go to the smaller id. Null texts have no words.
    Ids are whole numbers; a missing id comes last. Rows that share an item's id are one item with
    the words of all; each row of ``docs`` is a document of its own. Empty tables give an empty result.
    """
    ident = lambda name: F.coalesce(F.col(f"`{name}`").cast("long"), F.lit(NO_ID))
    body = F.col(f"`{text}`").cast("binary").alias("text")
    asked = stored(items.select(ident(item_id).alias("item"), body).mapInPandas(item_words, "item long, word long").distinct(), "item_words")
    sent = asked.select("word").distinct().limit(WORDS_SENT + 1).toPandas()["word"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(sent.view(np.uint64)) if len(sent) <= WORDS_SENT else None)
    index = stored(docs.select(ident(doc_id).alias("doc"), body).mapInPandas(lambda b: index_texts(b, shared.value), ", ".join(map(" ".join, INDEX.items()))), "word_index")
    blocks, entries = index.where("word is null"), index.where("word is not null")
    documents, total = (x or 0 for x in blocks.agg(F.sum("n"), F.sum("total")).first())
    bundles = 1 + asked.agg(F.count_distinct("item")).first()[0] // BUNDLE

    holding = entries.groupBy("word").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > F.lit(share * documents)).cast("int") for share in OWNERS[:-1])
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int")
    weighted = stored(
        asked.join(holding, "word").select("item", "word", weight.alias("weight"), owner.alias("owner"), bundle.alias("bundle")), "word_weights"
    )
    later = F.array(*[F.sum(F.when(F.col("owner") > i, F.col("weight")).otherwise(0)) for i in range(len(OWNERS))])
    asking = weighted.groupBy("bundle", "item").agg(later.alias("later")).groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item", "later"))).alias("own"))
    nothing = F.lit(b"")
    carried = blocks.select("block", "docs", F.col("times").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")).join(asking, "bundle").select(
        "block", "bundle", "docs", "sizes", F.col("own.item").alias("items"), F.flatten("own.later").alias("later"),
        nothing.alias("places"), nothing.alias("scores"),
    )
    owned = weighted.groupBy("owner", "bundle", "word", "weight").agg(F.collect_list("item").alias("items"))

    def added_by(owner: int):
        return lambda bundles, words: add_words(bundles, words, owner, documents, total, top)

    for i in range(len(OWNERS)):
        words = entries.join(owned.where(F.col("owner") == i), "word").select("block", "bundle", "weight", "items", "docs", "times")
        carried = carried.groupBy("block", "bundle").cogroup(renamed_apart(words).groupBy("block", "bundle")).applyInPandas(added_by(i), CARRIED)
    best = carried.mapInPandas(lambda b: best_of_blocks(b, top), "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = best.select("item", rank.alias("rank"), "doc", "score").where(F.col("rank") <= top)
    known_id = lambda name: F.nullif(F.col(name), F.lit(NO_ID))
    return ranked.select(known_id("item").alias("item_id"), "rank", known_id("doc").alias("doc_id"), "score")
