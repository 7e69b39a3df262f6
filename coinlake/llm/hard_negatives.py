"""Examples that lie close to an anchor but carry another label, for contrastive training.

1. Anchors and rows are cut into groups of bounded size, and each group of anchors meets each group
   of rows in a task of its own. A first pass finds every anchor's nearest rows of its own label.
2. Each of these positives opens a window of scores for its negatives. A second pass finds, in each
   group of rows, the few that can be the first in some window.
3. Each scored pair is packed into one key: anchor, descending score, id. Keys are dealt out by
   anchor and sorted within partitions. A task then reads them once from best to worst: a positive
   opens its window, and negatives go to all open windows. It holds no more than one anchor's windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.frames import renamed_apart, stored

#: Rows and anchors that one task compares.
ROWS, ANCHORS = 8_192, 16_384
#: Scores that are held at once.
SCORES = 4_000_000
SIGN = np.uint64(1 << 63)
#: A pair as bytes that sort by anchor, then best score, then positives before negatives, then id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("other", ">u8")])


def pack(anchor: np.ndarray, score: np.ndarray, negative: bool, other: np.ndarray) -> pd.DataFrame:
    keys = np.empty(len(anchor), KEY)
    keys["anchor"], keys["other"] = (np.asarray(x, np.int64).view(np.uint64) ^ SIGN for x in (anchor, other))
    keys["score"], keys["negative"] = ~(np.asarray(score, np.int64).view(np.uint64) ^ SIGN), negative
    return pd.DataFrame({"key": keys.view(f"V{KEY.itemsize}").tolist()})


def unpack(keys: Iterable[bytes]) -> Iterator[tuple[int, int, int, int]]:
    read = np.frombuffer(b"".join(keys), KEY)
    anchor, other = ((read[c].astype(np.uint64) ^ SIGN).view(np.int64).tolist() for c in ("anchor", "other"))
    return zip(anchor, (~read["score"].astype(np.uint64) ^ SIGN).view(np.int64).tolist(), read["negative"].tolist(), other)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Some anchors at a time, with their inner products with all rows."""
    width = int(max(anchors["vector"].str.len().max(), rows["vector"].str.len().max()))
    a, b = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    if width and float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2**53:
        a, b = a.astype(float), b.astype(float)  # exact, and much faster
    step = max(1, SCORES // len(b))
    for at in range(0, len(a), step):
        yield anchors.iloc[at : at + step], (a[at : at + step] @ b.T).astype(np.int64)


def in_order(chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of each chosen pair: by anchor, best score first, then smallest id."""
    anchor, row = np.nonzero(chosen)
    score = scores[anchor, row]
    order = np.lexsort((ids[row], -score, anchor))
    return anchor[order], row[order], score[order]


def among_first(anchor: np.ndarray, fits: np.ndarray, most: int) -> np.ndarray:
    """Which pairs are among the first ``most`` of their anchor's that fit; pairs are sorted by anchor."""
    seen = np.append(0, np.cumsum(fits))
    return fits & (seen[1:] - seen[np.searchsorted(anchor, anchor)] <= most)


def near_positives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int) -> pd.DataFrame:
    found, ids, labels = [pd.DataFrame({"anchor": [], "other": [], "score": []}, dtype=np.int64)], rows["id"].to_numpy(), rows["label"].to_numpy()
    for own, scores in scored(anchors, rows) if len(anchors) and len(rows) else ():
        same = (own["label"].to_numpy()[:, None] == labels) & (own["id"].to_numpy()[:, None] != ids)
        anchor, row, score = in_order(same, scores, ids)
        first = among_first(anchor, np.ones(len(anchor), bool), most)
        found.append(pd.DataFrame({"anchor": own["id"].to_numpy()[anchor[first]], "other": ids[row[first]], "score": score[first]}))
    return pd.concat(found)


def near_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int, low: int, high: int) -> pd.DataFrame:
    """Keys of the pairs that are among the first of these rows in some window of their anchor."""
    found, ids, labels = [pd.DataFrame({"key": []})], rows["id"].to_numpy(), rows["label"].to_numpy()
    for own, scores in scored(anchors, rows) if len(anchors) and len(rows) else ():
        worst, best = own["windows"].map(min).to_numpy(np.int64), own["windows"].map(max).to_numpy(np.int64)
        near = (100 * scores >= low * np.maximum(worst, 0)[:, None]) & (100 * scores <= high * best[:, None])
        anchor, row, score = in_order(near & (own["label"].to_numpy()[:, None] != labels), scores, ids)
        chosen = np.zeros(len(anchor), bool)
        for i in range(int(own["windows"].str.len().max())):
            # An anchor with fewer positives has its last window again.
            positive = np.array([w[min(i, len(w) - 1)] for w in own["windows"]], np.int64)[anchor]
            chosen |= among_first(anchor, (low * positive <= 100 * score) & (100 * score <= high * positive), most)
        found.append(pack(own["id"].to_numpy()[anchor[chosen]], score[chosen], True, ids[row[chosen]]))
    return pd.concat(found)


FOUND = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def fill_windows(batches: Iterable[pd.DataFrame], most: int, low: int, high: int) -> Iterator[pd.DataFrame]:
    """Read sorted keys once; each negative goes to all windows that it fits and that aren't full."""
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, score, negative, other in unpack(batch["key"]):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, own, taken = window
                if taken < most and low * own <= 100 * score <= high * own:
                    window[2] += 1
                    found.append((anchor, positive, taken + 1, other, own, score))
        yield pd.DataFrame(found, columns=FOUND)


def meeting(anchors: DataFrame, rows: DataFrame, anchor_groups: int, row_groups: int):
    """Each group of anchors with each group of rows."""
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    group = lambda groups: F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    left = anchors.select("*", group(anchor_groups).alias("a"), every(row_groups).alias("r"))
    right = rows.select("*", group(row_groups).alias("r"), every(anchor_groups).alias("a"))
    return left.groupBy("a", "r").cogroup(renamed_apart(right).groupBy("a", "r"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest positives, the first negatives in the positive's window.

    A pair's score is the inner product of its vectors, whose numbers are first multiplied by ``scale``
    and rounded down. Positives are the best ``positives`` other rows with the anchor's label.
    Negatives have another label and ``low`` to ``high`` percent of the positive's score; the
    best ``negatives`` count. Equal scores go to the smaller id.

    Rows without an id, a label or a vector, or with a number in it that is missing or not finite, take
    no part. Of rows that share an id, the one with the smallest label and vector does. A shorter
    vector counts as if it ended in zeros. Scores times 100 must fit 64 bits. An anchor without positives gets no row.
    """
    source = F.col(f"`{vector}`")
    finite = F.forall(source, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & source.isNotNull() & finite)
    numbers = F.transform(source, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    row = F.struct(F.col(f"`{label}`").cast("long").alias("label"), numbers.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(usable.groupBy(F.col(f"`{vec_id}`").cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    groups = 1 + anchors.count() // ANCHORS, 1 + rows.count() // ROWS

    near = meeting(anchors, rows, *groups).applyInPandas(lambda a, b: near_positives(a, b, positives), "anchor long, other long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "other"))
    first = stored(near.withColumn("place", place).where(F.col("place") <= positives), "positives")
    windows = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("windows"))
    opening = first.mapInPandas(lambda batches: (pack(b["anchor"], b["score"], False, b["other"]) for b in batches), "key binary")
    following = meeting(anchors.join(windows, "id"), rows, *groups).applyInPandas(lambda a, b: near_negatives(a, b, negatives, low, high), "key binary")
    keys = opening.unionByName(following).repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")
    return keys.mapInPandas(lambda b: fill_windows(b, negatives, low, high), ", ".join(f"{c} long" for c in FOUND)).withColumn("rank", F.col("rank").cast("int"))
