"""Toxicity scores from a classifier that is held to treat groups of people alike.

Training texts that name a group are copied with another group's name. The fit pays for
every difference between the scores of a text and its copies, so that naming a group
does not count as toxic in itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.frames import packed, unpacked
from coinlake.llm.repeats import PRIME, mix

#: Names of groups that are swapped for each other.
IDENTITY_TERMS = (
    "women men girls boys gay straight lesbian bisexual transgender black white asian latino african european "
    "muslim christian jewish hindu buddhist atheist catholic immigrant native refugee deaf blind disabled old young"
).split()
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256))
SHORTEST = 4
MOST_FEATURES = 5000


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(size, PRIME, np.uint64)
    back = np.full(size, pow(PRIME, -1, 2**64), np.uint64)
    base[0] = back[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(back)


def word_beginnings(text: bytes) -> np.ndarray:
    """Hashes of each word and of all its beginnings of four bytes or more: stems recur in many forms."""
    letters = np.frombuffer(b"\0" + text.translate(LETTERS) + b"\0", np.uint8)
    up, down = powers(1 << max(12, (len(letters) - 1).bit_length()))
    sums = np.cumsum(letters * up[: len(letters)], dtype=np.uint64)
    inside = letters > 0
    places = np.arange(len(letters))
    start = np.maximum.accumulate(np.where(inside, 0, places)) + 1
    use = np.flatnonzero(inside & ((places - start >= SHORTEST - 1) | (np.append(letters[1:], 0) == 0)))
    first = start[use]
    whole = (letters[use + 1] == 0).astype(np.uint64)
    return mix(((sums[use] - sums[first - 1]) * down[first]) * np.uint64(2) + whole)


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.features >> np.uint64(44)] = True

    def present(self, text: bytes) -> np.ndarray:
        """Numbers of the model's features in the text, each once."""
        found = word_beginnings(text)
        found = np.unique(found[self.maybe[found >> np.uint64(44)]])
        at = np.searchsorted(self.features, found)
        return at[self.features[np.minimum(at, len(self.features) - 1)] == found] if len(self.features) else at[:0]

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[self.present(text)].sum()))))


def swapped(text: bytes) -> bytes | None:
    """The text with each identity term replaced by the next in the list; None if it has none."""
    following = {a.encode(): b.encode() for a, b in zip(IDENTITY_TERMS, [*IDENTITY_TERMS[1:], IDENTITY_TERMS[0]])}
    out, count = re.subn(rb"(?i)\b(" + b"|".join(following) + rb")\b", lambda m: following[m[0].lower()], text)
    return out if count else None


def fit(texts: list[bytes], toxic: np.ndarray, fairness: float = 10.0, penalty: float = 0.3, steps: int = 600) -> ToxicityModel:
    """Logistic regression on the features that tell the classes apart, with the pair penalty."""
    sets = [np.unique(word_beginnings(t)) for t in texts]
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    if not 0 < toxic.sum() < len(toxic):
        return empty
    every, counts = np.unique(np.concatenate(sets), return_counts=True)
    in_toxic, often = np.unique(np.concatenate([s for s, t in zip(sets, toxic) if t]), return_counts=True)
    bad = np.zeros(len(every))
    bad[np.searchsorted(every, in_toxic)] = often
    expected = counts * rate
    surprise = (bad - expected) / np.sqrt(expected * (1 - rate) + 1)
    usable = np.flatnonzero((counts >= 4) & (np.abs(surprise) >= 3))
    features = np.sort(every[usable[np.argsort(-np.abs(surprise[usable]), kind="stable")[:MOST_FEATURES]]])
    model = ToxicityModel(features, np.zeros(len(features)), empty.bias)

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)

    row, column = matrix([model.present(t) for t in texts])
    pairs = [(model.present(t), model.present(s)) for t in texts if (s := swapped(t)) is not None]
    pair, changed = matrix([np.concatenate(p) for p in pairs])
    sign = np.concatenate([np.repeat((1.0, -1.0), (len(a), len(b))) for a, b in pairs] or [np.zeros(0)])
    n, w, bias = len(texts), model.weights, model.bias
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-(bias + np.bincount(row, w[column], n)))) - toxic
        slope = np.bincount(column, wrong[row], len(w)) + penalty * w
        if len(pairs):
            apart = np.bincount(pair, sign * w[changed], len(pairs))
            slope += fairness * np.bincount(changed, sign * apart[pair], len(w))
        slope = np.append(slope, wrong.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(features, w, float(bias))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, label: str, doc_id: str, most: int, most_bytes: int) -> DataFrame:
    """``text`` and ``toxic`` of the labelled texts with the smallest hashes, each text once with its most frequent label.

    Labels are matched with ids and hashes alone. Texts are read again for the few that are chosen.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    hashed = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.xxhash64(body).alias("order"), F.octet_length(body).alias("size"))
    known = labels.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{label}`").cast("int").alias("toxic")).where("toxic is not null")
    counted = hashed.join(known, "doc").groupBy("order", "toxic").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), F.max("size").alias("size"))
    best = counted.groupBy("order").agg(F.max(F.struct("copies", "toxic", "doc", "size")).alias("best")).orderBy("order").limit(most)
    taken = F.sum("best.size").over(Window.orderBy("order"))  # a window over no more rows than the sample has
    chosen = best.withColumn("taken", taken).where(F.col("taken") <= most_bytes).select("order", "best.doc", "best.toxic")
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.xxhash64(body).alias("order"), body.alias("text"))
    return texts.join(F.broadcast(chosen), ["doc", "order"]).dropDuplicates(["order"]).orderBy("order").select("text", "toxic")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    doc_id: str = "doc_id",
    sample: int = 12_000,
    sample_bytes: int = 50_000_000,
) -> ToxicityModel:
    """Fit on labelled texts: ``sample`` of them and ``sample_bytes`` at most, chosen by the hash of their text.

    ``labels`` has the documents' ids and labels. Null texts count as empty; rows without an id or a label are left out.
    """
    chosen = labelled_sample(docs, labels, text, label, doc_id, sample, sample_bytes).collect()
    if not chosen:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    return fit([r["text"].encode() for r in chosen], np.array([r["toxic"] for r in chosen], np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Each row with ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read; null and empty texts get the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or b"") for t in texts], dtype="float64")

    scored = docs.select(packed(docs), score(docs[f"`{text}`"].cast("binary")).alias("found"))
    return unpacked(scored, score=F.col("found"), predicted=(F.col("found") >= threshold).cast("int"))
