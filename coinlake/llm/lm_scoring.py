"""How likely a language model finds each text.

The words of all training texts are counted. The most frequent become units of a log-bilinear
model; other words share a unit with those that end alike, and within it count by their frequency,
with one count more for each word and for words never seen. So the model covers every word, and
its size doesn't depend on the corpus. Each task fits the model on the texts that it reads, and the
fitted models are averaged.

Counts of frequent words are sent to all tasks. Each text's other words are looked up in the table
of all counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import stored
from coinlake.llm.log_bilinear import LogBilinear, Trainer
from coinlake.llm.repeats import mix
from coinlake.llm.word_hashes import letter_table, text_groups, words_of_texts

#: Words are parted by the six white-space characters of ASCII.
TABLE = letter_table(lambda b: b == 32 or 9 <= b <= 13)
ENDINGS = 255
#: Most words whose counts are sent to every task, 14 bytes each.
LEXICON = 400_000
#: Words that are counted together before the counts leave a task.
FLUSH = 4_000_000


@dataclass
class TextModel:
    """What training learned: counts, and the model that predicts units from those before them."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    units: np.ndarray  # the unit of each
    short: int  # so many words have a unit of their own; the units of endings follow, then that of a text's end
    tokens: int
    texts: int
    distinct: int
    shared: np.ndarray  # for each unit: counts of the words that share it, one for each of them, and one more
    frequency: np.ndarray
    model: LogBilinear

    @property
    def end(self) -> int:
        return self.short + ENDINGS

    def read(self, texts: list[bytes]) -> "Sequence":
        return Sequence(self, texts)


def ending_of(last_bytes: np.ndarray) -> np.ndarray:
    return (mix(last_bytes.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)


class Sequence:
    """Several texts as one row of units, with ``reach`` places before each and its end after it."""

    def __init__(self, known: TextModel, texts: list[bytes]):
        self.words, self.text, endings = words_of_texts(texts, TABLE)
        at = np.minimum(np.searchsorted(known.words, self.words), max(len(known.words) - 1, 0))
        self.frequent = known.words[at] == self.words if len(known.words) else np.zeros(len(self.words), bool)
        self.counts = np.where(self.frequent, known.counts[at], 0) if len(known.words) else np.zeros(len(self.words), np.int64)
        units = ending_of(endings) + known.short
        self.units = np.where(self.frequent, known.units[at], units) if len(known.words) else units
        self.reach = len(known.model.scales)
        numbers = np.arange(len(texts))
        self.sizes = np.bincount(self.text, minlength=len(texts))
        places = np.arange(len(self.words)) + self.text * (self.reach + 1) + self.reach
        ends = np.cumsum(self.sizes) + numbers * (self.reach + 1) + self.reach
        self.row = np.full(len(self.words) + len(texts) * (self.reach + 1), known.end + 1, np.uint16)
        self.row[places], self.row[ends] = self.units, known.end
        self.places = np.concatenate([places, ends])  # first all words, then all ends

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The units before each place, nearest first, and the unit there."""
        return np.stack([self.row[self.places - i] for i in range(1, self.reach + 1)]), self.row[self.places]


def count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of each ending with their counts, and the number of texts as the count of no word."""
    held, size, texts = [], 0, 0

    def counted() -> pd.DataFrame:
        words, endings = (np.concatenate(part) for part in zip(*held))
        every, first, counts = np.unique(words, return_index=True, return_counts=True)
        return pd.DataFrame({"word": every.view(np.int64), "ending": ending_of(endings[first]), "n": counts})

    for batch in batches:
        for group in text_groups(batch["text"]):
            words, _, endings = words_of_texts(group, TABLE)
            held.append((words, endings))
            size, texts = size + len(words), texts + len(group)
            if size >= FLUSH:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()
    yield pd.DataFrame({"word": [0], "ending": [-1], "n": [texts]})


def learn(batches: Iterable[pd.DataFrame], known: TextModel, rate: float) -> Iterator[pd.DataFrame]:
    """The model as fitted on a task's texts, one row for each number in it."""
    trainer = Trainer(known.model, known.frequency, TaskContext.get().partitionId(), rate)
    for batch in batches:
        for group in text_groups(batch["text"]):
            trainer.learn(*known.read(group).pairs())
    if trainer.seen:
        values = trainer.model.flat()
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values.astype(np.float64), "weight": float(trainer.seen)})


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words of the highest levels of frequency, as many levels as hold no more than ``most`` words.

    A level spans about one percent, so there are few thousand at any size, and no task sorts all words.
    """
    level = F.floor(F.log("n") * 100)
    held, lowest = 0, None
    for at, count in sorted(words.groupBy(level).count().collect(), reverse=True):
        held += count
        if held > most:
            break
        lowest = at
    return words.where(F.lit(False) if lowest is None else level >= lowest)


def train_text_model(
    docs: DataFrame, text: str = "text", units: int = 768, width: int = 16, reach: int = 5, rate: float = 0.05
) -> tuple[TextModel, DataFrame]:
    """Learn from every text of ``docs``, whole; returns the model and the table of all words' counts.

    Null texts count as empty: a text's end is a token too. ``units`` words have a unit of their own.
    ``reach`` words before a word are used to predict it. Nothing to learn from gives a model in which
    every word is as likely as any other.
    """
    bodies = docs.select(F.col(f"`{text}`").cast("binary").alias("text"))
    counted = bodies.mapInPandas(count_words, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))
    counts = stored(counted, "word_counts")
    words = counts.where("ending >= 0")
    texts = counts.where("ending < 0").agg(F.sum("n")).first()[0] or 0
    top = most_frequent(words, LEXICON).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own = min(units, len(top))
    end, total = own + ENDINGS, own + ENDINGS + 1
    of_endings = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    seen, kinds = np.zeros(total), np.zeros(total)
    seen[own + of_endings["ending"]], kinds[own + of_endings["ending"]] = of_endings["n"], of_endings["words"]
    tokens, distinct = int(seen.sum()) + texts, int(kinds.sum()) + (texts > 0)
    head = top.iloc[:own]
    np.subtract.at(seen, own + head["ending"].to_numpy(int), head["n"].to_numpy())
    np.subtract.at(kinds, own + head["ending"].to_numpy(int), 1)
    shared = seen + kinds + 1
    seen[:own], seen[end] = head["n"], texts
    frequency = (seen + 1) / (seen + 1).sum()
    unit = np.where(np.arange(len(top)) < own, np.arange(len(top)), own + top["ending"].to_numpy(int))
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = LogBilinear.new(frequency, width, reach)
    known = TextModel(hashes[order], top["n"].to_numpy(np.int64)[order], unit[order], own, tokens, texts, distinct, shared, frequency, model)
    shared_model = docs.sparkSession.sparkContext.broadcast(known)
    fitted = bodies.mapInPandas(lambda b: learn(b, shared_model.value, rate), "place int, value double, weight double")
    mean = fitted.groupBy("place").agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).toPandas()
    if len(mean):
        known.model = model.with_flat(mean.sort_values("place")["value"].to_numpy())
    return known, words.select("word", "n")


SCORED = "n_tokens long, n_known long, base double, score double, rare array<struct<word: long, times: int>>"


def score_group(known: TextModel, texts: list[bytes]) -> pd.DataFrame:
    """For each text what the model alone tells, and its words that are not in the lexicon."""
    read = known.read(texts)
    n, words = len(texts), len(read.words)
    logs = known.model.log_probabilities(*read.pairs()) / np.log(10)
    alike = read.units >= known.short
    logs[:words] -= np.where(alike, np.log10(known.shared[read.units]), 0)
    counted = np.log10(read.counts + 1)
    logs[:words] += np.where(alike, counted, 0)
    tokens = read.sizes + 1
    base = np.bincount(read.text, counted, n) + np.log10(known.texts + 1) - tokens * np.log10(known.tokens + known.distinct + 1)
    rare = np.flatnonzero(~read.frequent)
    rare = rare[np.lexsort((read.words[rare], read.text[rare]))]
    new = np.flatnonzero((np.diff(read.words[rare], prepend=np.uint64(0)) != 0) | (np.diff(read.text[rare], prepend=-1) != 0))
    times = np.diff(np.append(new, len(rare)))
    cuts = np.searchsorted(read.text[rare[new]], np.arange(n + 1))
    pairs = list(zip(read.words[rare[new]].view(np.int64).tolist(), times.tolist()))
    return pd.DataFrame({
        "n_tokens": tokens,
        "n_known": np.bincount(read.text, read.frequent, n).astype(np.int64) + (known.texts > 0),
        "base": base,
        "score": np.bincount(read.text, logs[:words], n) + logs[words:],
        "rare": [[{"word": w, "times": t} for w, t in pairs[a:b]] for a, b in zip(cuts[:-1], cuts[1:])],
    })


def score_texts(docs: DataFrame, known: TextModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Each row without its text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the base-10 logarithm of the text's probability in the model; ``base_score`` is that
    by the frequency of its words alone. Tokens are words, with A-Z in lower case, and the text's end.
    Texts are read whole; null counts as empty. A new column replaces one of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c.lower() not in (*names, text.lower())]

    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([score_group(shared.value, group) for group in text_groups(texts)], ignore_index=True)

    others = F.struct(F.lit(True).alias("here"), *[F.col(f"`{c}`") for c in kept]).alias("others")
    # Stored once, so that a row keeps its number when tasks run again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), others, scored(F.col(f"`{text}`").cast("binary")).alias("found")), "text_scores")
    rare = rows.select("id", F.inline("found.rare")).join(counts, "word")
    times = F.col("times")
    looked_up = rare.groupBy("id").agg(F.sum(times * F.log10(F.col("n") + 1)).alias("more"), F.sum(times).alias("known"))
    found = rows.select("id", "others", F.col("found").dropFields("rare").alias("found")).join(looked_up, "id", "left")
    more = F.coalesce("more", F.lit(0.0))
    return found.select(
        *[F.col(f"others.`{c}`").alias(c) for c in kept],
        F.col("found.n_tokens").alias("n_tokens"),
        (F.col("found.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("found.base") + more).alias("base_score"),
        (F.col("found.score") + more).alias("score"),
    )
