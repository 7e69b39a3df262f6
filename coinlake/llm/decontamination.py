"""Find benchmark passages in training documents and cut them out."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.fm_index import FMIndex
from coinlake.llm.frames import packed, stored, unpacked

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: About how much of a benchmark's text is searched for at a time; every executor gets that part.
BENCHMARK_BYTES = 8_000_000
#: Windows of one item that stay together; a longer item can be in several parts.
PIECE_WINDOWS = 50_000


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def pieces_of(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Items as pieces that overlap, so that each window lies whole in one of them."""
    for batch in batches:
        for item, text in zip(batch["item"], batch["text"]):
            words = words_of(text)
            starts = range(0, max(1, len(words) - length + 1) if words else 0, PIECE_WINDOWS)
            yield pd.DataFrame({"item": item, "text": [b" ".join(words[at : at + PIECE_WINDOWS + length - 1]) for at in starts]})


@dataclass(frozen=True)
class Phrases:
    """All distinct windows of a benchmark's items, as rows of word numbers from 1.

    The items of window ``w`` are ``names[i]`` for ``i`` in ``owners[firsts[w] : firsts[w + 1]]``.
    """

    words: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    names: list[str]
    owners: np.ndarray
    firsts: np.ndarray

    @staticmethod
    def of(items: list[tuple[str, bytes | None]], length: int) -> Phrases:
        words: dict[bytes, int] = {}
        numbers: dict[str, int] = {}
        texts, owners = [np.zeros(0, np.int32)], []
        for item, text in items:
            ids = np.fromiter((words.setdefault(w, len(words) + 1) for w in words_of(text)), np.int32)
            if len(ids):
                texts.append(np.pad(ids, (0, max(0, length - len(ids)))))
                owners.append(numbers.setdefault(item, len(numbers)))
        sizes = np.array([len(t) for t in texts[1:]], np.int64)
        counts = sizes - length + 1
        starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        windows, which = np.zeros((0, length), np.int32), np.zeros(0, np.int64)
        if len(starts):
            every = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts), length)[starts]
            windows, which = np.unique(every, axis=0, return_inverse=True)
        pairs = np.unique(which.reshape(-1) << 32 | np.repeat(np.array(owners, np.int64), counts))
        firsts = np.searchsorted(pairs >> 32, np.arange(len(windows) + 1))
        return Phrases(words, windows, (windows > 0).sum(axis=1), list(numbers), (pairs & 0xFFFFFFFF).astype(np.int32), firsts)

    def items(self, window: int) -> list[str]:
        return [self.names[i] for i in self.owners[self.firsts[window] : self.firsts[window + 1]].tolist()]


def add_span(spans: list[int], start: int, end: int) -> None:
    """Append a range to those that start no later, or widen the last one."""
    if spans and start <= spans[-1] & 0xFFFFFFFF:
        spans[-1] = spans[-1] >> 32 << 32 | max(end, spans[-1] & 0xFFFFFFFF)
    else:
        spans.append(start << 32 | end)


def search_shard(texts: pd.Series, phrases: Phrases) -> pd.DataFrame:
    """Index the words of one batch of documents and search it for all phrases.

    Only runs of benchmark words that are long enough to hold a phrase enter the index.
    """
    known = phrases.words.get
    docs = [np.fromiter((known(w, 0) for w in words_of(t)), np.int64) for t in texts]
    sizes = np.array([len(d) for d in docs], np.int64)
    spans: list[list[int]] = [[] for _ in docs]
    items: list[set[str]] = [set() for _ in docs]
    if len(phrases.lengths) and sizes.sum():
        # A zero after each document keeps phrases from crossing into the next.
        text = np.concatenate([x for d in docs for x in (d, [0])])
        begins = np.cumsum(sizes + 1) - sizes - 1
        edge = np.flatnonzero(np.diff((text > 0).astype(np.int8), prepend=0, append=0))
        starts, ends = edge[::2], edge[1::2]
        enough = ends - starts >= phrases.lengths.min()
        starts, ends = starts[enough], ends[enough]
        if len(starts):
            runs = ends - starts + 1
            places = np.repeat(starts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
            index = FMIndex(text[places] + 1)
            low, high = index.search(np.where(phrases.windows > 0, phrases.windows + 1, 0), phrases.lengths)
            found = np.flatnonzero(high > low)
            counts = (high - low)[found]
            which = np.repeat(found, counts)
            rows = np.repeat(low[found] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            at = places[index.locate(rows)]
            doc = np.searchsorted(begins, at, "right") - 1
            order = np.argsort(at)
            for d, window, start in zip(doc[order].tolist(), which[order].tolist(), (at - begins[doc])[order].tolist()):
                add_span(spans[d], start, start + int(phrases.lengths[window]))
                items[d].update(phrases.items(window))
    return pd.DataFrame({"n_words": sizes, "spans": spans, "items": [sorted(i) for i in items]})


def merge_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """How many words each text has, and the spans of all parts as ranges that don't touch."""
    merged: list[list[int]] = [[] for _ in texts]
    for own, found in zip(merged, spans):
        for s in sorted(map(int, found if found is not None else ())):
            add_span(own, s >> 32, s & 0xFFFFFFFF)
    return pd.DataFrame({"n_words": [len(words_of(t)) for t in texts], "spans": merged, "clean": cut_spans(texts, merged)})


def cut_spans(texts: pd.Series, spans: Iterable[list[int]]) -> list[str | None]:
    """The texts without the words that the spans cover and what stands between them; None for texts without spans."""
    out: list[str | None] = []
    for text, own in zip(texts, spans):
        if not len(own):
            out.append(None)
        else:
            words = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for s in own:
                kept.append(text[at : words[int(s) >> 32][0]])
                at = words[(int(s) & 0xFFFFFFFF) - 1][1]
            out.append(b"".join([*kept, text[at:]]).decode("utf-8", "replace"))
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
) -> DataFrame:
    """Each row with ``n_words``, ``hit_spans``, ``n_hit``, ``hit_items`` and ``clean_text``.

    A word is hit if it lies in ``length`` consecutive words that an item also has; an item with
    fewer words counts as one such window. Words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. ``hit_spans`` are merged ranges of word positions (end
    exclusive), and ``clean_text`` is the text without them.

    Each batch of documents gets an FM-index of its own, so nothing is shuffled. Null texts and
    items have no words; items without an id count as the item ``""``. An empty benchmark hits nothing.
    A benchmark above ``BENCHMARK_BYTES`` is searched for in parts, each in the whole texts, and what
    the parts find is merged for each text.
    """
    entries = benchmark.select(
        F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{item_text}`").cast("binary").alias("text")
    )
    size = entries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // BENCHMARK_BYTES) or 1
    pieces = entries.mapInPandas(lambda b: pieces_of(b, length), "item string, text binary")

    body = F.col(f"`{text}`")

    def search(part: int) -> Column:
        own = pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of([(r["item"], bytes(r["text"])) for r in own], length))

        # The same function cuts the texts, so that a task needs no second Python worker for it.
        @F.pandas_udf("n_words long, spans array<long>, items array<string>, clean string")
        def found(texts: pd.Series) -> pd.DataFrame:
            hits = search_shard(texts, phrases.value)
            return hits.assign(clean=cut_spans(texts, hits["spans"]) if parts == 1 else None)

        return found(body.cast("binary"))

    if parts == 1:
        found = docs.select(packed(docs), body.alias("body"), search(0).alias("found"))
    else:
        # Equal texts have equal hits, so a text's hash is enough to bring its parts together.
        same = F.sha2(body.cast("binary"), 256).alias("same")
        hits = reduce(DataFrame.unionByName, [docs.select(same, F.lit(p).alias("part"), search(p).alias("found")) for p in range(parts)])
        once = hits.where(F.size("found.spans") > 0).groupBy("same", "part").agg(F.first("found").alias("found"))
        of_text = once.groupBy("same").agg(
            F.flatten(F.collect_list("found.spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")
        )
        merge = F.pandas_udf(merge_spans, "n_words long, spans array<long>, clean string")
        joined = docs.select(packed(docs), body.alias("body"), same).join(stored(of_text, "benchmark_hits"), "same", "left")
        merged = joined.withColumn("merged", merge(F.col("body").cast("binary"), "spans"))
        items = F.coalesce("items", F.array().cast("array<string>")).alias("items")
        found = merged.select("row", "body", F.struct("merged.n_words", "merged.spans", items, "merged.clean").alias("found"))
    start, end = lambda s: F.shiftright(s, 32), lambda s: s.bitwiseAND(F.lit(0xFFFFFFFF))
    return unpacked(
        found,
        n_words=F.col("found.n_words"),
        hit_spans=F.transform("found.spans", lambda s: F.struct(start(s).cast("int").alias("start"), end(s).cast("int").alias("end"))),
        n_hit=F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + end(s) - start(s)),
        hit_items=F.col("found.items"),
        clean_text=F.when(F.size("found.spans") > 0, F.col("found.clean")).otherwise(F.col("body")),
    )
