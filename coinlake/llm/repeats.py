"""Find passages that occur in several documents.

A document is a sequence of units (words or bytes); a window is a fixed number of
consecutive units. Every window has an anchor: the smallest hash among the shorter
grams inside it. Equal windows have equal anchors, so a window occurs at most as
often as its anchor.

1. Each partition sketches its anchors as sorted counter numbers. The partitions'
   sketches are added up to one count-min sketch of fixed size, and only the bits of
   counters above one are sent to the executors.
2. Runs of windows whose anchors look repeated become segments. Nothing else of a
   document is looked at again. As a sketch never counts too low, no repeated window
   is lost; what it counts too high is sorted out by the exact steps that follow.
3. Equal segments are grouped. All but the first document's lose the whole segment, so
   a passage that a third of all documents share costs one row for each of them.
4. Distinct segments are sketched again. Only windows that may occur in several of them
   go on to the exact comparison.
5. Windows with one anchor are compared in one task. Many different segments can share an
   anchor, as the edges of a common passage reach into each document's own text; windows
   of such frequent anchors are grouped one by one instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import keyed, stored, whole_groups

#: Most counters of a sketch, as a power of two: 128 MB of bits on each executor. Smaller inputs get
#: about eight for each anchor; larger ones send more windows than needed to the exact steps.
SKETCH_BITS = 30
BLOCK_BITS = 22
FLUSH = 4_000_000
#: Bytes of text that are hashed in one go.
PART_BYTES = 1_000_000
#: One of so many anchors ends a segment.
CUT_EVERY = 32
#: Runs of windows that are compared together; the runs of one anchor are never split.
CHUNK_ROWS = 30_000
#: Most runs of one anchor that one task compares.
MOST_RUNS = 5_000
PRIME = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(units: np.ndarray, k: int, base: int = PRIME) -> np.ndarray:
    """Polynomial hash of every run of ``k`` units, from runs of doubling length."""
    n = len(units) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, size, runs = None, 0, 1, units
    while True:
        if k & size:
            part = runs[done : done + n]
            out = part if out is None else out * np.uint64(pow(base, size, 2**64)) + part
            done += size
        if size * 2 > k:
            return out
        runs = runs[:-size] * np.uint64(pow(base, size, 2**64)) + runs[size:]
        size *= 2


def window_keys(units: np.ndarray, length: int) -> np.ndarray:
    """128 bits for every run of ``length`` units, as two columns."""
    return np.stack([gram_hashes(units, length, base) for base in (PRIME, SECOND_BASE)], axis=1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n, size, out = len(values) - width + 1, 1, values
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:n], out[width - size : width - size + n])


@dataclass(frozen=True)
class Windows:
    """How to read a document: its units, the window's length and the gram's length.

    ``units`` turns the UTF-8 text into one 64-bit hash a unit. ``content`` gives what stands for
    units ``first`` to ``last`` (exclusive) from then on, and ``content_units`` its hashes.
    ``compared`` gives from that the bytes by which windows ``first`` to ``last`` are compared.
    """

    length: int
    gram: int
    units: Callable[[bytes], np.ndarray]
    content: Callable[[bytes, np.ndarray, int, int], bytes]
    content_units: Callable[[bytes], np.ndarray]
    compared: Callable[[bytes, int, int], bytes]
    compared_size: Callable[[np.ndarray], np.ndarray]  # windows from the length of what is compared

    def anchors(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of windows with one anchor: the first window of each run, and its anchor."""
        grams = mix(gram_hashes(units, self.gram))
        lowest = sliding_min(grams, self.length - self.gram + 1)
        if not len(lowest):
            return np.zeros(0, np.int64), lowest
        starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        return starts, lowest[starts]

    def runs(self, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for many contents at once: of each run its content, first and last window (exclusive), and anchor.

        Every content holds at least one window.
        """
        joined = b"".join(contents)
        units = self.content_units(joined)
        sizes = np.fromiter(map(len, contents), np.int64) // (len(joined) // len(units))
        row = np.repeat(np.arange(len(contents)), sizes)
        place = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lowest = sliding_min(mix(gram_hashes(units, self.gram)), self.length - self.gram + 1)
        whole = np.flatnonzero((place + self.length <= sizes[row])[: len(lowest)])
        row, place, lowest = row[whole], place[whole], lowest[whole]
        starts = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (lowest[1:] != lowest[:-1]))))
        first = place[starts]
        return row[starts], first, first + np.diff(np.append(starts, len(row))), lowest[starts]


def parts_of(batch: pd.DataFrame, column: str) -> Iterator[pd.DataFrame]:
    """Cut a batch where the bytes in ``column`` add up to about PART_BYTES."""
    sizes = np.array([len(x or b"") for x in batch[column]], np.int64)
    part = np.cumsum(sizes) // PART_BYTES
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield batch.iloc[a:b]


def counters_of(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two counters for each anchor, one in either half of the sketch."""
    x, half = mix(anchors ^ np.uint64(PRIME)), np.uint64(1 << (bits - 1))
    low = half - np.uint64(1)
    return (x & low).astype(np.uint32), ((x >> np.uint64(32)) & low | half).astype(np.uint32)


def partition_sketch(
    batches: Iterator[pd.DataFrame], anchors: Callable[[list[bytes]], np.ndarray], bits: int
) -> Iterator[pd.DataFrame]:
    held: list[np.ndarray] = []
    block_bits = min(BLOCK_BITS, bits)

    def flush() -> pd.DataFrame:
        cells = np.sort(np.concatenate(held))
        edges = np.arange((1 << (bits - block_bits)) + 1, dtype=np.uint64) << np.uint64(block_bits)
        cuts = np.searchsorted(cells, edges)
        rows = []
        for block in np.flatnonzero(cuts[1:] > cuts[:-1]):
            own = cells[cuts[block] : cuts[block + 1]] - np.uint32(edges[block])
            steps = np.diff(own, prepend=np.uint32(0)).astype("<u4")
            # Bytes of equal weight side by side: the upper ones are zeros and compress away.
            rows.append((int(block), steps.view(np.uint8).reshape(-1, 4).T.tobytes()))
        held.clear()
        return pd.DataFrame(rows, columns=["block", "cells"])

    for batch in batches:
        for part in parts_of(batch, "text"):
            texts = [text for text in part["text"] if text]
            if texts:
                held.extend(counters_of(anchors(texts), bits))
                if sum(map(len, held)) > FLUSH:
                    yield flush()
    if held:
        yield flush()


def merged_sketch(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Add up the partitions' sketches; counters stop above MOST_RUNS, as more makes no difference."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch["block"], batch["cells"]):
            steps = np.frombuffer(cells, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            own = np.cumsum(steps, dtype=np.int64)
            count = counts.setdefault(int(block), np.zeros(1 << min(BLOCK_BITS, bits), np.uint16))
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            hit, times = own[starts], np.diff(np.append(starts, len(own)))
            count[hit] = np.minimum(count[hit] + times, MOST_RUNS + 1)
    for block, count in counts.items():
        repeated, frequent = np.packbits(count > 1, bitorder="little"), np.flatnonzero(count > MOST_RUNS).astype("<u4")
        yield pd.DataFrame({"block": [block], "repeated": [repeated.tobytes()], "frequent": [frequent.tobytes()]})


@dataclass(frozen=True)
class Sketch:
    """Counters that were hit more than once, as bits, and more than MOST_RUNS times, as sorted numbers."""

    repeated: np.ndarray
    frequent: np.ndarray

    def counters(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return counters_of(anchors, (len(self.repeated) * 8).bit_length() - 1)

    def looks_repeated(self, anchors: np.ndarray) -> np.ndarray:
        seen = np.ones(len(anchors), bool)
        for cells in self.counters(anchors):
            seen &= (self.repeated[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return seen

    def looks_frequent(self, anchors: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(anchors), bool)
        one, other = self.counters(anchors)
        return np.isin(one, self.frequent) & np.isin(other, self.frequent)


def repeated_anchors(texts: DataFrame, anchors: Callable[[list[bytes]], np.ndarray], most_bits: int) -> Broadcast:
    """The merged sketch of all anchors; ``texts`` has the binary column text.

    The driver gets 2 ** ``most_bits`` bits at most, and two numbers for each frequent anchor.
    """
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(most_bits, max(16, (total * 5 // 8).bit_length()))
    size = 1 << min(BLOCK_BITS, bits)
    merged = (
        texts.select("text")
        .mapInPandas(lambda b: partition_sketch(b, anchors, bits), "block int, cells binary")
        .repartition(32, "block")
        .mapInPandas(lambda b: merged_sketch(b, bits), "block int, repeated binary, frequent binary")
    )
    flags = np.zeros((1 << bits) // 8, np.uint8)
    often = [np.zeros(0, np.uint32)]
    for block, repeated, frequent in merged.collect():
        flags[block * size // 8 : (block + 1) * size // 8] = np.frombuffer(repeated, np.uint8)
        often.append(np.frombuffer(frequent, "<u4") + np.uint32(block * size))
    return texts.sparkSession.sparkContext.broadcast(Sketch(flags, np.sort(np.concatenate(often))))


def segments(batches: Iterator[pd.DataFrame], windows: Windows, sketch: Broadcast) -> Iterator[pd.DataFrame]:
    names = ["doc", "key", "start", "n", "segment", "content"]
    for batch in batches:
        rows = []
        for doc, key, text in zip(batch["doc"], batch["key"], batch["text"]):
            units = windows.units(text) if text else ()
            if len(units) < windows.length:
                continue
            starts, anchors = windows.anchors(units)
            seen = np.append(sketch.value.looks_repeated(anchors), False)
            edges = np.append(starts, len(units) - windows.length + 1)
            # Long segments are cut where an anchor's hash says so: near copies then share most pieces.
            # The outermost anchors reach into what surrounds a passage, so they stand apart too.
            before = np.append(False, seen[:-1])
            begins, ends = seen & ~before, before & ~seen
            cut = np.append(anchors % np.uint64(CUT_EVERY) == 0, False) | begins | ends
            cut[1:] |= begins[:-1]
            cut[:-1] |= ends[1:]
            cuts = np.flatnonzero(cut)
            for first, last in zip(edges[cuts[:-1][seen[cuts[:-1]]]].tolist(), edges[cuts[1:][seen[cuts[:-1]]]].tolist()):
                content = windows.content(text, units, first, last + windows.length - 1)
                rows.append((doc, key, first, last - first, xxhash.xxh3_128_digest(content), content))
            if len(rows) > 5000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)


def around_anchors(batches: Iterator[pd.DataFrame], windows: Windows, sketch: Broadcast) -> Iterator[pd.DataFrame]:
    """Each run of windows with one anchor that may be repeated, as the bytes by which they are compared.

    Frequent anchors are left to ``around_frequent_anchors``.
    """
    for batch in batches:
        for part in parts_of(batch, "content"):
            contents = part["content"].tolist()
            row, first, last, anchors = windows.runs(contents)
            seen = sketch.value.looks_repeated(anchors) & ~sketch.value.looks_frequent(anchors)
            row, first, last = row[seen], first[seen], last[seen]
            own = part.iloc[row]
            yield pd.DataFrame({
                "anchor": (anchors[seen] & np.uint64(0x7FFFFFFF)).astype(np.int32),
                "doc": own["doc"].to_numpy(),
                "key": own["key"].to_numpy(),
                "start": (own["start"].to_numpy() + first).astype(np.int32),
                "context": [windows.compared(contents[r], a, b) for r, a, b in zip(row.tolist(), first.tolist(), last.tolist())],
            })


def around_frequent_anchors(batches: Iterator[pd.DataFrame], windows: Windows, sketch: Broadcast) -> Iterator[pd.DataFrame]:
    """Each single window with a frequent anchor, as its key of 128 bits."""
    for batch in batches:
        for part in parts_of(batch, "content"):
            contents = part["content"].tolist()
            row, first, last, anchors = windows.runs(contents)
            seen = sketch.value.looks_frequent(anchors)
            if not seen.any():
                continue
            row, first, count = row[seen], first[seen], (last - first)[seen]
            joined = b"".join(contents)
            units = windows.content_units(joined)
            sizes = np.fromiter(map(len, contents), np.int64) // (len(joined) // len(units))
            within = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            row = np.repeat(row, count)
            keys = window_keys(units, windows.length)[(np.cumsum(sizes) - sizes)[row] + within].view(np.int64)
            yield pd.DataFrame({
                "high": keys[:, 0],
                "low": keys[:, 1],
                "doc": part["doc"].to_numpy()[row],
                "key": part["key"].to_numpy()[row],
                "start": (part["start"].to_numpy()[row] + within).astype(np.int32),
            })


def lost_spans(chunk: pd.DataFrame, row: np.ndarray, within: np.ndarray, group: np.ndarray, length: int) -> pd.DataFrame:
    """Runs of windows that a smaller doc has too.

    For each window: its row of the chunk, its place there, and the number of its group of equal
    windows; the windows are sorted by group.
    """
    docs = chunk["doc"].to_numpy(np.int64)[row]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    owner = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs)))) if len(docs) else docs
    lost = np.flatnonzero(owner < docs)
    lost = lost[np.lexsort((within[lost], row[lost]))]
    row, within = row[lost], within[lost]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 1))
    last = np.append(new[1:], len(lost))[: len(new)] - 1
    start = chunk["start"].to_numpy(np.int64)[row[new]]
    return pd.DataFrame({
        "doc": chunk["doc"].to_numpy(np.int64)[row[new]],
        "key": chunk["key"].to_numpy(np.int64)[row[new]],
        "span": (start + within[new]) << 32 | (start + within[last] + length),
    })


def span(start, end):
    """A range of units as one long, so that Arrow moves plain numbers."""
    return F.shiftleft(start.cast("long"), 32).bitwiseOR(end.cast("long"))


def frequent_spans(segments: DataFrame, windows: Windows, sketch: Broadcast) -> DataFrame:
    """Windows with a frequent anchor that a smaller doc has too.

    The smallest doc of each window is found before the shuffle in part. Both sides of the join
    are stored, so that Spark can split a window that very many documents have.
    """
    single = stored(
        segments.mapInPandas(lambda b: around_frequent_anchors(b, windows, sketch), "high long, low long, doc long, key long, start int"),
        "frequent_windows",
    )
    owners = single.groupBy("high", "low").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    lost = single.join(stored(owners.drop("last"), "window_owners"), ["high", "low"]).where("doc > owner")
    return lost.select("doc", "key", span(F.col("start"), F.col("start") + windows.length).alias("span"))


def repeated_spans(
    docs: DataFrame, text: str, doc_id: str, windows: Windows, owned_earlier: Callable[[pd.DataFrame], pd.DataFrame], bits: int
) -> DataFrame:
    """Per row key, the ranges of units covered by windows that a smaller doc_id has too.

    Equal windows share an anchor, so runs of windows are dealt out by their anchor's hash.
    ``owned_earlier`` compares the windows of some anchors exactly (see ``lost_spans``).
    """
    texts = keyed(docs, text, doc_id).select("doc", "key", F.col(f"row.`{text}`").cast("binary").alias("text"))
    sketch = repeated_anchors(texts, lambda own: np.concatenate([windows.anchors(windows.units(t))[1] for t in own]), bits)
    found = stored(
        texts.mapInPandas(
            lambda b: segments(b, windows, sketch),
            "doc long, key long, start int, n int, segment binary, content binary",
        ),
        "segments",
    )
    sketch.destroy()
    firsts = found.groupBy("segment").agg(F.min("doc").alias("first"))
    content = F.when(F.col("doc") == F.col("first"), F.col("content")).alias("content")
    placed = stored(found.join(firsts, "segment").select("doc", "key", "start", "n", content), "placed_segments")
    later = placed.where("content is null").select(
        "doc", "key", span(F.col("start"), F.col("start") + F.col("n") + windows.length - 1).alias("span")
    )
    first = placed.where("content is not null").select("doc", "key", "start", "content")
    again = repeated_anchors(first.select(F.col("content").alias("text")), lambda own: windows.runs(own)[3], bits)
    contexts = first.mapInPandas(
        lambda b: around_anchors(b, windows, again), "anchor int, doc long, key long, start int, context binary"
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in whole_groups(batches, "anchor", CHUNK_ROWS):
            # Of equal texts only the first document's is compared further; the others lose theirs.
            owner = chunk.groupby("context", sort=False)["doc"].transform("min")
            later = chunk[chunk["doc"] > owner]
            count = windows.compared_size(later["context"].str.len().to_numpy(np.int64))
            start = later["start"].to_numpy(np.int64)
            yield pd.DataFrame({"doc": later["doc"], "key": later["key"], "span": start << 32 | (start + count + windows.length - 1)})
            first = chunk[chunk["doc"] == owner]
            several = first.groupby("anchor", sort=False)["context"].transform("nunique") > 1
            if several.any():
                yield owned_earlier(first[several])

    earlier = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compared, "doc long, key long, span long")
    if len(again.value.frequent):
        earlier = earlier.unionByName(frequent_spans(first, windows, again))
    return later.unionByName(earlier).groupBy("doc", "key").agg(F.collect_list("span").alias("spans"))


def covered(spans, n: int) -> np.ndarray:
    """Which of ``n`` units the spans cover."""
    steps = np.zeros(n + 1, np.int64)
    spans = np.asarray(spans, np.int64)
    np.add.at(steps, spans >> 32, 1)
    np.add.at(steps, spans & 0xFFFFFFFF, -1)
    return np.cumsum(steps[:n]) > 0
