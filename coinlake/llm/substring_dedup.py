"""Remove passages of consecutive words that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import keyed, unpacked
from coinlake.llm.repeats import SKETCH_BITS, Windows, covered, lost_spans, repeated_spans, window_keys


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word; space and the control characters 9 to 13 part words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def word_windows(length: int) -> Windows:
    def keys(content: bytes, first: int, last: int) -> bytes:
        return window_keys(np.frombuffer(content, np.uint64)[first : last + length - 1], length).tobytes()

    return Windows(
        length,
        (length + 1) // 2,
        units=word_hashes,
        content=lambda _, units, first, last: units[first:last].tobytes(),
        content_units=lambda content: np.frombuffer(content, np.uint64),
        compared=keys,
        compared_size=lambda size: size // 16,
    )


def same_words_earlier(chunk: pd.DataFrame, length: int) -> pd.DataFrame:
    """Group the windows of the chunk by their 128-bit keys."""
    keys = np.frombuffer(b"".join(chunk["context"]), np.uint64).reshape(-1, 2)
    counts = chunk["context"].str.len().to_numpy(np.int64) // 16
    row = np.repeat(np.arange(len(chunk)), counts)
    within = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    group = np.cumsum(np.concatenate(([False], (ordered[1:] != ordered[:-1]).any(axis=1))))
    return lost_spans(chunk, row[order], within[order], group, length)


def cut_words(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        words = text.split() if text else []
        n = len(words)
        if own is not None and len(own):
            words = [w for w, gone in zip(words, covered(own, n).tolist()) if not gone]
        rows.append((b" ".join(words).decode("utf-8", "replace"), n, n - len(words)))
    return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 13, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Each row with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``length`` words that covers it also starts in a document with a
    smaller id; windows are judged on the input. A count-min sketch over all partitions finds
    the windows that may be repeated, and only these are grouped exactly (see ``repeats``).

    Null text has no words, and texts shorter than a window stay whole; their kept text is the
    words joined by one space. Rows without an id come after all others. Rows that share an id
    don't take words from each other. An empty table gives an empty result.
    """

    windows = word_windows(length)
    spans = repeated_spans(docs, text, doc_id, windows, lambda chunk: same_words_earlier(chunk, length), sketch_bits)
    cut = F.pandas_udf(cut_words, "kept string, n_words long, n_removed long")
    body = F.col(f"row.`{text}`").cast("binary")
    done = keyed(docs, text, doc_id).join(spans, ["doc", "key"], "left").withColumn("cut", cut(body, "spans"))
    return unpacked(done, kept_text=F.col("cut.kept"), n_words=F.col("cut.n_words"), n_removed=F.col("cut.n_removed"))
