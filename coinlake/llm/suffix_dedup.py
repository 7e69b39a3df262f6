"""Remove byte strings that an earlier document already has, by suffix sorting.

Windows that may be repeated are found first (see ``repeats``). Equal windows share an
anchor, so the text around each anchor is dealt out by the anchor's hash, and every
partition sorts the suffixes of its own text by the difference-cover method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import keyed, unpacked
from coinlake.llm.repeats import SKETCH_BITS, Windows, covered, lost_spans, mix, repeated_spans

BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_hashes(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def byte_windows(length: int) -> Windows:
    return Windows(
        length,
        (length + 1) // 2,
        units=byte_hashes,
        content=lambda text, _, first, last: text[first:last],
        content_units=byte_hashes,
        compared=lambda content, first, last: content[first : last + length - 1],
        compared_size=lambda size: size - length + 1,
    )


def names_of(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks from 1 of the tuples that the columns form, and how many differ."""
    names = columns[-1].astype(np.int64)
    for column in reversed(columns[:-1]):
        pairs = column.astype(np.int64) << 32 | names
        order = np.argsort(pairs)
        ordered = pairs[order]
        ranks = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        names = np.empty_like(ranks)
        names[order] = ranks
    return names, int(names.max(initial=0))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; symbols are integers from 1 to 2**31.

    Suffixes at positions 1 and 2 of every three are sorted by their first three symbols. While
    triples tie, their names form a shorter text that is sorted the same way. The rest are sorted
    by one symbol and the rank of the suffix after it, then merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate((text.astype(np.int64), np.zeros(3, np.int64)))
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((ones, twos))
    names, different = names_of(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(names) if different == len(sample) else suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]

    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(s[zeros] << 32 | rank[zeros + 1])]
    in_ones, in_twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted(s[in_ones] << 32 | rank[in_ones + 1], s[zeros] << 32 | rank[zeros + 1])
    both = np.concatenate((in_twos, zeros))
    triple, _ = names_of(s[both], s[both + 1], rank[both + 2])
    before += np.searchsorted(triple[: len(in_twos)], triple[len(in_twos) :])
    out = np.empty(len(ordered) + len(zeros), np.int64)
    places = before + np.arange(len(zeros))
    rest = np.ones(len(out), bool)
    rest[places] = False
    out[places], out[rest] = zeros, ordered
    return out[out < n]


def same_bytes_earlier(chunk: pd.DataFrame, length: int) -> pd.DataFrame:
    """Sort the suffixes of the chunk's texts and compare neighbours."""
    sizes = chunk["context"].str.len().to_numpy(np.int64)
    text = np.frombuffer(b"".join(chunk["context"]), np.uint8)
    row = np.repeat(np.arange(len(chunk)), sizes)
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = suffix_array(text.astype(np.int64) + 1)
    suffixes = suffixes[within[suffixes] + length <= sizes[row[suffixes]]]
    # Neighbours are equal windows if their first bytes agree, eight at a time.
    wide = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(8, np.uint8))), 8)
    eight = np.ascontiguousarray(wide).view("<u8").ravel()
    new = np.zeros(len(suffixes), bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        words = eight[suffixes + at]
        new[1:] |= words[1:] != words[:-1]
    return lost_spans(chunk, row[suffixes], within[suffixes], np.cumsum(new), length)


def cut_bytes(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        text = text or b""
        if own is None or not len(own):
            rows.append((text, len(text), 0, 0))
            continue
        gone = covered(own, len(text))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append((kept, len(text), len(text) - len(kept), runs))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 50, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Each row with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    A byte of the UTF-8 text goes if a string of ``length`` bytes (8 at least) that covers it also
    starts in a document with a smaller id; strings are judged on the input and never cross
    documents. What is left may begin or end inside a character, so it is binary.

    Null text is empty. Rows without an id come after all others, and rows that share an id don't
    take bytes from each other. An empty table gives an empty result.
    """
    windows = byte_windows(length)
    spans = repeated_spans(docs, text, doc_id, windows, lambda chunk: same_bytes_earlier(chunk, length), sketch_bits)
    cut = F.pandas_udf(cut_bytes, "kept binary, n_bytes long, n_removed long, n_spans long")
    body = F.col(f"row.`{text}`").cast("binary")
    done = keyed(docs, text, doc_id).join(spans, ["doc", "key"], "left").withColumn("cut", cut(body, "spans"))
    new = {"kept_bytes": "kept", "n_bytes": "n_bytes", "n_removed": "n_removed", "n_spans": "n_spans"}
    return unpacked(done, **{k: F.col(f"cut.{v}") for k, v in new.items()})
