"""The words of long byte strings as 64-bit hashes, found with numpy instead of word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

from coinlake.llm.repeats import PRIME, mix

BLOCK_BYTES = 1_000_000
SPACE = 32


def letter_table(is_separator: Callable[[int], bool]) -> bytes:
    """For each byte: a space if it parts words, else the byte, with A-Z in lower case."""
    return bytes(SPACE if is_separator(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, PRIME, np.uint64), np.full(size, pow(PRIME, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def blocks(text: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end at a space, or later if there is none."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield start, end
        start = end


def hashed_words(text: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and last byte (exclusive) of each word; ``table`` is a ``letter_table``."""
    text = text.translate(table)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start, end in blocks(text):
        letters = np.frombuffer(text, np.uint8, end - start, start)
        edge = np.flatnonzero(np.diff(letters != SPACE, prepend=False, append=False))
        first, last = edge[::2], edge[1::2]
        up, down = powers(1 << max(12, len(letters).bit_length()))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * up[: len(letters)], out=sums[1:])
        found.append((mix((sums[last] - sums[first]) * down[first]), first + start, last + start))
    return tuple(np.concatenate(part) for part in zip(*found))


def text_groups(texts: Iterable[bytes | None], size: int = 4_000_000) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` bytes; null texts count as empty."""
    held, total = [], 0
    for text in texts:
        held.append(text or b"")
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def words_of_texts(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word of several texts its hash, the number of its text, and its last two bytes as a number."""
    joined = b" ".join(texts)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    hashes, first, last = hashed_words(joined, table)
    letters = np.frombuffer(joined.translate(table) + b" ", np.uint8).astype(np.uint16)
    before = np.where(last - first > 1, letters[last - 2], 0) if len(last) else last.astype(np.uint16)
    ending = letters[last - 1] * np.uint16(256) + before.astype(np.uint16) if len(last) else before
    return hashes, np.searchsorted(begins, first, "right") - 1, ending
