"""A full-text index over integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

from coinlake.llm.suffix_dedup import suffix_array


class FMIndex:
    """Counts and locates phrases by backward search.

    The Burrows-Wheeler transform of the text is held as a wavelet tree, one bit vector for each
    bit of a symbol with running counts for ranks. Every ``step``-th suffix position is stored;
    others are found by walking back to one that is. Symbols are integers from 1.
    """

    def __init__(self, text: np.ndarray, step: int = 16) -> None:
        text = np.append(text.astype(np.int64) + 1, 1)  # the end sorts before all symbols
        suffixes = suffix_array(text)
        self.transform = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        order = self.transform
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (order >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(order) - int(ones.sum())))
            order = np.concatenate((order[~ones], order[ones]))
        self.sampled = suffixes % step == 0
        self.samples = suffixes[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            starts = np.where(up, zeros + ones[starts], starts - ones[starts])
            ends = np.where(up, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the phrases: rows of symbols, filled up with zeros at the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform))
        known = len(self.before) - 1
        for at in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((at < lengths) & (low < high))
            symbols = phrases[on, at] + 1
            absent = symbols >= known
            high[on[absent]] = low[on[absent]]
            on, symbols = on[~absent], symbols[~absent]
            low[on] = self.before[symbols] + self.rank(symbols, low[on])
            high[on] = self.before[symbols] + self.rank(symbols, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        out, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            out[left[done]] = self.samples[self.sample_at[rows[done]]] + steps[left[done]]
            left, rows = left[~done], rows[~done]
            steps[left] += 1
            symbols = self.transform[rows]
            rows = self.before[symbols] + self.rank(symbols, rows)
        return out
