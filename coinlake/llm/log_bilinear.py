"""A log-bilinear language model in numpy.

The model predicts a unit from the ``reach`` units before it. Each of these has a vector, scaled by
its distance; their sum is compared with the output vectors of units and of groups of units. A
unit's probability is that of its group times its own within the group, so each is a sum over few
scores and all add up to one.

Noise-contrastive estimation fits the vectors without such sums: the model learns to tell the unit
and group that follow from others drawn by frequency alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 32
BATCH = 4096
NOISE = 64


def log_share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The logarithm of one entry's share in each row, entries counting by their exponentials."""
    top = scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(scores)), own] - top[:, 0] - np.log(np.exp(scores - top).sum(axis=1))


@dataclass
class LogBilinear:
    inputs: np.ndarray  # a vector for each unit, and one for places before the text
    scales: np.ndarray  # how much each number of a vector counts at each distance
    outputs: np.ndarray  # a vector for each unit, then for each group
    biases: np.ndarray

    @staticmethod
    def new(frequency: np.ndarray, width: int, reach: int) -> "LogBilinear":
        """A model that predicts units by their frequency, whatever comes before."""
        rng = np.random.default_rng(0)
        units = len(frequency)
        vectors = lambda rows: rng.normal(0, 0.1, (rows, width)).astype(np.float32)
        of_groups = np.bincount(np.arange(units) % GROUPS, frequency, GROUPS) + 1e-9
        biases = np.log(np.concatenate([frequency, of_groups])).astype(np.float32)
        return LogBilinear(vectors(units + 1), np.full((reach, width), 1 / reach, np.float32), vectors(units + GROUPS), biases)

    @property
    def parts(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.scales, self.outputs, self.biases

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    def with_flat(self, values: np.ndarray) -> "LogBilinear":
        cuts = np.cumsum([p.size for p in self.parts])[:-1]
        return LogBilinear(*[v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(values, cuts), self.parts)])

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The vector expected next; ``before`` has a row of units for each distance."""
        return sum(np.take(self.inputs * scale, units, axis=0) for units, scale in zip(before, self.scales))

    def log_probabilities(self, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The natural logarithm of each unit's probability after the units before it."""
        out, count = np.empty(len(units)), len(self.outputs) - GROUPS
        for at in range(0, len(units), 1 << 16):
            part = slice(at, at + (1 << 16))
            expected, own = self.predicted(before[:, part]), units[part]
            group = own % GROUPS
            found = log_share(expected @ self.outputs[count:].T + self.biases[count:], group)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(cuts)):
                rows = order[cuts[g] : cuts[g + 1]]
                scores = expected[rows] @ self.outputs[g:count:GROUPS].T + self.biases[g:count:GROUPS]
                found[rows] += log_share(scores, own[rows] // GROUPS)
            out[part] = found
        return out


def add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Set each row to the sum of its values; returns the rows that were set."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    target[rows[starts]] = np.add.reduceat(np.take(values, order, axis=0), starts, axis=0)
    return rows[starts]


class Trainer:
    """Fits a copy of the model on the texts that one task reads."""

    def __init__(self, model: LogBilinear, frequency: np.ndarray, seed: int, rate: float):
        self.model = model.with_flat(model.flat())
        self.units = len(frequency)
        self.below = np.cumsum(frequency / frequency.sum())
        log_frequency = np.log(frequency / frequency.sum()).astype(np.float32)
        self.log_noise = np.concatenate([log_frequency, model.new(frequency, 1, 1).biases[self.units :]]) + np.float32(np.log(NOISE))
        self.squares = [np.full_like(p, 1e-2) for p in self.model.parts]
        self.slopes = [np.zeros_like(p) for p in self.model.parts]
        self.rng = np.random.default_rng(seed)
        self.rate = rate
        self.seen = 0

    def learn(self, before: np.ndarray, units: np.ndarray) -> None:
        order = self.rng.permutation(len(units))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            self.step(np.take(before, part, axis=1), units[part])
        self.seen += len(units)

    def step(self, before: np.ndarray, units: np.ndarray) -> None:
        """One move along the slope of the loss. Units are told from a drawn sample, groups from all groups."""
        model, size = self.model, len(units)
        drawn = np.minimum(np.searchsorted(self.below, self.rng.random(NOISE)), self.units - 1)
        noise = np.concatenate([drawn, np.arange(self.units, self.units + GROUPS)]).astype(np.uint16)
        # A group counts as often as it would be drawn.
        often = np.concatenate([np.ones(NOISE, np.float32), np.exp(self.log_noise[self.units :])])
        real = np.concatenate([units, self.units + units % GROUPS]).astype(np.uint16)
        expected = model.predicted(before)
        twice = np.concatenate([expected, expected])
        targets, others = np.take(model.outputs, real, axis=0), model.outputs[noise]
        margin = np.einsum("ij,ij->i", twice, targets) + (model.biases - self.log_noise)[real]
        missed = -1 / (1 + np.exp(np.minimum(margin, 30)))
        fooled = expected @ -others.T
        fooled += (self.log_noise - model.biases)[noise]
        np.exp(np.minimum(fooled, 30, out=fooled), out=fooled)
        fooled = often / (1 + fooled)
        pulls = missed[:, None] * targets
        back = pulls[:size] + pulls[size:] + fooled @ others
        every = np.concatenate([real, noise])
        changed = add_rows(self.slopes[2], every, np.concatenate([missed[:, None] * twice, fooled.T @ expected]))
        add_rows(self.slopes[3], every, np.concatenate([missed, fooled.sum(axis=0)]))
        read = add_rows(self.slopes[0], before.reshape(-1), np.concatenate([back * scale for scale in model.scales]))
        self.slopes[1][:] = [np.einsum("ij,ij->j", back, np.take(model.inputs, b, axis=0)) for b in before]
        for part, rows in ((0, read), (1, slice(None)), (2, changed), (3, changed)):
            slope = self.slopes[part][rows]
            self.squares[part][rows] += slope * slope
            self.model.parts[part][rows] -= self.rate * slope / np.sqrt(self.squares[part][rows])
