"""Language identification by a linear-chain conditional random field over words.

Every word of a text gets a probability for each language, from its letters and from
its neighbours, so texts that switch between languages are read word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import hashed_sample, packed, unpacked

UNKNOWN = "und"
#: Letters in lower case; other characters part words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256))
BUCKETS = 1 << 16
STRETCH = 64
TRAINING_STRETCHES = 3000


@dataclass
class Features:
    """Hashed features of the words of some texts: those of each letter, and three of each word."""

    trigrams: np.ndarray
    starts: np.ndarray
    of_word: np.ndarray  # prefix, suffix and lexicon entry
    words: np.ndarray  # of each text


def features_of(texts: list[bytes]) -> Features:
    joined = np.frombuffer(b"\0\0\0\0" + b"\0".join(t.translate(LETTERS) for t in texts) + b"\0\0\0\0", np.uint8)
    at = np.flatnonzero(joined)
    letters = joined.astype(np.uint32)

    def hashed(*offsets: int, at: np.ndarray = at) -> np.ndarray:
        code = np.zeros(len(at), np.uint32)
        for o in offsets:
            code = (code + letters[at + o] + np.uint32(1)) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        return code

    trigrams = hashed(-1, 0, 1)
    starts = np.flatnonzero(joined[at - 1] == 0)
    ends = np.append(starts[1:], len(at))[: len(starts)] - 1
    if not len(starts):
        return Features(trigrams, starts, np.zeros((0, 3), np.int64), np.zeros(len(texts), np.int64))
    whole = np.add.reduceat(trigrams * np.uint32(0x85EBCA6B), starts, dtype=np.uint32)
    of_word = np.stack([hashed(0, 1, 2, at=at[starts]), hashed(0, -1, -2, -3, at=at[ends]), whole], axis=1) >> np.uint32(16)
    bounds = np.cumsum([len(t) + 1 for t in texts]) + 4
    ended = np.searchsorted(at[starts], bounds)
    return Features((trigrams >> np.uint32(16)).astype(np.int64), starts, of_word.astype(np.int64), np.diff(ended, prepend=0))


@dataclass
class LanguageModel:
    """Weights of the features for each language, and of the steps between languages."""

    languages: list[str]
    letters: np.ndarray
    words: np.ndarray
    steps: np.ndarray

    def emissions(self, f: Features) -> np.ndarray:
        if not len(f.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.letters[f.trigrams], f.starts, axis=0)
        for kind in range(3):
            scores += self.words[kind][f.of_word[:, kind]]
        return scores

    def marginals(self, scores: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many stretches at once; also the expected steps. Axes: place, stretch, language."""
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        steps = np.exp(self.steps)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            ahead[t] = (ahead[t - 1] @ steps) * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(len(local) - 2, -1, -1):
            message = (local[t + 1] * back[t + 1]) @ steps.T
            back[t] = np.where(valid[t + 1][:, None], message / message.sum(axis=1, keepdims=True), 1)
        out = ahead * back
        return out / out.sum(axis=2, keepdims=True), ahead[:-1, :, :, None] * steps * (local * back)[1:, :, None, :]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Mean probability of each language over the words of each text, and the number of words."""
        f = features_of(texts)
        scores, count = self.emissions(f), len(self.languages)
        padded = -(-f.words // STRETCH) * STRETCH
        text = np.repeat(np.arange(len(texts)), f.words)
        place = np.arange(len(scores)) + (np.cumsum(padded - f.words) - (padded - f.words))[text]
        grid, valid = np.zeros((int(padded.sum()), count), np.float32), np.zeros(int(padded.sum()), bool)
        grid[place], valid[place] = scores, True
        means = np.zeros((len(texts), count))
        if len(grid):
            shape = (-1, STRETCH, count)
            found, _ = self.marginals(grid.reshape(shape).transpose(1, 0, 2), valid.reshape(-1, STRETCH).T)
            own = found.transpose(1, 0, 2).reshape(-1, count)[place]
            for k in range(count):
                means[:, k] = np.bincount(text, own[:, k], len(texts))
        return means / np.maximum(f.words, 1)[:, None], f.words


def fit(texts: list[bytes], labels: list[str], seed: int = 7, passes: int = 4) -> LanguageModel:
    """Train on stretches of words put together from pieces of texts in different languages."""
    languages = sorted(set(labels))
    count, rng = len(languages), np.random.default_rng(seed)
    model = LanguageModel(languages, np.zeros((BUCKETS, count), np.float32), np.zeros((3, BUCKETS, count), np.float32), np.zeros((count, count), np.float32))
    words = [[w for w in t.translate(LETTERS).split(b"\0") if w] for t in texts]
    by_language = [[w for w, l in zip(words, labels) if l == language and w] for language in languages]
    usable = [k for k, w in enumerate(by_language) if w]
    if not usable:
        return model
    squares = [np.full_like(w, 1e-6) for w in (model.letters, model.words, model.steps)]
    stretches = []
    for _ in range(TRAINING_STRETCHES):
        pieces, tags = [], []
        while len(pieces) < STRETCH:
            k = usable[rng.integers(len(usable))]
            source = by_language[k][rng.integers(len(by_language[k]))]
            start = int(rng.integers(len(source)))
            piece = source[start : start + int(rng.integers(4, 40))]
            pieces += piece
            tags += [k] * len(piece)
        stretches.append((b" ".join(pieces[:STRETCH]), tags[:STRETCH]))
    for _ in range(passes):
        for at in range(0, len(stretches), 200):
            part = stretches[at : at + 200]
            f, tags = features_of([s for s, _ in part]), np.array([t for _, t in part])
            scores = model.emissions(f).reshape(len(part), STRETCH, count).transpose(1, 0, 2)
            found, pairs = model.marginals(scores, np.ones(scores.shape[:2], bool))
            wrong = (found.transpose(1, 0, 2) - np.eye(count)[tags]).reshape(-1, count) / len(part)
            pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
            seen = np.zeros((count, count))
            np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
            lengths = np.diff(np.append(f.starts, len(f.trigrams)))
            spread = np.repeat(wrong, lengths, axis=0)
            letters = np.stack([np.bincount(f.trigrams, spread[:, k], BUCKETS) for k in range(count)], axis=1)
            own = np.stack([np.stack([np.bincount(f.of_word[:, j], wrong[:, k], BUCKETS) for k in range(count)], axis=1) for j in range(3)])
            for weight, slope, square in zip((model.letters, model.words, model.steps), (letters, own, (pairs - seen) / len(part)), squares):
                square += slope * slope
                weight -= 0.1 * slope / np.sqrt(square)
    return model


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000) -> LanguageModel:
    """Fit on at most ``sample`` texts with a language, chosen by the hash of their text."""
    rows = docs.where(F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").isNotNull()).select(
        F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")
    )
    chosen = hashed_sample(rows, "text", sample).collect()
    return fit([r["text"].encode() for r in chosen], [r["lang"] for r in chosen])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each row with ``lang_pred`` and ``score``, the language's mean probability over all words.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the model
    has learned no language. Texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, langs, scores = shared.value, [], []
        for at in range(0, len(texts), 200):
            part = [t if t and any(map(str.isalpha, t)) else "" for t in texts.iloc[at : at + 200]]
            if not model.languages:
                part = [""] * len(part)
            means, words = model.predict([t.encode() for t in part]) if model.languages else (np.zeros((len(part), 1)), np.zeros(len(part)))
            best = means.argmax(axis=1)
            langs += [model.languages[b] if t and n else UNKNOWN for b, t, n in zip(best, part, words)]
            scores += [float(m[b]) if t and n else 0.0 for m, b, t, n in zip(means, best, part, words)]
        return pd.DataFrame({"lang": langs, "score": np.clip(scores, 0, 1)})

    found = docs.select(packed(docs), predict(docs[f"`{text}`"]).alias("found"))
    return unpacked(found, lang_pred=F.col("found.lang"), score=F.col("found.score"))


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed part of the documents, from the checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
