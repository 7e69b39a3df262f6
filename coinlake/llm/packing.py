"""Tokenize documents and pack them into training sequences of equal length and like cost."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlake.llm.frames import NO_ID

#: Words whose ids a task remembers, and tokens that it packs together.
REMEMBERED_WORDS = 300_000
POOL_TOKENS = 4_000_000
#: A piece of n tokens costs n for the dense layers and n * n / QUADRATIC for attention.
QUADRATIC = 1024


def byte_symbols() -> dict[int, str]:
    """The symbols of byte-level vocabularies: printable Latin-1 as it is, other bytes from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict[bytes, bytes]):
    """Ids of words, as little-endian 32-bit numbers, for tokenizers that drop white space.

    A text's ids are its words' joined. New words are encoded once and remembered while in use.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.older: dict[bytes, bytes] = {}
        probes = ("word", "\u00c9t\u00fcde", "Zz", "a")
        self.direct = all(self.letters(w) == self.whole(w) for w in probes)

    def whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of a word of Latin letters, from the vocabulary's merges alone."""
        symbols = unicodedata.normalize("NFC", word).lower().encode().decode("latin-1").translate(self.symbols)
        return b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(symbols))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            if self.direct and text.isalpha() and max(text) < "\u0250":
                ids = self.letters(text)
            elif self.direct and text[-1] in ".," and text[:-1].isalpha():
                ids = self[word[:-1]] + self[word[-1:]]
            else:
                ids = self.whole(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if self.direct and b"<|" not in text:  # the vocabulary is in lower case, its special tokens apart
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


def balance(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill as few sequences as can be.

    Documents are taken from the longest. Each goes to the sequence of the lowest cost so far that
    has room for it; when none has, it is cut and fills the ones with most room.
    """
    count = -(-int(lengths.sum()) // capacity)
    cost, used = np.zeros(count), np.zeros(count, np.int64)
    pieces = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            room = np.flatnonzero(used <= capacity - left)
            into = int(room[cost[room].argmin()]) if len(room) else int(used.argmin())
            size = min(left, capacity - int(used[into]))
            pieces.append((doc, start, size, into, int(used[into])))
            used[into] += size
            cost[into] += size + size * size / QUADRATIC
            start, left = start + size, left - size
    return pieces


def pack(batches: Iterator[pd.DataFrame], definition: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    words, end = WordIds(definition), np.array([end_id], "<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 32
    names = ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    pool: list[tuple[int, int, int, bytes]] = []  # document, ids before the rest, all its ids, the rest
    held = 0

    def emptied() -> pd.DataFrame:
        nonlocal next_id, held
        rows = []
        for k, start, size, sequence, offset in balance(np.array([len(p[3]) // 4 for p in pool], np.int64), capacity):
            doc, before, total, ids = pool[k]
            rows.append((doc, before + start, size, total, next_id + sequence, offset, ids[4 * start : 4 * (start + size)]))
        next_id += 1 + max(r[4] for r in rows) - next_id
        pool.clear()
        held = 0
        return pd.DataFrame(rows, columns=names)

    for batch in batches:
        for at in range(0, len(batch), 500):
            part, rows = batch.iloc[at : at + 500], []
            for doc, text in zip(part["doc"], part["text"]):
                ids = words.encode(text or b"") + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):  # a full sequence each
                    rows.append((doc, start, capacity, total, next_id, 0, ids[4 * start : 4 * (start + capacity)]))
                    next_id += 1
                if whole < total:
                    pool.append((doc, whole, total, ids[4 * whole :]))
                    held += total - whole
            if rows:
                yield pd.DataFrame(rows, columns=names)
            if held >= POOL_TOKENS:
                yield emptied()
    if pool:
        yield emptied()


def pack_sequences(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    Columns: the id column, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``token_ids`` (little-endian
    32-bit numbers). A document's ids end with ``end_id``; null and empty texts have only that one.
    Each partition packs its own documents in pools of about ``POOL_TOKENS`` tokens, and a pool
    leaves at most one sequence unfilled. Rows that share an id are packed each on their own.

    ``tokenizer_file`` is a tokenizers definition that drops white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. The driver reads it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[doc_id].dataType
    rows = docs.select(
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("doc"), F.col(f"`{text}`").cast("binary").alias("text")
    )
    pieces = rows.mapInPandas(
        lambda b: pack(b, definition.value, capacity, end_id),
        "doc long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )
    return pieces.select(F.nullif("doc", F.lit(NO_ID)).cast(kind).alias(doc_id), *pieces.columns[1:])
