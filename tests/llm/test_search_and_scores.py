"""Language-model scores, ranked search and hard negatives against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinlake.llm import hard_negatives, lexical_search
from coinlake.llm.hard_negatives import mine_hard_negatives
from coinlake.llm.lexical_search import rank_documents
from coinlake.llm.lm_scoring import score_texts, train_text_model
from coinlake.llm.log_bilinear import LogBilinear

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts(n: int, words: int, seed: int) -> list[str | None]:
    """Texts of few common and many rare words, with a very long one, copies, nulls and empty texts."""
    rng = random.Random(seed)
    word = lambda: f"{rng.choice('AbcÉé')}{int(rng.paretovariate(0.6)) % words}"
    text = lambda size: "".join(word() + rng.choice([" ", ", ", "\n", " "]) for _ in range(size))
    texts = [text(rng.randint(1, 60)) for _ in range(n)]
    return [*texts, text(20_000), texts[0], texts[0], None, "", "?!", texts[1]]


def best_documents(docs, items, top):
    """The contributions of every word for every document, added up one by one."""
    terms = [(i, Counter(WORD.findall(lower(t)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    count, total = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(w for _, c in terms for w in c)
    for item in {i for i, _ in items}:
        found = Counter()
        for word in {w for i, t in items if i == item for w in WORD.findall(lower(t))}:
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df[word] + 1)))
            for doc, held in terms:
                if tf := held[word]:
                    m = 10 + 90 * sum(held.values()) * count // total
                    found[doc] += weight * (1000000000 * tf // (1000 * tf + 8 * m))
        ranked = sorted(((-s, d) for d, s in found.items() if s > 0))[:top]
        yield from ((item, rank, d, -s) for rank, (s, d) in enumerate(ranked, 1))


@pytest.mark.parametrize("block, bundle, sent", [(8_000_000, 256, 1_000_000), (3_000, 2, 0)])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, block, bundle, sent):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "BUNDLE", bundle)
    monkeypatch.setattr(lexical_search, "WORDS_SENT", sent)
    docs = list(enumerate(made_up_texts(300, 200, 1)))
    items = [(i % 9, t) for i, t in enumerate(made_up_texts(12, 200, 2))] + [(50, "unheard-of"), (51, None)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(3)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), top=4)
    assert sorted(map(tuple, got.collect())) == sorted(best_documents(docs, items, 4))


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def mined(rows, positives=5, negatives=3):
    rows = {i: ([math.floor(256 * x) for x in v], l) for i, v, l in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for anchor, (vector, label) in rows.items():
        if anchor % 5:
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (v, l) in rows.items() if i != anchor)
        for p, i, _ in [x for x in near if x[2] == label][:positives]:
            fits = [x for x in near if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            yield from ((anchor, i, rank, x[1], -p, -x[0]) for rank, x in enumerate(fits, 1))


@pytest.mark.parametrize("rows_at_once, anchors_at_once", [(8_192, 16_384), (30, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_at_once, anchors_at_once):
    """Made-up vectors: clusters, many equal ones, some orthogonal to all others, and some that can't take part."""
    monkeypatch.setattr(hard_negatives, "ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.1, 6)).tolist(), int(rng.integers(3))) for i in range(-40, 160)]
    rows += [(i, centres[0].tolist(), i % 2) for i in range(200, 260)] + [(i, [0.0] * 6, i % 2) for i in range(300, 312)]
    rows += [(400, None, 1), (405, [0.1] * 6, None), (410, [0.1, None, 0.1, 0.1, 0.1, 0.1], 1), (415, [float("nan")] + [0.1] * 5, 1), (420, [float("inf")] + [0.1] * 5, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, anchor string")
    got = mine_hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(mined(rows))
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_text_scores_count_all_words(spark):
    """Base scores and counts equal those by a plain dictionary; every word of a text adds to its score."""
    texts = made_up_texts(120, 500, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    learned = [t for i, t in enumerate(texts) if i % 3]
    model, counts = train_text_model(docs.where("doc_id % 3 > 0"))
    split = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", lower(t)) if w] + ["end of text"]
    seen = Counter(w for t in learned for w in split(t))
    total = sum(seen.values())
    got = {r.doc_id: r for r in score_texts(docs, model, counts).collect()}
    for i, text in enumerate(texts):
        words = split(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert got[i].score < 0


def test_model_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    frequency = rng.random(100)
    model = LogBilinear.new(frequency / frequency.sum(), 8, 3)
    before = rng.integers(0, 100, 3)
    logs = model.log_probabilities(np.repeat(before[:, None], 100, axis=1), np.arange(100))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
