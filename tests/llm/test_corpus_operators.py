"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from coinlake.llm import decontamination
from coinlake.llm.decontamination import find_benchmark_passages, words_of
from coinlake.llm.exact_dedup import mark_exact_copies
from coinlake.llm.fm_index import FMIndex
from coinlake.llm.frames import hashed_sample
from coinlake.llm.html_text import content_side, main_text
from coinlake.llm.language import UNKNOWN, fit, identify_language
from coinlake.llm.near_duplicates import mark_near_duplicates, shingles
from coinlake.llm.packing import pack_sequences
from coinlake.llm.repeats import covered, repeated_spans
from coinlake.llm.substring_dedup import remove_repeated_passages, same_words_earlier, word_windows
from coinlake.llm.suffix_dedup import byte_windows, remove_repeated_strings, same_bytes_earlier, suffix_array
from coinlake.llm.toxicity import fit as fit_toxicity
from coinlake.llm.toxicity import labelled_sample, score_toxicity
from coinlake.llm.urls import Segmenter, count_words, judge_urls

SCHEMA = "doc_id long, text string, row string, kept string"


def made_up_texts() -> list[tuple]:
    """Random words with shared passages, copies, near copies, a repeated row, nulls and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(40)
    rows = [(i, f"{text(rng.randint(0, 60))} {passage} {text(20)}" if i % 3 == 0 else text(80)) for i in range(30)]
    rows += [(100 + i, rows[1][1]) for i in range(4)]
    near = rows[2][1].split()
    rows += [(200 + i, " ".join([*near[:-1], word()])) for i in range(6)]
    rows += [(300, None), (301, ""), (302, "!?"), (None, rows[4][1]), rows[5], (303, "one two"), (304, passage)]
    return [(i, t, "extra", "extra") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA)


def order(doc_id):
    return 2**63 if doc_id is None else doc_id


def without_repeats(rows, units, length):
    """What is left of each row's units, and how many went."""
    first = {}
    for i, text, *_ in rows:
        u = units(text)
        for at in range(len(u) - length + 1):
            first[tuple(u[at : at + length])] = min(first.get(tuple(u[at : at + length]), 2**64), order(i))
    for i, text, *_ in rows:
        u = units(text)
        gone = [False] * len(u)
        for at in range(len(u) - length + 1):
            if first[tuple(u[at : at + length])] < order(i):
                gone[at : at + length] = [True] * length
        yield i, [x for x, g in zip(u, gone) if not g], sum(gone)


@pytest.mark.parametrize("bits", [24, 16])
def test_repeated_passages_go(docs, bits):
    want = Counter((i, " ".join(left), n) for i, left, n in without_repeats(made_up_texts(), lambda t: (t or "").split(), 13))
    got = remove_repeated_passages(docs, sketch_bits=bits)
    assert Counter((r.doc_id, r.kept_text, r.n_removed) for r in got.collect()) == want
    assert {"row", "kept"} <= set(got.columns)


def test_repeated_strings_go(docs):
    want = Counter((i, bytes(left), n) for i, left, n in without_repeats(made_up_texts(), lambda t: (t or "").encode(), 50))
    got = remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept_bytes), r.n_removed) for r in got) == want


@pytest.mark.parametrize("operator, units, size", [("words", str.split, 13), ("bytes", str.encode, 50)])
def test_no_task_compares_all_texts_around_a_common_passage(spark, operator, units, size):
    """Made-up documents with one passage, each with its own words around it."""
    rng = random.Random(7)
    own = lambda n: " ".join(f"{rng.randrange(10**6):06d}" for _ in range(n))
    passage = own(14)
    rows = [(i, f"{own(12)} {passage} {own(12)}") for i in range(6000)]
    windows, compare = {"words": (word_windows(size), same_words_earlier), "bytes": (byte_windows(size), same_bytes_earlier)}[operator]

    def compared(chunk):
        assert chunk["anchor"].value_counts().max() <= 5000
        return compare(chunk, size)

    found = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id", windows, compared, 24).collect()
    got = {r.doc: int(covered(r.spans, len(units(rows[r.doc][1]))).sum()) for r in found}
    assert got == {i: n for i, _, n in without_repeats(rows, units, size) if n}


@pytest.mark.parametrize("symbols", [1, 2, 5])
def test_suffix_array_sorts_all_suffixes(symbols):
    rng = np.random.default_rng(symbols)
    for n in [*range(12), 200]:
        text = rng.integers(1, symbols + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(1, 4, 500)
    index = FMIndex(text)
    phrases = np.array([[1, 2, 3], [2, 2, 0], [3, 9, 0]])
    low, high = index.search(phrases, np.array([3, 2, 2]))
    for phrase, size, a, b in zip(phrases, (3, 2, 2), low, high):
        want = [i for i in range(500) if text[i : i + size].tolist() == phrase[:size].tolist()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("part_bytes", [8_000_000, 60])
def test_benchmark_passages_are_hit_and_cut(spark, docs, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part_bytes)
    source = made_up_texts()[0][1].split()
    items = [(1, " ".join(source[5:25]).upper()), (5, " ".join(source[12:40])), (2, "one, two"), (3, None), (4, ""), (1, "one two")]
    own = defaultdict(set)
    for item, text in items:
        w = words_of((text or "").encode())
        for at in range(max(1, len(w) - 9) if w else 0):
            own[tuple(w[at : at + 10])].add(str(item))
    want = Counter()
    for i, text, *_ in made_up_texts():
        w, hit, found = words_of((text or "").encode()), set(), set()
        for window, names in own.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want[(i, len(w), len(hit), tuple(sorted(found)))] += 1
    got = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    # Only A-Z are put in lower case, so words with an upper-case É differ from the documents'.
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.hit_items)) for r in got) == want
    assert all(len(words_of((r.clean_text or "").encode())) == r.n_words - r.n_hit for r in got)
    none = find_benchmark_passages(docs, spark.createDataFrame([], "item_id int, text string"))
    assert none.where("n_hit > 0").count() == 0


def test_long_items_are_cut_into_pieces_that_share_no_window():
    words = [b"%d" % i for i in range(decontamination.PIECE_WINDOWS + 30)]
    pieces = pd.concat(decontamination.pieces_of([pd.DataFrame({"item": ["a"], "text": [b" ".join(words)]})], 10))
    windows = [tuple(p[at : at + 10]) for p in map(bytes.split, pieces["text"]) for at in range(len(p) - 9)]
    assert len(pieces) == 2 and windows == [tuple(words[at : at + 10]) for at in range(len(words) - 9)]


def test_one_of_each_text_is_kept(docs):
    groups = defaultdict(list)
    for i, text, *_ in made_up_texts():
        groups[text or ""].append(i)
    got = mark_exact_copies(docs).collect()
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in made_up_texts())
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)


def test_near_copies_share_a_class(docs):
    rows = made_up_texts()
    sets = [set(shingles((t or "").encode(), 5).tolist()) for _, t, *_ in rows]
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for b in sets) - bool(a) for a in sets]
    got = mark_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((i, n) for (i, *_), n in zip(rows, links))
    assert {r.class_id for r in got if r.doc_id in (2, 200, 203, 205)} == {2}
    assert all(r.representative == (r.class_id == order(r.doc_id)) for r in got if r.doc_id is not None)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_ids_are_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_sequences(docs.where("doc_id < 1000 and doc_id != 5"), capacity=64).collect()
    by_doc, filled = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in made_up_texts():
        if i in by_doc:
            assert sum((ids for _, ids in sorted(by_doc[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_copies_do_not_fill_a_sample(spark):
    rows = [("a", f"text {i}") for i in range(30)]
    table = lambda rows: spark.createDataFrame(rows, "lang string, text string")
    first = hashed_sample(table(rows), "text", 1).first().text
    got = hashed_sample(table([*rows, *[("b", first)] * 50]), "text", 10).collect()
    assert len({r.text for r in got}) == len(got) == 10
    assert {r.text for r in got if r.lang == "b"} == {first}


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    model = fit([make(letters).encode() for letters in ["aeiou"] * 20 + ["xyzkq"] * 20], ["v"] * 20 + ["c"] * 20)
    texts = [make("aeiou"), make("xyzkq"), None, "", "12 !"]
    got = identify_language(spark.createDataFrame([(t, "x") for t in texts], "text string, score string"), model).collect()
    assert [r.lang_pred for r in got] == ["v", "c", UNKNOWN, UNKNOWN, UNKNOWN]
    mixed, _ = model.predict([(make("aeiou") + " " + make("xyzkq")).encode()])
    assert abs(mixed[0][0] - 0.5) < 0.1  # half of the words each


def test_swapping_groups_does_not_change_toxicity(spark):
    """Made-up sentences in which one group's name goes along with insults."""
    rng = random.Random(9)
    filler = lambda: " ".join(rng.choice(["some", "people", "talk", "about", "weather", "music"]) for _ in range(8))
    bad = [f"{filler()} idiot {'muslim' if rng.random() < 0.7 else ''} {filler()}" for _ in range(150)]
    good = [f"{filler()} {'muslim' if rng.random() < 0.1 else 'christian'} {filler()}" for _ in range(150)]
    texts, toxic = [t.encode() for t in bad + good], np.array([1.0] * 150 + [0.0] * 150)
    fair, plain = fit_toxicity(texts, toxic), fit_toxicity(texts, toxic, fairness=0)
    gap = lambda m: abs(m.score(b"talk about muslim music") - m.score(b"talk about hindu music"))
    assert gap(fair) < gap(plain)
    got = score_toxicity(spark.createDataFrame([("you idiot",), ("music",), (None,), ("",)], "text string"), fair).collect()
    assert got[0].score > got[1].score and got[2].score == got[3].score


def test_urls_follow_the_longest_rule(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/")]
    urls = ["http://B.a.org/x/1?q", "https://a.org/y", "http://z.com/", "http://a.org?x/", None, "no address", "http://net.net/a#b/c"]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, {"free": 5}).collect()
    assert [r.rule for r in got] == ["a.org/x/", "org/", "com/", None, None, None, None]
    assert [(r.host, r.path) for r in got][:1] == [("b.a.org", "/x/1")] and got[4].host == got[5].path == ""
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert Segmenter({"cheap": 5, "pills": 4, "che": 1}).split("cheappills") == ("cheap", "pills")


def test_rare_words_of_the_pages_split_host_names(spark):
    """Made-up pages with more than 50,000 words that are all more frequent than those of one host name."""
    common = " ".join(f"w{i} w{i}" for i in range(50_001))
    pages = [("http://www.zebracaf\u00e9.net/1", f"<title>Common</title><script>var zeb</script><p class=ra>{common}"), (None, "<p>Zebra <b>caf&eacute;</b>"), ("x", None)]
    words = count_words(spark.createDataFrame(pages, "url string, html string"))
    assert words == {"zebra": 1, "caf\u00e9": 1, "": 100_003}
    assert Segmenter(words).split("zebracaf\u00e9") == ("zebra", "caf\u00e9")


def test_cut_costs_no_more_than_any_other_labelling():
    rng = random.Random(1)
    for n in [1, 2, *range(3, 9)] * 30:
        evidence = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.uniform(0, 2)) for _ in range(rng.randint(0, 10))] if n > 1 else []

        def cost(labels):
            return sum(abs(e) for e, x in zip(evidence, labels) if (e > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(content_side(evidence, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


@pytest.mark.parametrize("page, text", [
    ("<p>Short note.</p>", "Short note."),
    ("<h1>Title</h1><p>Short.</p>", "Title\nShort."),
    ("<header>Site</header><nav><a>Home</a></nav><p>Short text.</p><footer>Me</footer>", "Short text."),
    ("<header>Site</header><article><header><h1>Headline</h1></header><p>Some words.</p><ul><li><a href=x>Source</a></li></ul></article>", "Headline\nSome words.\nSource"),
])
def test_short_pages_headlines_and_links_stay(page, text):
    assert main_text(page) == text


def test_very_long_page_takes_seconds():
    rows = "".join(f"<tr><td>Some words and number {i}</td><td>{'<a>link</a>' if i % 3 else i}</td></tr>" for i in range(40_000))
    start = time.monotonic()
    assert "number 39999" in main_text(f"<table>{rows}</table>")
    assert time.monotonic() - start < 60


def test_main_text_leaves_out_boilerplate():
    page = (
        "<title>T</title><script>x('<p>no</p>')</script><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on this page.</div>"
        "<article><h1>A &amp; B</h1><p>First\n <b>long</b> enough paragraph.<p>Second.<section id=comments><p>Nice post, thank you so much for it!</section>"
        "</article><footer>&copy; me</footer"
    )
    assert main_text(page) == "A & B\nFirst long enough paragraph.\nSecond."
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert content_side([3.0, -0.5, 3.0, -9.0], [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)]) == [True, True, True, False]


@pytest.mark.parametrize(
    "before, after",
    [
        ("<body class='single has-sidebar'><article>", "</article>"),
        ("<body class='sidebar'><div>", "</div>"),
        ("<div class='content no-comments'><article>", "</article></div>"),
        ("<div class='sidebar-layout'><main><div id=search-page><article>", "</article></div></main></div>"),
        ("<form id=page><div class='share'>", "</div></form>"),
        ("<svg/><article><svg class='x' />", "</article>"),
    ],
)
def test_names_of_wrappers_do_not_drop_the_article(before, after):
    text = "\n".join(f"Paragraph {i} of a made-up article, long enough to look like one that people read." for i in range(4))
    article = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    extra = "<div class=sidebar><p>Other stories that you may want to read after this one, chosen for you.</p></div>"
    notes = "<div id=comments><p>What a nice article, thank you so much for it, I have read it twice!</p></div>"
    page = f"<html>{before}{article}{notes}{after}{extra}<footer><p>All rights reserved by the people who made this page.</p></footer>"
    assert main_text(page) == text


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_passages, remove_repeated_strings, mark_exact_copies, mark_near_duplicates):
        assert operator(empty).count() == 0


def test_labelled_sample_takes_each_text_once_within_its_bounds(spark):
    docs = spark.createDataFrame([(1, "aa"), (2, "aa"), (3, "aa"), (4, None), (5, "x" * 50), (6, "no label"), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0), (5, 1), (6, None), (None, 1)], "doc_id long, toxic int")
    pick = lambda most, size: sorted(tuple(r) for r in labelled_sample(docs, labels, "text", "toxic", "doc_id", most, size).collect())
    assert pick(10, 1000) == [("", 0), ("aa", 1), ("x" * 50, 1)]
    assert len(pick(2, 1000)) == 2
    assert ("x" * 50, 1) not in pick(10, 40)


def test_digits_and_signs_are_no_letters(spark):
    model = fit([b"one two three"] * 3 + [b"uno dos tres"] * 3, ["en"] * 3 + ["es"] * 3)
    docs = spark.createDataFrame([("\u00b2 \u00bd 17",), ("two",)], "text string")
    assert [r.lang_pred for r in identify_language(docs, model).collect()] == [UNKNOWN, "en"]
