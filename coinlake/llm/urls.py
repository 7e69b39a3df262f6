"""Allow or block web addresses by rules, and by the words in host and path where no rule fits.

Host names are run-together words. The most likely split under a unigram model gives
the words back, and a multinomial naive Bayes classifier, trained on the addresses that
the rules decide, scores them together with the words of the path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import packed, unpacked
from coinlake.llm.html_text import MARKUP

ALLOW, BLOCK = "allow", "block"
LONGEST_WORD = 24
#: Buckets of the classifier's word counts.
BUCKETS = 1 << 16
LABEL = re.compile(r"[^\W_]+")
CODE = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path without query and fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text of the longest rule that fits the host or a parent domain and starts the path."""
    verdict, text = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        verdict, text = F.when(fits, decision).otherwise(verdict), F.when(fits, rule).otherwise(text)
    return verdict, text


def labels_of(host: str) -> list[str]:
    """The run-together names in a host, without its top-level domain."""
    return LABEL.findall(host.rpartition(".")[0])


class Segmenter:
    """Splits run-together words by the Viterbi algorithm."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        total = sum(counts.values()) + 1
        self.cost = {w: -math.log(n / total) for w, n in counts.items() if len(w) <= LONGEST_WORD}
        self.unknown = math.log(total) + 2

    @lru_cache(maxsize=100_000)
    def split(self, name: str) -> tuple[str, ...]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                options.append((best[start] + self.cost.get(word, self.unknown + 3 * len(word)), start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host without its top-level domain, and of the path; numbers count as one word."""
        labels = labels_of(host)
        words = [w for label in labels for w in self.split(label)]
        return words + ["/" + ("0" if w.isdigit() else w.lower()) for w in LABEL.findall(path)]


def page_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for html in batch["html"]:
            counts.update(LABEL.findall(unescape(MARKUP.sub(" ", CODE.sub(" ", html or ""))).lower()))
        yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


def parts_of_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Everything in the hosts' labels that could be a word."""
    for batch in batches:
        labels = {label for host in batch["host"] for label in labels_of(host)}
        found = {w[a:b] for w in labels for a in range(len(w)) for b in range(a + 1, min(len(w), a + LONGEST_WORD) + 1)}
        yield pd.DataFrame({"word": list(found)}, dtype=object)


def count_words(pages: DataFrame, html: str = "html", url: str = "url") -> dict[str, int]:
    """How often each word occurs in the pages' text, titles included.

    Only words that are part of a host name can matter for splitting one, so only these come to the
    driver; the empty word stands for all others, which keeps the total right.
    """
    counts = pages.select(F.col(f"`{html}`").alias("html")).mapInPandas(page_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    hosts = pages.select(host_and_path(F.col(f"`{url}`"))[0].alias("host")).distinct()
    usable = hosts.mapInPandas(parts_of_names, "word string").distinct().withColumn("usable", F.lit(True))
    word = F.when(F.col("usable"), F.col("word")).otherwise("").alias("word")
    return {r["word"]: r["n"] for r in counts.join(usable, "word", "left").groupBy(word).agg(F.sum("n").alias("n")).collect()}


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], words: Mapping[str, int], url: str = "url") -> DataFrame:
    """Each row with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are (verdict, ``domain/path start``). The longest that fits decides; a rule holds for all
    subdomains. Other addresses get the verdict of the classifier, which has learned from those that
    rules decide; without examples of both verdicts it allows. ``words`` are the counts of the unigram
    model (see ``count_words``). A null address, and one without ``://``, has an empty host and path and is judged like others.
    """
    segmenter = pages.sparkSession.sparkContext.broadcast(dict(words))
    models: dict[int, Segmenter] = {}

    @F.pandas_udf("array<string>")
    def tokens(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        model = models.setdefault(0, Segmenter(segmenter.value)) if not models else models[0]
        return pd.Series([model.tokens(h, p) for h, p in zip(hosts, paths)], dtype=object)

    host, path = host_and_path(pages[f"`{url}`"])
    split = pages.select(packed(pages), host.alias("host"), path.alias("path"))
    verdict, rule = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "ruled": verdict})
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")

    known = ruled.where("ruled is not null").select("ruled", F.explode(tokens("host", "path")).alias("word"))
    counts = known.groupBy("ruled", bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n")).collect()
    examples = {r["ruled"]: r["n"] for r in ruled.where("ruled is not null").groupBy("ruled").agg(F.count("*").alias("n")).collect()}
    if len(examples) == 2:
        by = {v: {r["bucket"]: r["n"] for r in counts if r["ruled"] == v} for v in (ALLOW, BLOCK)}
        totals = {v: sum(c.values()) + len(by[ALLOW].keys() | by[BLOCK].keys()) for v, c in by.items()}
        lean = lambda b: math.log((by[BLOCK].get(b, 0) + 1) / totals[BLOCK]) - math.log((by[ALLOW].get(b, 0) + 1) / totals[ALLOW])
        weights = pages.sparkSession.sparkContext.broadcast({b: lean(b) for b in by[ALLOW].keys() | by[BLOCK].keys()})
        prior = math.log(examples[BLOCK] / examples[ALLOW])

        @F.pandas_udf("double")
        def odds(buckets: pd.Series) -> pd.Series:
            return pd.Series([prior + sum(weights.value.get(b, 0.0) for b in own) for own in buckets], dtype="float64")

        learned = F.when(odds(F.transform(tokens("host", "path"), bucket)) > 0, BLOCK).otherwise(ALLOW)
    else:
        learned = F.lit(ALLOW)
    judged = ruled.withColumn("learned", learned)
    return unpacked(judged, host=F.col("host"), path=F.col("path"), rule=F.col("rule"), verdict=F.coalesce("ruled", "learned"))
