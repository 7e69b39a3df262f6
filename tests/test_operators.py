"""General operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlake.operators.concentration import top_k_with_ties
from coinlake.operators.graph import connected_components
from coinlake.operators.ranking import positions
from coinlake.operators.sketches import heavy_hitters
from coinlake.session import prepare


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_connected_components_match_union_find(spark):
    prepare(spark)
    rng = random.Random(7)
    nodes = [f"u{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("hub", f"h{i:03d}") for i in range(50)]  # a hub
    edges += [("x", "x"), (None, "y")]  # a self-loop and a NULL end
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == _components(edges)


def test_positions_match_row_number(spark):
    prepare(spark)
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(5)}", rng.randrange(1000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = positions(df, ["g"], [F.col("v").asc()], ["v"], num_partitions=7)
    pairs = {(r["g"], r["position"], r["v"]) for r in got.collect()}
    w = Window.partitionBy("g").orderBy("v")
    want = {(r["g"], r["p"], r["v"]) for r in df.select("g", "v", F.row_number().over(w).alias("p")).collect()}
    # ties may be numbered in any order, so compare the value at each position
    assert {(g, p) for g, p, _ in pairs} == {(g, p) for g, p, _ in want}
    by_pos = {(g, p): v for g, p, v in pairs}
    assert all(by_pos[(g, p)] == v for g, p, v in want)


def _interp(values, p):
    values = sorted(values)
    h = (len(values) - 1) * p
    lo = int(h)
    hi = min(lo + 1, len(values) - 1)
    return values[lo] + (h - lo) * (values[hi] - values[lo])


def test_heavy_hitters_find_every_large_item(spark):
    prepare(spark)
    rng = random.Random(11)
    rows = [("whale", 300.0)] * 200 + [("big", 50.0)] * 100 + [("edge", 1.0)] * 300
    rows += [(f"small{rng.randrange(20000)}", rng.random() * 10) for _ in range(40000)]
    df = spark.createDataFrame(rows, "item string, w double").repartition(6)
    total = sum(w for _, w in rows)
    exact = {}
    for k, w in rows:
        exact[k] = exact.get(k, 0.0) + w
    got = {r["item"]: r["share"] for r in heavy_hitters(df, "item", "w", 0.01, k=500).collect()}
    eps = 1 / 501
    for k, w in exact.items():
        share = w / total
        if share >= 0.01:
            assert k in got
        if share < 0.01 - eps:
            assert k not in got
    for k, s in got.items():
        assert abs(s - exact[k] / total) <= eps


def test_top_k_keeps_ties_at_the_cut(spark):
    rows = [("a", 10.0), ("b", 9.0), ("c", 9.0), ("d", 8.0), ("e", None)]
    df = spark.createDataFrame(rows, "u string, v double")
    got = sorted((r["u"], r["rank"]) for r in top_k_with_ties(df, "v", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_distributed_pareto_equals_window_pareto(spark):
    from coinlake.operators.concentration import pareto

    prepare(spark)
    rng = random.Random(21)
    rows = [("2024-01" if rng.random() < 0.7 else "2024-02", f"u{i:04d}", float(rng.randrange(50)) if i % 37 else None)
            for i in range(3000)]
    rows += [("2024-03", "solo", 0.0)]  # a month whose total is zero
    df = spark.createDataFrame(rows, "m string, u string, v double")
    a = {tuple(r) for r in pareto(df, "m", "u", "v", distributed=True).select("m", "u", "pctg_pareto", "ranks", "is_pareto").collect()}
    b = {tuple(r) for r in pareto(df, "m", "u", "v", distributed=False).select("m", "u", "pctg_pareto", "ranks", "is_pareto").collect()}
    def norm(rows):
        return {(m, u, None if p is None else round(p, 9), k, f) for m, u, p, k, f in rows}

    assert norm(a) == norm(b)
