"""Connected components of large graphs with DataFrame joins.

The alternating large-star / small-star method (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) rewires edges towards the smallest node of each neighbourhood
until every component is a star around its smallest node. Each round is a few
aggregates and joins; no neighbourhood is ever collected into one row, so a
hub with millions of edges is handled by ordinary partial aggregation. Edge
sets are checkpointed every round to keep plans short and tasks restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.session import work_root


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Each edge is re-attached from its larger end to the smallest neighbour of its smaller end.
    moved = both.where(F.col("v") > F.col("u")).join(low, on="u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(moved, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("v").agg(F.min("u").alias("m"))
    spokes = e.join(low, on="v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre), "a", "b")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node with an edge; component = smallest node id.

    Self-loops and NULL ends are ignored; direction does not matter.
    """
    work_root(edges.sparkSession)  # reliable checkpoint folder
    e = _canonical(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    leaves = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return roots.unionByName(leaves)
