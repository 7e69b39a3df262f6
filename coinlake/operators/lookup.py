"""Star-schema lookups: code dimensions and left joins from facts to dimensions.

Small dimensions are broadcast only after their size is checked; larger ones
are joined by shuffle, where adaptive execution splits skewed keys (a market
maker can hold a large share of all trades).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.codes import two_valued_code

# Largest dimension broadcast to every task; above it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def code_dimension(df: DataFrame, label: str, codes: tuple[str, str, str], key: str, out_label: str) -> DataFrame:
    """Every observed label with its two-valued key, one row per (key, label)."""
    return df.select(two_valued_code(label, codes).alias(key), F.col(label).alias(out_label)).distinct()


def bounded(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Persist a dimension and tell whether it is small enough to broadcast."""
    kept = dim.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.limit(max_rows + 1).count() <= max_rows


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attributes: dict[str, str],
    *,
    small: bool = False,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` on exact key equality, adding renamed attributes.

    A fact row gets one output row per matching dimension row, or one row with
    NULL attributes when nothing matches (NULL keys match nothing).
    ``small=True`` marks a dimension whose size was checked, which is broadcast.
    """
    side = dim.select(F.col(dim_key).alias("_lookup_key"), *[F.col(s).alias(t) for s, t in attributes.items()])
    if small:
        side = F.broadcast(side)
    joined = fact.join(side, fact[fact_key] == side["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def lookup_checked(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, attributes: dict[str, str]
) -> DataFrame:
    """``lookup`` that broadcasts the dimension when its row count is within the limit."""
    kept, small = bounded(dim)
    return lookup(fact, kept, fact_key, dim_key, attributes, small=small)
