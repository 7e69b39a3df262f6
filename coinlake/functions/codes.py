"""Two-valued code keys of the warehouse.

Each code dimension gives one label its own key and every other label,
NULL included, the second key. The values are the warehouse's surrogate codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label that gets the first key, first key, key for everything else)
SIDE_CODES = ("BUY", "TSD1", "TSD2")
TRADE_STATUS_CODES = ("FILLED", "TST1", "TST2")
TRANSFER_STATUS_CODES = ("SUCCESS", "PTST1", "PTST2")


def two_valued_code(label: Column | str, codes: tuple[str, str, str]) -> Column:
    """First key when the label equals the chosen label exactly, else the second key."""
    c = F.col(label) if isinstance(label, str) else label
    match, first, other = codes
    return F.when(c == F.lit(match), F.lit(first)).otherwise(F.lit(other))
