"""Joins of a large fact table to a lookup table (store list, department stats).

A lookup is broadcast only after counting it: when it has at most
``max_broadcast_rows`` rows every executor gets a copy and the fact side is never
shuffled; beyond that bound the join is left to the planner (a shuffle join, with
adaptive execution splitting skewed keys). The count reads at most
``max_broadcast_rows + 1`` rows of the lookup's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A narrow lookup (a key and one or two short values) of this many rows is a few
# tens of megabytes once hashed: small enough to copy to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 250_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one row more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``fact.join(lookup, on, how)``, broadcasting ``lookup`` when it is proven small."""
    side = F.broadcast(lookup) if is_small(lookup, max_broadcast_rows) else lookup
    return fact.join(side, on, how)
