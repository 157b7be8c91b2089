"""Top-k rows overall and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of at
    most ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
