"""Trailing (moving) means over the rows present, gaps skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(df: DataFrame, order_col: str, values: dict[str, str], window_size: int,
                  partition_cols: list[str] | tuple = (), places: int | None = 2) -> DataFrame:
    """Add ``out = mean(value)`` over the current row and up to ``window_size - 1``
    preceding rows of the same partition, in ``order_col`` order.

    The frame counts rows, not calendar steps: a missing month is skipped rather
    than averaged as zero, and the first rows average over the rows seen so far.
    ``values`` maps output names to input columns. Callers aggregate first, so the
    window sorts one row per period (per partition key), never raw rows.
    """
    if window_size < 1:
        raise ValueError("window_size must be at least 1")
    w = (Window.partitionBy(*partition_cols) if partition_cols else Window)
    w = w.orderBy(order_col).rowsBetween(1 - window_size, 0)
    out = df
    for name, col in values.items():
        mean = F.avg(col).over(w)
        out = out.withColumn(name, F.round(mean, places) if places is not None else mean)
    return out
