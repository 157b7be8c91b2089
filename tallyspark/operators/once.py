"""Compute expensive per-row values exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, evaluating each expression once per row.

    Regular-expression parsing results (token arrays, CSV field arrays) are read by
    many derived columns and filters. Written as plain projections, the optimizer may
    copy the expression into each use or into a pushed-down filter and evaluate it
    repeatedly. Emitting the values through a one-element ``explode`` makes them a
    generated column: every later expression and filter reads the stored value.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    out = df.select("*", F.explode(F.array(packed)).alias("_once"))
    return out.select(*df.columns, *[F.col(f"_once.{name}").alias(name) for name in columns])
