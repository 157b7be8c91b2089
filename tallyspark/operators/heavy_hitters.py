"""Frequent items with bounded memory: mergeable Misra-Gries summaries.

Each input partition keeps at most ``counters`` keys. When a batch pushes it over,
the (counters+1)-th largest count is subtracted from every key and keys at or below
zero are dropped (Agarwal et al., "Mergeable Summaries", PODS 2012). Summaries of all
partitions are then added up with an ordinary aggregation. Every estimate is a lower
bound at most ``n / (counters + 1)`` below the true count, where ``n`` is the number
of input rows, so with enough counters every frequent key survives.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise(column: str, counters: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[column].value_counts(dropna=False)
            counts = counts.add(seen, fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({column: counts.index.astype(object),
                            "n": counts.to_numpy().astype("int64")})
    return run


def heavy_hitters(df: DataFrame, column: str, counters: int = 10_000,
                  count_col: str = "n", tasks_per_core: int = 4) -> DataFrame:
    """Estimated counts of the keys of ``column`` that survive the summaries.

    Each summary task emits at most ``counters`` rows, so the merge shuffles at most
    ``counters`` rows per task. Inputs with many more partitions than cores are first
    merged without a shuffle (``coalesce``) to ``tasks_per_core`` tasks per core,
    which bounds the merge while keeping every core busy.
    """
    schema = T.StructType([T.StructField(column, df.schema[column].dataType),
                           T.StructField("n", T.LongType())])
    keys = df.select(column)
    if not keys.isStreaming:
        target = keys.sparkSession.sparkContext.defaultParallelism * tasks_per_core
        if keys.rdd.getNumPartitions() > target:
            keys = keys.coalesce(target)
    partial = keys.mapInPandas(_summarise(column, counters), schema)
    return partial.groupBy(column).agg(F.sum("n").alias(count_col))
