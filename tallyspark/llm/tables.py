"""Add up arrays that tasks have counted, without gathering them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODEC = "zstd"
SCHEMA = "part int, task int, total binary"
#: Tasks whose arrays meet in the first of two steps.
FAN_IN = 64


def parts_of(table: np.ndarray, task: int, n_parts: int) -> pa.RecordBatch:
    """``table`` cut into ``n_parts`` rows for ``add_up``; its length is a multiple of that."""
    parts = [pa.compress(p.tobytes(), CODEC, asbytes=True) for p in table.reshape(n_parts, -1)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(n_parts), pa.int32()), pa.array([task] * n_parts, pa.int32()), pa.array(parts, pa.binary())],
        ["part", "task", "total"])


def add_up(counted: DataFrame, length: int, dtype: str) -> np.ndarray:
    """The sum of all tasks' tables, each of ``length`` values. Rows are added as they arrive, first
    by groups of tasks, then over all; only the finished table, whose size is fixed,
    reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, task, packed in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(pa.decompress(packed, size, CODEC), dtype)
                key = part, task // FAN_IN
                totals[key] = totals[key] + values if key in totals else values
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in totals], pa.int32()), pa.array([k[1] for k in totals], pa.int32()),
                 pa.array([pa.compress(v.tobytes(), CODEC, asbytes=True) for v in totals.values()], pa.binary())],
                ["part", "task", "total"])

    n_parts = 16
    size = length // n_parts * np.dtype(dtype).itemsize
    some = counted.repartition(F.col("part"), F.floor(F.col("task") / FAN_IN)).mapInArrow(run, SCHEMA)
    whole = some.withColumn("task", F.lit(0)).repartition("part").mapInArrow(run, SCHEMA)
    out = np.zeros((n_parts, length // n_parts), dtype)
    for row in whole.toLocalIterator():
        out[row.part] = np.frombuffer(pa.decompress(bytes(row.total), size, CODEC), dtype)
    return out.reshape(-1)
