"""Whiten embeddings: turn them into uncorrelated components of equal spread.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace iteration.
Vectors stay where they are: each step sends a small matrix Q to every task and adds up the
products XᵀXQ of the centred vectors. A polynomial of such steps damps the unwanted part of
the spectrum; the result is made orthogonal, and the Rayleigh-Ritz step finds the eigenvectors in
it. This repeats until the residuals certify them to double precision.

Vectors hold whole numbers, so their sums are exact and nothing is lost by centring;
``fixed_point`` makes such vectors from fractions.

Defined results: vectors that are null or have a null or non-finite entry are left out; of different
lengths, the most frequent one counts (of equals, the longest) and others are left
out; an id may be null or repeated, each row has its own result; directions without any spread have no
component, so equal vectors or an empty table give no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Steps that look for the lower end of the spectrum, and largest degree of the polynomial.
LEAD, DEGREE = 12, 20
#: Residual, relative to the largest eigenvalue, at which an eigenvector is certified.
CERTIFIED = 2e-14
#: Spread between a filtered block's directions that leaves them enough digits.
SPREAD = 1e10


def fixed_point(vector: Column, scale: int = 64, offset: int = 0) -> Column:
    """``vector`` as whole numbers floor(scale * entry) + offset; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("bigint")))


@dataclass
class Centre:
    """Number of vectors and exact sums of their entries."""

    n: int
    sums: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean, correctly rounded however large the mean is."""
        near = self.sums // self.n
        return (rows - near) - (self.sums - near * self.n) / self.n

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """Sum over the entries of (n * entry - sum)², exact."""
        near = self.sums // self.n
        apart, rest = rows - near, self.sums - near * self.n
        if not len(rows) or (float(np.abs(apart).max()) + 1) ** 2 * self.n ** 2 * rows.shape[1] < 2 ** 62:
            return pa.array(((apart * self.n - rest) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = apart.astype(object) * self.n - rest.astype(object)
        return pa.array([Decimal(int(x)) for x in (exact ** 2).sum(1)], pa.decimal128(38, 0))


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(parts: DataFrame, length: int) -> np.ndarray:
    """Totals of ``value`` by ``at``, whose number is fixed."""
    total = parts.groupBy("at").agg(F.sum("value").alias("value")).coalesce(8).toArrow()
    out = np.zeros(length, np.int64 if pa.types.is_integer(total.schema.field("value").type) else np.float64)
    out[total.column("at").to_numpy()] = total.column("value").to_numpy()
    return out


def centre_of(vectors: DataFrame, length: int) -> Centre:
    """Count and sums of ``x`` over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for batch in batches:
            total[:-1] += _rows(batch.column(0), length).sum(0)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1, dtype=np.int32)), pa.array(total)], ["at", "value"])

    total = _summed(vectors.select("x").mapInArrow(run, "at int, value bigint"), length + 1)
    return Centre(int(total[-1]), total[:-1])


def covariance_times(vectors: DataFrame, centre: Centre) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies a matrix by the covariance of ``x``, in one pass over the vectors."""
    length = len(centre.sums)

    def times(q: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(q.shape)
            for batch in batches:
                x = centre.centred(_rows(batch.column(0), length))
                total += x.T @ (x @ q)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(q.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "value"])

        return _summed(vectors.select("x").mapInArrow(run, "at int, value double"), q.size).reshape(q.shape) / centre.n

    return times


def _lower_end(diagonal: list[float], beside: list[float]) -> float:
    """A lower bound of the spectrum from the coefficients of a Lanczos run."""
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, of a symmetric matrix without negative ones, and their
    unit eigenvectors as columns. ``times`` multiplies the matrix with others."""
    width = min(length, count + max(8, count // 2))
    random = np.random.default_rng(11)
    basis = np.linalg.qr(random.normal(size=(length, width)))[0]
    probe = random.normal(size=length)
    probes, diagonal, beside = [probe / np.linalg.norm(probe)], [], []
    for _ in range(min(LEAD, length)):
        # the same pass advances the block and a Lanczos run that finds where the spectrum ends
        image = times(np.column_stack((basis, probes[-1])))
        basis = np.linalg.qr(image[:, :-1])[0]
        diagonal.append(float(probes[-1] @ image[:, -1]))
        known, rest = np.array(probes).T, image[:, -1]
        for _ in range(2):
            rest = rest - known @ (known.T @ rest)
        beside.append(float(np.linalg.norm(rest)))
        if beside[-1] <= 1e-9 * abs(diagonal[0]):
            break
        probes.append(rest / beside[-1])
    low, best = _lower_end(diagonal, beside), np.inf
    while True:
        image = times(basis)
        product = basis.T @ image
        values, turn = np.linalg.eigh((product + product.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        if values[0] <= 0:
            return values[:count], basis[:, :count]
        residual = float(np.linalg.norm(image - basis * values, axis=0)[:count].max() / values[0])
        # rounding in the sums can keep residuals above the mark: then stop once they no longer fall
        if residual <= CERTIFIED or width == length or best / 4 < residual < 1e-11:
            return values[:count], basis[:, :count]
        best = min(best, residual)
        basis = np.linalg.qr(_filtered(times, basis, values, low, count, residual))[0]


def _filtered(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, values: np.ndarray, low: float,
              count: int, residual: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``basis``: small for eigenvalues from ``low`` to the
    block's least, steeply growing above. Its degree follows from how far the residual must fall."""
    middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
    growth = np.arccosh(np.maximum(1 + 1e-7, (values[[0, count - 1]] - middle) / half))
    needed = np.log(max(10.0, 10 * residual / CERTIFIED)) / growth[1]
    allowed = max(2.0, np.log(SPREAD) / max(1e-9, growth[0] - growth[1]))
    sigma = half / (values[0] - middle)
    first = sigma
    before, now = basis, (times(basis) - middle * basis) * (sigma / half)
    for _ in range(int(min(max(2, np.ceil(needed)), allowed, DEGREE)) - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 32) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling spread: the id, ``component``, ``n`` (vectors in
    all), ``deviation`` (decimal, sum over entries of (n * entry - sum)²), ``whitened`` (the centred vector on the component, in
    standard deviations), ``explained`` (the component's share of all variance) and ``identity_error`` (largest
    entry by which the covariance of ``whitened`` differs from the identity, measured in a last pass)."""
    id_kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    kept = vectors.select(F.col(id_col).alias("id"), vectors[vector_col].cast("array<bigint>").alias("x"))
    kept = stored(kept.where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull())), "vectors")
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length = lengths.length
    kept = kept.where(F.size("x") == length)
    centre = centre_of(kept, length)
    times = covariance_times(kept, centre)
    values, directions = leading_eigenpairs(times, length, min(components, length))
    there = values > 1e-12 * max(values[0], 0)
    values, directions = values[there], directions[:, there]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    total = _total_variance(kept, centre)
    count = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2048) for b in batches for at in range(0, b.num_rows, 2048)):
            rows, n = _rows(batch.column(1), length), batch.num_rows
            whose = pa.array(np.repeat(np.arange(n), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(whose), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), n)),
                 pa.array(np.full(n * count, centre.n)), centre.deviations(rows).take(whose),
                 pa.array((centre.centred(rows) @ scaled).ravel()), pa.array(np.tile(values / total, n)),
                 pa.array(np.full(n * count, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.select("id", "x").mapInArrow(run, schema)


def _total_variance(vectors: DataFrame, centre: Centre) -> float:
    """Trace of the covariance."""
    length = len(centre.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((float((centre.centred(_rows(b.column(0), length)) ** 2).sum()) for b in batches), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total])], ["at", "value"])

    return _summed(vectors.select("x").mapInArrow(run, "at int, value double"), 1)[0] / centre.n
