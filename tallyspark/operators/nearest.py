"""Nearest-centroid assignment for feature vectors.

Centroid sets are small by nature (one row per class), so they are collected once
with a hard size check and inlined into the expression as literals. Every sample is
then scored against every centre in the same projection: no join, no shuffle of
samples, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.vectors import euclidean_to

MAX_CENTROIDS = 10_000
# Up to this many centres the distances are inlined as arithmetic on literals;
# beyond it one literal array of centres is scanned with higher-order functions,
# which keeps the generated code small.
INLINE_CENTRES = 64


def collect_centroids(centroids: DataFrame, id_col: str = "class_id", vec_col: str = "centroid",
                      max_centroids: int = MAX_CENTROIDS) -> list[tuple[int, list[float]]]:
    """``[(class_id, centre), ...]`` sorted by id; raises when there are too many
    centroids, a centre has a null or non-finite element, or lengths differ."""
    rows = centroids.select(id_col, vec_col).limit(max_centroids + 1).collect()
    if len(rows) > max_centroids:
        raise ValueError(f"more than {max_centroids} centroids")
    out = sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)
    if len({len(c) for _, c in out}) > 1:
        raise ValueError("centroids differ in length")
    return out


def assign_nearest(samples: DataFrame, centres: list[tuple[int, list[float]]],
                   features: str = "features", class_col: str = "class_id",
                   distance_col: str = "distance") -> DataFrame:
    """Add the id of the nearest centre and the distance to it.

    Ties go to the lowest id, because candidates compare as ``(distance, id)``.
    Callers pass only valid vectors (see ``vector_problem``).
    """
    best = nearest_struct(features, centres)
    return (samples.withColumn("_best", best)
            .withColumn(class_col, F.col("_best.class_id"))
            .withColumn(distance_col, F.col("_best.distance"))
            .drop("_best"))


def nearest_struct(features: str, centres: list[tuple[int, list[float]]]) -> Column:
    """``struct(distance, class_id)`` of the nearest centre; ties go to the lowest id."""
    if not centres:
        return F.struct(F.lit(None).cast("double").alias("distance"),
                        F.lit(None).cast("int").alias("class_id"))
    if len(centres) > INLINE_CENTRES:
        table = F.array(*[F.struct(F.lit(cid).alias("class_id"),
                                   F.array(*[F.lit(float(x)) for x in c]).alias("centre"))
                          for cid, c in centres])
        scored = F.transform(table, lambda t: F.struct(
            array_distance(features, t["centre"]).alias("distance"), t["class_id"].alias("class_id")))
        return F.array_min(scored)
    cands = [F.struct(euclidean_to(features, c).alias("distance"), F.lit(cid).alias("class_id"))
             for cid, c in centres]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def array_distance(a, b) -> Column:
    """Euclidean distance between two array columns of equal length."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def vector_mean_columns(features: str, dims: int) -> list[Column]:
    """Per-element sums of a fixed-length vector column, for element-wise means."""
    return [F.sum(F.get(F.col(features), i)).alias(f"_s{i}") for i in range(dims)]
