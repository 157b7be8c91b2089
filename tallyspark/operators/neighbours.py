"""Exact distances to the nearest other points, without comparing all pairs.

Space is cut into boxes of about equally many points. A point's nearest points in its own box bound how far the
true ones can be; it then visits only the boxes within that distance. The cuts are
fitted to a bounded sample, which affects the boxes' sizes, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sinks.reports import write_table

BOX_POINTS, SAMPLE_POINTS, BLOCK = 1000, 100_000, 256


@dataclass
class Cut:
    """Points whose value in ``dim`` is below ``at`` are on the ``low`` side. Sides are cuts again, or box numbers."""

    dim: int
    at: float
    low: Cut | int
    high: Cut | int


def fit_boxes(sample: np.ndarray, boxes: float) -> Cut | int:
    """Cuts at the median of the widest dimension until there are about ``boxes`` boxes."""
    numbers = iter(range(1 << 62))

    def cut(points: np.ndarray, wanted: float) -> Cut | int:
        if wanted > 1 and len(points) > 1:
            dim = int(np.argmax(np.ptp(points, axis=0)))
            at = float(np.median(points[:, dim]))
            low = points[:, dim] < at
            if low.any() and not low.all():
                return Cut(dim, at, cut(points[low], wanted / 2), cut(points[~low], wanted / 2))
        return next(numbers)

    return cut(sample, boxes)


def boxes_within(tree: Cut | int, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's position and a box that is at most ``reach`` away from it along each cut."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def go(node: Cut | int, which: np.ndarray) -> None:
        if not len(which):
            return
        if isinstance(node, int):
            found.append((which, np.full(len(which), node)))
            return
        apart = points[which, node.dim] - node.at
        go(node.low, which[apart - reach[which] < 0])
        go(node.high, which[apart + reach[which] >= 0])

    go(tree, np.arange(len(points)))
    return tuple(np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found) if found else ((), ())))


def nearest_in_box(points: np.ndarray, others: np.ndarray, copies: np.ndarray, k: int) -> np.ndarray:
    """For each point the ``k`` least distances to ``others``, each counted ``copies`` times; infinite where there are fewer."""
    out = np.full((len(points), k), np.inf)
    for a in range(0, len(points), BLOCK):
        total = np.zeros((len(points[a:a + BLOCK]), len(others)))
        for dim in range(points.shape[1]):
            total += (points[a:a + BLOCK, dim, None] - others[None, :, dim]) ** 2
        near = np.argpartition(total, min(k, total.shape[1]) - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(total, near, 1), axis=1), 1)
        distance = np.column_stack((np.sqrt(np.take_along_axis(total, near, 1)), np.full(len(near), np.inf)))
        # the i-th nearest sample is a copy of the first point that brings the number of samples above i
        reached = np.cumsum(np.minimum(copies[near], k), axis=1)
        out[a:a + BLOCK] = np.take_along_axis(distance, (reached[:, :, None] <= np.arange(k)).sum(1), 1)
    return out


def neighbour_distance(samples: DataFrame, out: str, k: int = 5, features: str = "features", box_points: int = BOX_POINTS) -> DataFrame:
    """``samples`` with ``neighbour_distance``, the Euclidean distance to the ``k``-th nearest other sample, null if there are fewer.

    Vectors are valid and equally long. Equal vectors are one point with a number of copies, so many doubles cost no more
    than one. The points are written below ``out``."""
    points = write_table(samples.groupBy(features).agg(F.count("*").alias("copies")).withColumnRenamed(features, "point"), f"{out}/points")
    count = points.count()
    sample = points.select("point").orderBy(F.xxhash64("point")).limit(SAMPLE_POINTS).toPandas()
    if sample.empty:
        return samples.withColumn("neighbour_distance", F.lit(None).cast("double"))
    tree = fit_boxes(np.stack(sample.point.to_numpy()), count / box_points)

    def own(batches):
        for rows in batches:
            data = np.stack(rows.point.to_numpy())
            which, box = boxes_within(tree, data, np.zeros(len(data)))
            yield rows.iloc[which].assign(box=box)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        data, copies = np.stack(rows.point.to_numpy()), rows.copies.to_numpy()
        near = nearest_in_box(data, data, copies, k + 1)[:, 1:]  # a point's first copy is the sample itself
        return rows.assign(near=list(near))

    def visits(batches):
        for rows in batches:
            data, reach = np.stack(rows.point.to_numpy()), np.stack(rows.near.to_numpy())[:, -1]
            which, box = boxes_within(tree, data, reach * (1 + 1e-12))
            away = box != rows.box.to_numpy()[which]
            yield pd.DataFrame({"point": rows.point.to_numpy()[which[away]], "box": box[away]})

    def visit(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"point": [], "near": []}, dtype=object)
        near = nearest_in_box(np.stack(asking.point.to_numpy()), np.stack(there.point.to_numpy()), there.copies.to_numpy(), k)
        return pd.DataFrame({"point": asking.point, "near": list(near)})

    boxed = points.mapInPandas(own, "point array<double>, copies bigint, box bigint")
    at_home = write_table(boxed.groupBy("box").applyInPandas(search, "point array<double>, copies bigint, box bigint, near array<double>"), f"{out}/at_home")
    away = (at_home.select("point", "box", "near").mapInPandas(visits, "point array<double>, box bigint").groupBy("box")
            .cogroup(at_home.select("point", "copies", "box").groupBy("box")).applyInPandas(visit, "point array<double>, near array<double>"))
    every = at_home.select("point", "near").unionByName(away).groupBy("point").agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    distance = F.get("near", k - 1)
    found = every.select(F.col("point").alias(features), F.when(distance < float("inf"), distance).alias("neighbour_distance"))
    return samples.join(found, features)
