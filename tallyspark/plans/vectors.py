"""Nearest-centroid classification of feature vectors.

Centroids (one per class) are collected once with a size check and inlined as
literals, so scoring a sample against every centre is one projection: samples are
never joined, shuffled or sent to Python. Per-class means are plain grouped sums
of each vector element.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.vectors import vector_problem
from tallyspark.operators.nearest import (
    array_distance, assign_nearest, collect_centroids, nearest_struct, vector_mean_columns,
)
from tallyspark.operators.neighbours import neighbour_distance
from tallyspark.plans._output import output_dir
from tallyspark.sinks.reports import write_table
from tallyspark.sources.tables import read_table

TRAINING_DIMS = 4


def _dims(centres: list[tuple[int, list[float]]]) -> int | None:
    return len(centres[0][1]) if centres else None


def specimen_vector_check(samples: DataFrame, centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Samples that cannot be compared with the centroids, with the reason."""
    problem = vector_problem("features", F.lit(_dims(centres)))
    n = F.when(F.col("features").isNotNull(), F.size("features"))
    return (samples.select("sample_id", problem.alias("reason"), n.cast("int").alias("n_features"))
            .filter(F.col("reason").isNotNull()))


def valid_samples(samples: DataFrame, dims: int | None) -> DataFrame:
    """Samples whose vector has ``dims`` finite, non-null elements."""
    return samples.filter(vector_problem("features", F.lit(dims)).isNull())


def nearest_centroid(samples: DataFrame, centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Class and distance of the nearest centre for every valid sample, in one projection."""
    valid = valid_samples(samples, _dims(centres))
    return assign_nearest(valid, centres).select("sample_id", "class_id", "distance")


def class_sizes(samples: DataFrame, centroids: DataFrame,
                centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Samples and mean distance per class of the given centroids, empty classes included."""
    per_class = (nearest_centroid(samples, centres).groupBy("class_id")
                 .agg(F.count(F.lit(1)).alias("n_samples"),
                      F.round(F.avg("distance"), 4).alias("mean_distance")))
    return (centroids.select("class_id").join(per_class, "class_id", "left")
            .select("class_id", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "mean_distance"))


def _class_means(assigned: DataFrame, dims: int, label_col: str = "class_id") -> DataFrame:
    sums = assigned.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_samples"),
                                           *vector_mean_columns("features", dims))
    mean = F.array(*[F.col(f"_s{i}") / F.col("n_samples") for i in range(dims)])
    return sums.select(label_col, "n_samples", mean.alias("mean_vector"))


def class_feature_means(samples: DataFrame, centroids: DataFrame,
                        centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Mean vector of the samples nearest to each centroid; an empty class keeps its
    centroid. ``shift`` is how far the centre would move."""
    dims = _dims(centres)
    assigned = assign_nearest(valid_samples(samples, dims), centres)
    means = _class_means(assigned, dims)
    given = centroids.select("class_id", "centroid")
    joined = given.join(means, "class_id", "left")
    vec = F.coalesce("mean_vector", "centroid")
    return joined.select("class_id", F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
                         vec.alias("mean_vector"), array_distance("centroid", vec).alias("shift"))


def kmeans_centroids(samples: DataFrame, centres: list[tuple[int, list[float]]],
                     max_rounds: int = 20) -> tuple[list[tuple[int, list[float], int]], int]:
    """Lloyd's iteration from the given centres.

    Each round is one distributed pass and one stage: samples are scored against
    the current and the previous centres in one projection, and per-class element
    sums, counts and the number of samples whose class changed are accumulated as
    conditional sums of a single global aggregation (one small row per task is
    merged). Only those totals come back to the driver. Stops after the first round
    in which no sample changes class, or after ``max_rounds``.
    Returns ``[(class_id, centre, n_samples)]`` and the number of rounds run.
    """
    dims = _dims(centres)
    ids = [cid for cid, _ in centres]
    valid = valid_samples(samples, dims).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current, previous = centres, None
        counts: dict[int, int] = {}
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            new = nearest_struct("features", current).getField("class_id")
            scored = valid.withColumn("_new", new)
            if previous is None:
                changed = F.count(F.lit(1))
            else:
                old = nearest_struct("features", previous).getField("class_id")
                changed = F.count(F.when(old != F.col("_new"), F.lit(1)))
            sums = []
            for cid in ids:
                mine = F.col("_new") == cid
                sums.append(F.count(F.when(mine, F.lit(1))).alias(f"n_{cid}"))
                sums += [F.sum(F.when(mine, F.get(F.col("features"), i))).alias(f"s_{cid}_{i}")
                         for i in range(dims)]
            totals = scored.agg(changed.alias("_changed"), *sums).first()
            counts = {cid: totals[f"n_{cid}"] for cid in ids}
            updated = []
            for cid, centre in current:
                n = counts[cid]
                updated.append((cid, [totals[f"s_{cid}_{i}"] / n for i in range(dims)] if n else centre))
            previous, current = current, updated
            if totals["_changed"] == 0:
                break
        return [(cid, c, counts.get(cid, 0)) for cid, c in current], rounds
    finally:
        valid.unpersist()


def class_centroids_from_labels(samples: DataFrame, dims: int = TRAINING_DIMS) -> DataFrame:
    """Mean feature vector of the labelled samples of each class (a fitted
    nearest-centroid classifier)."""
    training = valid_samples(samples, dims).filter(F.col("label").isNotNull())
    means = _class_means(training, dims, "label")
    return means.select(F.col("label").cast("int").alias("class_id"),
                        F.col("mean_vector").alias("centroid"), "n_samples")


def label_unlabelled_specimens(samples: DataFrame, dims: int = TRAINING_DIMS) -> DataFrame:
    """Nearest fitted class for every valid sample without a label."""
    fitted = collect_centroids(class_centroids_from_labels(samples, dims))
    unlabelled = valid_samples(samples, dims).filter(F.col("label").isNull())
    return assign_nearest(unlabelled, fitted).select("sample_id", "class_id", "distance")


def nearest_centroid_accuracy(samples: DataFrame, centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Per label, how many labelled samples the given centroids put in their own class."""
    labelled = valid_samples(samples, _dims(centres)).filter(F.col("label").isNotNull())
    assigned = assign_nearest(labelled, centres)
    return (assigned.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("class_id") == F.col("label"), F.lit(1))).alias("n_correct"))
        .withColumn("accuracy", F.round(F.col("n_correct") / F.col("n_samples"), 4)))


# ---------------------------------------------------------------- jobs

def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_centroids")


def _centres(spark: SparkSession, data_dir: str) -> list[tuple[int, list[float]]]:
    return collect_centroids(_centroids(spark, data_dir))


def specimen_vector_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the samples that classification must reject to a quarantine table."""
    out = output_dir(spark, "specimen_vector_check", out_dir)
    checked = specimen_vector_check(_samples(spark, data_dir), _centres(spark, data_dir))
    return write_table(checked, f"{out}/quarantine")


def nearest_centroid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_centroid(_samples(spark, data_dir), _centres(spark, data_dir))


def class_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_sizes(_samples(spark, data_dir), _centroids(spark, data_dir), _centres(spark, data_dir))


def class_feature_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_feature_means(_samples(spark, data_dir), _centroids(spark, data_dir),
                               _centres(spark, data_dir))


KMEANS_SCHEMA = T.StructType([
    T.StructField("class_id", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("n_samples", T.LongType()), T.StructField("iterations", T.IntegerType())])


def kmeans_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    final, rounds = kmeans_centroids(_samples(spark, data_dir), _centres(spark, data_dir))
    return spark.createDataFrame([(cid, c, n, rounds) for cid, c, n in final], KMEANS_SCHEMA)


def class_centroids_from_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_centroids_from_labels(_samples(spark, data_dir))


def label_unlabelled_specimens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_unlabelled_specimens(_samples(spark, data_dir))


def nearest_centroid_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_centroid_accuracy(_samples(spark, data_dir), _centres(spark, data_dir))


def specimen_outliers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distance of every valid sample to its fifth nearest other: far samples are likely measuring errors."""
    valid = valid_samples(_samples(spark, data_dir), _dims(_centres(spark, data_dir))).select("sample_id", "features")
    return neighbour_distance(valid, output_dir(spark, "specimen_outliers", out_dir)).select("sample_id", "neighbour_distance")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_VALID_SQL = """
dims AS (SELECT max(len(centroid)) AS d FROM class_centroids),
valid AS (
  SELECT s.* FROM specimens s, dims
  WHERE s.features IS NOT NULL AND len(s.features) = dims.d
    AND list_bool_and(list_transform(s.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
scored AS (
  SELECT v.sample_id, v.label, v.features, c.class_id, sqrt(list_sum(list_transform(list_zip(v.features, c.centroid), lambda p: (p[1] - p[2]) ^ 2))) AS distance
  FROM valid v, class_centroids c
),
nearest AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, class_id) = 1
)"""

SPECIMEN_VECTOR_CHECK_SQL = """
WITH dims AS (SELECT max(len(centroid)) AS d FROM class_centroids)
SELECT sample_id, reason, n_features FROM (
  SELECT sample_id, len(features)::INTEGER AS n_features, CASE
    WHEN features IS NULL THEN 'null_vector'
    WHEN NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'null_element'
    WHEN len(features) <> dims.d THEN 'wrong_length' END AS reason
  FROM specimens, dims) WHERE reason IS NOT NULL"""

NEAREST_CENTROID_SQL = f"WITH {_VALID_SQL} SELECT sample_id, class_id, distance FROM nearest"

CLASS_SIZES_SQL = f"""WITH {_VALID_SQL}
SELECT c.class_id, count(n.sample_id) AS n_samples, round(avg(n.distance), 4) AS mean_distance
FROM class_centroids c LEFT JOIN nearest n ON n.class_id = c.class_id GROUP BY 1"""

NEAREST_CENTROID_ACCURACY_SQL = f"""WITH {_VALID_SQL}
SELECT label, count(*) AS n_samples, count(*) FILTER (WHERE class_id = label) AS n_correct,
       round((count(*) FILTER (WHERE class_id = label) / count(*))::DECIMAL(30,10), 4)::DOUBLE AS accuracy
FROM nearest WHERE label IS NOT NULL GROUP BY 1"""

_FITTED_SQL = """
train AS (
  SELECT * FROM specimens WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 4
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
),
fitted AS (
  SELECT label::INTEGER AS class_id,
         [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid,
         count(*) AS n_samples
  FROM train GROUP BY 1
)"""

CLASS_CENTROIDS_FROM_LABELS_SQL = f"WITH {_FITTED_SQL} SELECT * FROM fitted"

LABEL_UNLABELLED_SPECIMENS_SQL = f"""WITH {_FITTED_SQL}
SELECT sample_id, class_id, distance FROM (
  SELECT s.sample_id, c.class_id, sqrt(list_sum(list_transform(list_zip(s.features, c.centroid), lambda p: (p[1] - p[2]) ^ 2))) AS distance FROM specimens s, fitted c
  WHERE s.label IS NULL AND s.features IS NOT NULL AND len(s.features) = 4
    AND list_bool_and(list_transform(s.features, lambda x: x IS NOT NULL AND isfinite(x))))
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, class_id) = 1"""

CLASS_FEATURE_MEANS_SQL = f"""WITH {_VALID_SQL},
means AS (
  SELECT class_id, count(*) AS n,
         [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS mean_vector
  FROM nearest GROUP BY 1
)
SELECT c.class_id, coalesce(m.n, 0) AS n_samples, coalesce(m.mean_vector, c.centroid) AS mean_vector,
       sqrt(list_sum(list_transform(list_zip(c.centroid, coalesce(m.mean_vector, c.centroid)),
                                    lambda p: (p[1] - p[2]) ^ 2))) AS shift
FROM class_centroids c LEFT JOIN means m ON m.class_id = c.class_id"""

SPECIMEN_OUTLIERS_SQL = f"""WITH {_VALID_SQL},
numbered AS (SELECT sample_id, features, row_number() OVER () AS i FROM valid),
ranked AS (
  SELECT a.i, sqrt(list_sum(list_transform(list_zip(a.features, b.features), lambda p: (p[1] - p[2]) ^ 2))) AS distance
  FROM numbered a JOIN numbered b ON a.i <> b.i QUALIFY row_number() OVER (PARTITION BY a.i ORDER BY distance) = 5
)
SELECT n.sample_id, r.distance AS neighbour_distance FROM numbered n LEFT JOIN ranked r ON n.i = r.i"""
