import os

import numpy as np
import pytest

from tallyspark.operators.nearest import collect_centroids
from tallyspark.plans import vectors
from tallyspark.sources.tables import read_table
from tests import rows


def test_ties_go_to_the_lowest_class(spark):
    centres = collect_centroids(rows.centroids(spark, [(1, [0.0, 0.0]), (2, [2.0, 0.0])]))
    samples = rows.specimens(spark, [(1, [0.0, 1.0], None), (2, [1.0, 0.0], None), (3, [3.0, 0.0], None),
                                     (4, [1.0], None), (5, None, None), (6, [float("nan"), 0.0], None),
                                     (7, [None, 1.0], None)])
    got = {r.sample_id: r.class_id for r in vectors.nearest_centroid(samples, centres).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    bad = {(r.sample_id, r.reason, r.n_features) for r in vectors.specimen_vector_check(samples, centres).collect()}
    assert bad == {(4, "wrong_length", 1), (5, "null_vector", None), (6, "null_element", 2),
                   (7, "null_element", 2)}


def _lloyd(x: np.ndarray, c: np.ndarray, max_rounds: int = 20):
    """Plain Lloyd's iteration, written out directly as the definition to compare with."""
    prev = None
    for rounds in range(1, max_rounds + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = c.copy()
        for k in range(len(c)):
            if (assign == k).any():
                new[k] = x[assign == k].mean(axis=0)
        changed = prev is None or (assign != prev).any()
        prev, c = assign, new
        if not changed:
            break
    return c, np.bincount(prev, minlength=len(c)), rounds


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kmeans_matches_direct_lloyd_iteration(spark, data_root, dataset):
    data = os.path.join(data_root, dataset)
    samples = read_table(spark, data, "specimens")
    centres = collect_centroids(read_table(spark, data, "class_centroids"))
    got, rounds = vectors.kmeans_centroids(samples, centres)
    valid = vectors.valid_samples(samples, 4).select("features").collect()
    x = np.array([r.features for r in valid])
    c, n, want_rounds = _lloyd(x, np.array([c for _, c in centres]))
    assert rounds == want_rounds
    for (cid, centre, count), w, wn in zip(got, c, n):
        assert np.allclose(centre, w) and count == wn


def test_fitted_centroids_classify_unlabelled(spark):
    samples = rows.specimens(spark, [(1, [0.0, 0.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0, 0.0], 1),
                                     (3, [10.0, 0.0, 0.0, 0.0], 2), (4, [9.0, 0.0, 0.0, 0.0], None),
                                     (5, [1.0, 0.0, 0.0], None), (6, [6.0, 0.0, 0.0, 0.0], None)])
    fitted = {r.class_id: (r.centroid, r.n_samples) for r in vectors.class_centroids_from_labels(samples).collect()}
    assert fitted == {1: ([1.0, 0.0, 0.0, 0.0], 2), 2: ([10.0, 0.0, 0.0, 0.0], 1)}
    got = {(r.sample_id, r.class_id, r.distance) for r in vectors.label_unlabelled_specimens(samples).collect()}
    assert got == {(4, 2, 1.0), (6, 2, 4.0)}


def test_empty_class_keeps_its_centre(spark):
    cents = rows.centroids(spark, [(1, [0.0, 0.0]), (2, [100.0, 100.0])])
    centres = collect_centroids(cents)
    samples = rows.specimens(spark, [(1, [0.0, 2.0], 1), (2, [2.0, 0.0], 2)])
    means = {r.class_id: (r.n_samples, r.mean_vector, r.shift)
             for r in vectors.class_feature_means(samples, cents, centres).collect()}
    assert means[2] == (0, [100.0, 100.0], 0.0)
    assert means[1][0] == 2 and means[1][1] == [1.0, 1.0]
    sizes = {tuple(r) for r in vectors.class_sizes(samples, cents, centres).collect()}
    assert sizes == {(1, 2, 2.0), (2, 0, None)}
    acc = {tuple(r) for r in vectors.nearest_centroid_accuracy(samples, centres).collect()}
    assert acc == {(1, 1, 1, 1.0), (2, 1, 0, 0.0)}


def test_many_centres_use_the_array_form_with_the_same_result(spark):
    from tallyspark.operators import nearest
    centres = [(i + 1, [float(i), float(i % 7)]) for i in range(100)]
    samples = rows.specimens(spark, [(j, [j * 0.37, (j * 13) % 7 * 1.0], None) for j in range(200)])
    many = {r.sample_id: (r.class_id, round(r.distance, 9))
            for r in vectors.nearest_centroid(samples, centres).collect()}
    for sid, (cid, dist) in many.items():
        x = [sid * 0.37, (sid * 13) % 7 * 1.0]
        want = min((((x[0] - c[0]) ** 2 + (x[1] - c[1]) ** 2) ** 0.5, k) for k, c in centres)
        assert (cid, dist) == (want[1], round(want[0], 9))
    assert nearest.INLINE_CENTRES < len(centres)
