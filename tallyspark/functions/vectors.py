"""Feature-vector checks and Euclidean distance as higher-order SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col


def vector_problem(features, dims) -> Column:
    """Why a vector cannot be compared with ``dims``-long centroids, or null if it can.

    ``null_vector`` for a null array, ``null_element`` when an element is null, NaN or
    infinite, ``wrong_length`` when the length differs from ``dims``.
    """
    v = _col(features)
    dims = dims if isinstance(dims, Column) else F.lit(dims)
    bad_element = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.when(v.isNull(), F.lit("null_vector"))
            .when(bad_element, F.lit("null_element"))
            .when(F.size(v) != dims, F.lit("wrong_length")))


def euclidean_to(features, centre: list[float]) -> Column:
    """Euclidean distance from each row's vector to one fixed centre.

    The centre is inlined as literals, so the distance is a short chain of
    arithmetic per row with no array allocation for the centre.
    """
    v = _col(features)
    total = None
    for i, c in enumerate(centre):
        d = F.get(v, i) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return F.sqrt(total)
