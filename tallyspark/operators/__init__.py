"""Relational building blocks shared by several reports."""

from tallyspark.operators.joins import lookup_join, DEFAULT_MAX_BROADCAST_ROWS
from tallyspark.operators.once import with_columns_once
from tallyspark.operators.topk import top_k, top_k_per_group
from tallyspark.operators.moving import trailing_mean
from tallyspark.operators.heavy_hitters import heavy_hitters
from tallyspark.operators.nearest import (
    collect_centroids, assign_nearest, array_distance, vector_mean_columns,
)

__all__ = [
    "lookup_join", "DEFAULT_MAX_BROADCAST_ROWS", "with_columns_once", "top_k", "top_k_per_group", "trailing_mean",
    "heavy_hitters", "collect_centroids", "assign_nearest", "array_distance", "vector_mean_columns",
]
