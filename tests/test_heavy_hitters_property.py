"""Misra-Gries summaries against exact counts on random skewed key streams."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators.heavy_hitters import heavy_hitters

KEYS = st.lists(st.integers(min_value=0, max_value=40).map(lambda i: f"k{i * i % 41}"), min_size=1, max_size=400)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=KEYS, counters=st.integers(min_value=1, max_value=8), parts=st.integers(min_value=1, max_value=5))
def test_estimates_are_lower_bounds_within_n_over_counters(spark, keys, counters, parts):
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(parts)
    truth = Counter(keys)
    n = len(keys)
    got = {r.key: r.n for r in heavy_hitters(df, "key", counters).collect()}
    for key, est in got.items():
        assert 0 < est <= truth[key]
    for key, count in truth.items():
        assert count - got.get(key, 0) <= n / (counters + 1)
