"""Shared operators against direct Python versions on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.moving import trailing_mean
from tallyspark.operators.topk import top_k_per_group

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SERIES = st.dictionaries(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)),
                         st.integers(0, 1000), min_size=1, max_size=40)


@SETTINGS
@given(series=SERIES, window=st.integers(1, 4))
def test_trailing_mean_over_rows_present(spark, series, window):
    df = spark.createDataFrame([(g, t, v) for (g, t), v in series.items()], "g string, t int, v bigint")
    got = {(r.g, r.t): r.m for r in trailing_mean(df, "t", {"m": "v"}, window, ["g"], places=None).collect()}
    for g in {g for g, _ in series}:
        points = sorted((t, v) for (h, t), v in series.items() if h == g)
        for i, (t, _) in enumerate(points):
            last = [v for _, v in points[max(0, i - window + 1): i + 1]]
            assert abs(got[(g, t)] - sum(last) / len(last)) < 1e-9


ROWS = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.sampled_from(["p", "q", "r", "s", "t"]),
                          st.integers(0, 5)), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=ROWS, k=st.integers(1, 4))
def test_top_k_per_group_with_ties(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, key string, n int")
    got = {(r.g, r.rank): (r.key, r.n)
           for r in top_k_per_group(df, ["g"], k, [F.col("n").desc(), F.col("key").asc()]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        for i, (_, key, n) in enumerate(ranked, start=1):
            want[(g, i)] = (key, n)
    assert got == want
