"""Approximate reports against exact counts computed by brute force."""

import os
from collections import Counter

import pytest

from tallyspark.plans import staff, weblogs
from tallyspark.sources.access_log import log_fields
from tallyspark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "weblog_lines")


def _full_fields(lines):
    return log_fields(lines).filter("n_tokens >= 10")


def test_top_urls_bounds(lines):
    rows = _full_fields(lines).select("path").collect()
    n = len(rows)
    truth = Counter(r.path for r in rows)
    got = {r.path: r.n_requests for r in weblogs.approx_top_urls(lines).collect()}
    assert len(got) <= 100
    for path, count in truth.items():
        if count > 0.01 * n:
            assert path in got
    for path, est in got.items():
        assert abs(est - truth[path]) <= 0.001 * n


def test_top_urls_with_few_counters_still_bounded(lines):
    """Tiny summaries force many decrements; the error bound must still hold."""
    rows = _full_fields(lines).select("path").collect()
    n = len(rows)
    truth = Counter(r.path for r in rows)
    counters = 50
    from tallyspark.operators.heavy_hitters import heavy_hitters
    paths = _full_fields(lines).select("path").repartition(4)
    for r in heavy_hitters(paths, "path", counters).collect():
        assert 0 <= truth[r.path] - r.n <= n / (counters + 1)


def test_distinct_hosts_within_five_percent(lines):
    exact = {}
    for r in _full_fields(lines).select("month", "host").distinct().collect():
        exact[r.month] = exact.get(r.month, 0) + 1
    got = {r.month: r.n_hosts for r in weblogs.approx_distinct_hosts_by_month(lines).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def _rank_ok(values: list, v, q: float, tol_rank: float) -> bool:
    s = sorted(values)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * len(s)) <= tol_rank for r in ranks)


def test_bytes_percentiles_rank_condition(lines):
    per_month = {}
    for r in _full_fields(lines).filter("bytes is not null").select("month", "bytes").collect():
        per_month.setdefault(r.month, []).append(r.bytes)
    for r in weblogs.approx_bytes_percentiles_by_month(lines).collect():
        vals = per_month[r.month]
        assert r.n_lines == len(vals)
        assert _rank_ok(vals, r.p50_bytes, 0.5, 0.01 * len(vals))
        assert _rank_ok(vals, r.p95_bytes, 0.95, 0.01 * len(vals))


def test_salary_quantiles_rank_condition(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "odd"), "staff")
    per_dept = {}
    for r in df.filter("salary is not null").collect():
        per_dept.setdefault(r.dno, []).append(r.salary)
    for r in staff.approx_salary_quantiles_by_dept(df).collect():
        vals = per_dept[r.dno]
        tol = max(1.0, 0.01 * len(vals))
        assert r.n_salaries == len(vals)
        assert _rank_ok(vals, r.p50_salary, 0.5, tol) and _rank_ok(vals, r.p90_salary, 0.9, tol)


def test_summaries_of_many_partitions_are_merged_before_the_shuffle(spark, sf001):
    from tallyspark.operators.heavy_hitters import heavy_hitters
    paths = _full_fields(read_table(spark, sf001, "weblog_lines")).select("path").repartition(200)
    rows = paths.collect()
    n = len(rows)
    truth = Counter(r.path for r in rows)
    counters = 50
    got = heavy_hitters(paths, "path", counters, tasks_per_core=1)
    cores = spark.sparkContext.defaultParallelism
    for r in got.collect():
        assert 0 <= truth[r.path] - r.n <= n / (counters + 1)
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    assert f"Coalesce {cores}" in buf.getvalue()
