"""The keyed JSON line format against Python's json module."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.sinks.reports import keyed_json_lines

KEYS = st.text(alphabet=st.sampled_from(list('ab "\\\t/é€') + ["\x01"]), min_size=1, max_size=8)
AMOUNTS = st.integers(min_value=-10**11, max_value=10**11).map(lambda c: c / 100)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 10**9), AMOUNTS), min_size=1, max_size=20))
def test_lines_match_json_dumps(spark, rows):
    df = spark.createDataFrame(rows, "k string, n bigint, v double")
    got = sorted(r.line for r in keyed_json_lines(df, "k", ["n", "v"]).collect())
    want = sorted(json.dumps(k, ensure_ascii=False) + "\t" + json.dumps([n, int(v) if v == int(v) else v]) for k, n, v in rows)
    assert got == want
