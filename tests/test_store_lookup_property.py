"""The last-line-wins store lookup against a Python dictionary."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.plans.sales import store_lookup_last_wins

IDS = st.sampled_from(["1", " 1", "17", "017", "2 ", "3"])
STATES = st.sampled_from(["OR", "or", " WA", "NV ", ""])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(IDS, STATES), min_size=1, max_size=30))
def test_last_line_wins(spark, rows):
    lines = [("StoreID", "State", 1)] + [(sid, st_, i + 2) for i, (sid, st_) in enumerate(rows)]
    df = spark.createDataFrame([(s, "n", "c", "0", st_, ln) for s, st_, ln in lines],
                               "store_id string, store_name string, city string, postal_code string, "
                               "state string, line_no bigint")
    want = {}
    for sid, st_ in rows:
        want[sid.strip()] = st_.strip()
    assert {r.store_id: r.state for r in store_lookup_last_wins(df).collect()} == want
