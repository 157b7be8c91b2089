"""Every report against its DuckDB expected-result SQL, on the generated tables and on
the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tallyspark.plans import catalog, customers, navigation, order_table, rollup, sales, staff, streams, vectors, visits, weblogs
from tests.compare import diff, duckdb_rows

SKIP = {"ORDER_ROWS_SQL", "LOG_FIELDS_SQL"}
CASES = []
for module in (catalog, visits, sales, staff, vectors, weblogs, streams, order_table, customers, navigation, rollup):
    for const in sorted(dir(module)):
        if const.endswith("_SQL") and not const.startswith("_") and const not in SKIP:
            name = const[:-4].lower()
            CASES.append(pytest.param(getattr(module, f"{name}_job"), getattr(module, const), id=name))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_report_matches_expected_sql(spark, data_root, dataset, job, sql):
    data = os.path.join(data_root, dataset)
    df = job(spark, data)
    cols, expected = duckdb_rows(data, sql)
    assert df.columns == cols
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
