"""Quote-aware splitting against Python's csv module on generated rows."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.sources.csv_text import split_fields, well_formed

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"é\t')), max_size=8)
ROWS = st.lists(st.lists(TEXT, min_size=5, max_size=5), min_size=1, max_size=25)


def _line(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_fields_round_trip_through_csv_writer(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = df.select(well_formed("line", 5).alias("ok"), split_fields("line", 5).alias("f")).collect()
    for row, fields in zip(got, rows):
        assert row.ok
        assert row.f == [x.strip(" \t\n\r\x0b\x0c") for x in fields]


def test_lines_the_csv_module_cannot_produce_are_rejected(spark):
    bad = ['a,"b,c,d,e', 'a,b"x,c,d,e', '"a"b,c,d,e,f', "a,b,c,d", "a,b,c,d,e,f"]
    df = spark.createDataFrame([(ln,) for ln in bad], "line string")
    assert [r.ok for r in df.select(well_formed("line", 5).alias("ok")).collect()] == [False] * len(bad)
    assert df.filter(F.col("line").isNull()).count() == 0
