"""The log tokeniser and time parser against direct Python versions."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.dates import log_time
from tallyspark.functions.text import tokens

# Made-up characters for the test: ASCII white space, non-ASCII spaces, control
# characters and the replacement character, mixed with ordinary text.
ALPHABET = list("ab/[]-") + [" ", "\t", "\r", "\n", "\x0b", "\x0c", "\xa0", "\x1c", " ", "�", "\x00"]
LINES = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=30)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_are_runs_of_non_ascii_white_space(spark, lines):
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [re.findall(r"[^ \t\r\n\x0b\x0c]+", ln) for ln in lines]


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "jan", "FEB", "Foo"]
STAMPS = st.builds(
    lambda d, m, y, h, mi, s, tail: f"{d:02d}/{m}/{y}:{h:02d}:{mi:02d}:{s:02d}{tail}",
    st.integers(0, 32), st.sampled_from(MONTHS), st.integers(1000, 2999), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", " +0000", "x", ":5"]))


def _expected(text: str):
    head = text[:20]
    if not re.fullmatch(r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None


@SETTINGS
@given(stamps=st.lists(STAMPS, min_size=1, max_size=30))
def test_log_time_matches_strptime(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts_text string")
    got = [r.ts for r in df.select(log_time(F.col("ts_text")).alias("ts")).collect()]
    assert got == [_expected(s) for s in stamps]
