"""Date and amount parsing against direct Python versions."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.dates import mdy_date
from tallyspark.functions.numbers import plain_decimal

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DATES = st.builds(lambda m, d, y: f"{m}/{d}/{y}",
                  st.sampled_from(["1", "01", "2", "12", "13", "0", "001"]),
                  st.sampled_from(["1", "09", "29", "30", "31", "32", "0"]),
                  st.sampled_from(["2023", "2024", "23", "20231", "0999"]))


def _date(text: str):
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    except ValueError:
        return None


@SETTINGS
@given(texts=st.lists(DATES, min_size=1, max_size=30))
def test_mdy_dates_match_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(mdy_date(F.col("t")).alias("d")).collect()]
    assert got == [_date(t) for t in texts]


AMOUNTS = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False).map(str),
    st.sampled_from(["5.", ".5", "1e3", "+5", "n/a", "", "TBD", '"1,234.50"', "5.555", "-0.005", "12345678901.5"]))


def _amount(text: str):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 10 else None


@SETTINGS
@given(texts=st.lists(AMOUNTS, min_size=1, max_size=30))
def test_plain_decimals_round_half_up(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.q for r in df.select(plain_decimal(F.col("t"), 12, 2).alias("q")).collect()]
    assert got == [_amount(t) for t in texts]
