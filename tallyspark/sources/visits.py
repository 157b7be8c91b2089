"""Daily site-visit exports as typed rows.

Exports are concatenated, so header rows sit inside the data; counts are sometimes
wrapped in double quotes and dates are ``M/d/yyyy`` with or without zero padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import mdy_date
from tallyspark.functions.numbers import unsigned_int
from tallyspark.functions.text import strip_ws
from tallyspark.operators.once import with_columns_once

HEADER_MARKER = "date"


def _count(c: str) -> Column:
    return unsigned_int(F.regexp_replace(strip_ws(c), r'^"(.*)"$', "$1"))


def _with_parsed(raw: DataFrame) -> DataFrame:
    header = F.coalesce(F.lower(strip_ws("visit_date")) == HEADER_MARKER, F.lit(False))
    return with_columns_once(raw.filter(~header), {
        "_date": mdy_date(strip_ws("visit_date")),
        "_first": _count("first_visits"),
        "_returning": _count("returning_visits")})


def parse_site_visits(raw: DataFrame) -> DataFrame:
    """Typed visit rows; header rows and rows whose date or counts do not parse are dropped."""
    return (_with_parsed(raw)
            .filter(F.col("_date").isNotNull() & F.col("_first").isNotNull()
                    & F.col("_returning").isNotNull())
            .select("site_id", "source", F.col("_date").alias("visit_date"),
                    F.col("_first").alias("first_visits"),
                    F.col("_returning").alias("returning_visits")))


def site_visits_rejected_rows(raw: DataFrame) -> DataFrame:
    """Non-header visit rows that do not parse, with the raw texts and ``bad_date`` or ``bad_count``."""
    reason = (F.when(F.col("_date").isNull(), "bad_date")
              .when(F.col("_first").isNull() | F.col("_returning").isNull(), "bad_count"))
    return (_with_parsed(raw).withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("site_id", "visit_date", "first_visits", "returning_visits", "reason"))
