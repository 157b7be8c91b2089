"""Site-visit reports: monthly totals and trailing averages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws
from tallyspark.operators.change_points import steady_periods
from tallyspark.operators.moving import trailing_mean
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import strip as _st
from tallyspark.sinks.reports import write_table
from tallyspark.sources.tables import read_table
from tallyspark.sources.visits import parse_site_visits, site_visits_rejected_rows


def _monthly(visits: DataFrame, keys: list) -> DataFrame:
    return (visits.groupBy(*keys, F.trunc("visit_date", "month").alias("month"))
            .agg(F.sum("first_visits").alias("first_visits"),
                 F.sum("returning_visits").alias("returning_visits")))


def monthly_visits_moving_avg(visits: DataFrame, window_size: int = 3) -> DataFrame:
    """Monthly sums over all sites, averaged over the last ``window_size`` months present.

    The window sorts one row per month, so a single partition is enough for it.
    """
    monthly = _monthly(visits, [])
    return (trailing_mean(monthly, "month", {"avg_first": "first_visits",
                                             "avg_returning": "returning_visits"}, window_size)
            .select("month", "avg_first", "avg_returning"))


def site_monthly_visits_moving_avg(visits: DataFrame, window_size: int = 3) -> DataFrame:
    """Monthly visit sums per site with trailing means over the site's last ``window_size`` months present."""
    monthly = _monthly(visits, ["site_id"])
    return trailing_mean(monthly, "month", {"avg_first": "first_visits",
                                            "avg_returning": "returning_visits"},
                         window_size, partition_cols=["site_id"])


def visits_by_source_month(visits: DataFrame) -> DataFrame:
    """Monthly first-time and returning visits per traffic source, with the returning share (4 places)."""
    monthly = _monthly(visits.withColumn("source", strip_ws("source")), ["source"])
    both = F.col("first_visits") + F.col("returning_visits")
    return monthly.withColumn(
        "returning_share",
        F.when(both != 0, F.round(F.col("returning_visits") / both, 4)))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_site_visits(read_table(spark, data_dir, "site_visits"))


def parse_site_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)


def site_visits_rejected_rows_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "site_visits_rejected_rows", out_dir)
    rejected = site_visits_rejected_rows(read_table(spark, data_dir, "site_visits"))
    return write_table(rejected, f"{out}/quarantine")


def monthly_visits_moving_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_visits_moving_avg(_parsed(spark, data_dir))


def site_monthly_visits_moving_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_monthly_visits_moving_avg(_parsed(spark, data_dir))


def visits_by_source_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_source_month(_parsed(spark, data_dir))


def traffic_change_points(visits: DataFrame) -> DataFrame:
    """Periods in which each site's daily visits kept one level: first and last day, number of days and mean visits.

    Visits are summed by site and day first, so one task gets a row for each day of a site at most."""
    daily = visits.groupBy("site_id", "visit_date").agg(F.sum(F.col("first_visits") + F.col("returning_visits")).alias("visits"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("visit_date")
        starts = steady_periods(days.visits.to_numpy(np.float64))
        ends = [*starts[1:], len(days)]
        return pd.DataFrame({"site_id": days.site_id.iloc[0], "start_date": days.visit_date.iloc[starts].to_numpy(),
                             "end_date": days.visit_date.iloc[[e - 1 for e in ends]].to_numpy(), "n_days": [e - s for s, e in zip(starts, ends)],
                             "mean_visits": [days.visits.iloc[s:e].mean() for s, e in zip(starts, ends)]})

    return daily.groupBy("site_id").applyInPandas(divide, "site_id string, start_date date, end_date date, n_days bigint, mean_visits double")


def traffic_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_change_points(_parsed(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_VISIT_ROWS_SQL = f"""
body AS (
  SELECT *, regexp_replace({_st('first_visits')}, '^"(.*)"$', '\\1') AS fv,
         regexp_replace({_st('returning_visits')}, '^"(.*)"$', '\\1') AS rv
  FROM site_visits WHERE coalesce(lower({_st('visit_date')}) <> 'date', true)
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match({_st('visit_date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime({_st('visit_date')}, '%m/%d/%Y')::DATE END AS d,
    CASE WHEN regexp_full_match(fv, '[0-9]+') THEN TRY_CAST(fv AS BIGINT) END AS f,
    CASE WHEN regexp_full_match(rv, '[0-9]+') THEN TRY_CAST(rv AS BIGINT) END AS r
  FROM body
),
visits AS (
  SELECT site_id, source, d AS visit_date, f AS first_visits, r AS returning_visits FROM typed
  WHERE d IS NOT NULL AND f IS NOT NULL AND r IS NOT NULL
)"""

PARSE_SITE_VISITS_SQL = f"WITH {_VISIT_ROWS_SQL} SELECT * FROM visits"

SITE_VISITS_REJECTED_ROWS_SQL = f"""WITH {_VISIT_ROWS_SQL}
SELECT site_id, visit_date, first_visits, returning_visits,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_count' END AS reason
FROM typed WHERE d IS NULL OR f IS NULL OR r IS NULL"""

MONTHLY_VISITS_MOVING_AVG_SQL = f"""WITH {_VISIT_ROWS_SQL},
m AS (SELECT date_trunc('month', visit_date)::DATE AS month, sum(first_visits) AS fv,
             sum(returning_visits) AS rv FROM visits GROUP BY 1)
SELECT month,
  round(avg(fv) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS avg_first,
  round(avg(rv) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS avg_returning
FROM m"""

SITE_MONTHLY_VISITS_MOVING_AVG_SQL = f"""WITH {_VISIT_ROWS_SQL},
m AS (SELECT site_id, date_trunc('month', visit_date)::DATE AS month, sum(first_visits) AS first_visits,
             sum(returning_visits) AS returning_visits FROM visits GROUP BY 1, 2)
SELECT site_id, month, first_visits, returning_visits,
  round(avg(first_visits) OVER w, 2) AS avg_first, round(avg(returning_visits) OVER w, 2) AS avg_returning
FROM m WINDOW w AS (PARTITION BY site_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

VISITS_BY_SOURCE_MONTH_SQL = f"""WITH {_VISIT_ROWS_SQL}
SELECT source, month, first_visits, returning_visits,
       CASE WHEN first_visits + returning_visits <> 0
            THEN round((returning_visits / (first_visits + returning_visits))::DECIMAL(30,10), 4)::DOUBLE END AS returning_share
FROM (SELECT {_st('source')} AS source, date_trunc('month', visit_date)::DATE AS month,
             sum(first_visits) AS first_visits, sum(returning_visits) AS returning_visits
      FROM visits GROUP BY 1, 2)"""
