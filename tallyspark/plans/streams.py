"""Streaming jobs run over the files that have landed, then stopped.

Each job keeps its checkpoints and outputs in one folder. Running a job again on
the same ``out_dir`` resumes from its checkpoints: only files that landed since the
last run are read, and results continue exactly where they stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.plans import _sql, sales, weblogs
from tallyspark.plans._output import output_dir
from tallyspark.streaming.orders import start_channel_revenue
from tallyspark.streaming.sources import table_stream
from tallyspark.streaming.weblog import (
    latest_version, start_hourly_requests, start_monthly_traffic, start_not_found_requests, start_weblog_ingest,
)

# Upper bound on the files one micro-batch reads, so a large backlog is processed as
# several bounded batches (the available-now trigger honours it) instead of one.
FILES_PER_BATCH = 1000

# How Spark reports a folder that is missing or holds no files yet.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}

REQUEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("n_tokens", T.IntegerType()), T.StructField("ts_text", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("bytes", T.LongType()),
    T.StructField("browser", T.StringType())])
MONTHLY_SCHEMA = "month string, n_requests bigint, download_mb double"
NOT_FOUND_SCHEMA = "file_name string, line_no bigint, ts_text string, url string"
CHANNEL_SCHEMA = "channel string, n_orders bigint, revenue double"
HOURLY_SCHEMA = "hour_start timestamp, hour_end timestamp, n_requests bigint, n_late bigint, closed boolean"


def _read(spark: SparkSession, path: str, schema, versioned: bool = False) -> DataFrame:
    """A written table (its newest version when ``versioned``), or an empty one with
    ``schema`` when nothing was written yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)
    if versioned:
        return latest_version(df)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def streaming_weblog_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log stream into request and quarantine tables; returns the requests."""
    out = output_dir(spark, "streaming_weblog_ingest", out_dir)
    _wait(start_weblog_ingest(table_stream(spark, data_dir, "weblog_lines", FILES_PER_BATCH), f"{out}/requests",
                              f"{out}/quarantine", f"{out}/checkpoints/ingest"))
    return _read(spark, f"{out}/requests", REQUEST_SCHEMA)


def streaming_not_found_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "streaming_not_found_requests", out_dir)
    _wait(start_not_found_requests(table_stream(spark, data_dir, "weblog_lines", FILES_PER_BATCH), f"{out}/not_found",
                                   f"{out}/checkpoints/not_found"))
    return _read(spark, f"{out}/not_found", NOT_FOUND_SCHEMA)


def streaming_monthly_traffic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "streaming_monthly_traffic", out_dir)
    _wait(start_monthly_traffic(table_stream(spark, data_dir, "weblog_lines", FILES_PER_BATCH), f"{out}/monthly",
                                f"{out}/quarantine", f"{out}/checkpoints/monthly"))
    return _read(spark, f"{out}/monthly", MONTHLY_SCHEMA, versioned=True)


def streaming_hourly_requests_late_data_job(spark: SparkSession, data_dir: str,
                                            out_dir: str | None = None) -> DataFrame:
    """Closed hours by event time with their requests, and the lines that came too late to count. All hours, open ones
    included, are in the folder ``hourly``."""
    out = output_dir(spark, "streaming_hourly_requests_late_data", out_dir)
    _wait(start_hourly_requests(table_stream(spark, data_dir, "weblog_lines", FILES_PER_BATCH), f"{out}/hourly", f"{out}/checkpoints/hourly"))
    return _read(spark, f"{out}/hourly", HOURLY_SCHEMA, versioned=True).where("closed").drop("closed")


def streaming_channel_revenue_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "streaming_channel_revenue", out_dir)
    _wait(start_channel_revenue(table_stream(spark, data_dir, "order_records", FILES_PER_BATCH), f"{out}/channels",
                                f"{out}/quarantine", f"{out}/checkpoints/channels"))
    return _read(spark, f"{out}/channels", CHANNEL_SCHEMA, versioned=True)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
# Once every landed row is processed, each stream's output equals a batch report.

STREAMING_WEBLOG_INGEST_SQL = f"""WITH {_sql.LOG_FIELDS}
SELECT file_name, line_no, n_tokens::INTEGER AS n_tokens, ts_text, ts, url, status, bytes, browser
FROM f WHERE n_tokens >= 10"""

STREAMING_NOT_FOUND_REQUESTS_SQL = f"""WITH {_sql.LOG_FIELDS}
SELECT file_name, line_no, ts_text, url FROM f WHERE n_tokens >= 9 AND status = '404'"""

STREAMING_MONTHLY_TRAFFIC_SQL = weblogs.MONTHLY_TRAFFIC_SQL

STREAMING_CHANNEL_REVENUE_SQL = sales.CHANNEL_REVENUE_SQL

STREAMING_HOURLY_REQUESTS_LATE_DATA_SQL = f"""WITH {_sql.LOG_FIELDS},
timed AS (
  SELECT received_at, date_trunc('hour', try_strptime(substr(ts_text, 1, 20) || ' ' || regexp_replace(regexp_extract_all(line, '[^ \\t\\n\\r\\x0B\\f]+')[5], '\\]$', ''),
                                                      '%d/%b/%Y:%H:%M:%S %z')) AS hour_start
  FROM f WHERE n_tokens >= 10
)
SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, count(*) FILTER (WHERE received_at <= hour_start + INTERVAL 3 HOUR) AS n_requests,
       count(*) FILTER (WHERE received_at > hour_start + INTERVAL 3 HOUR) AS n_late
FROM timed WHERE hour_start IS NOT NULL GROUP BY hour_start
HAVING hour_start + INTERVAL 3 HOUR < (SELECT max(received_at) FROM timed WHERE hour_start IS NOT NULL)"""
