"""A daily traffic table that is kept up to date as log lines are delivered, late ones included.

A delivery rewrites only the days that its lines belong to, whatever the size of the log. Every update
writes a new version of those days and never touches older ones, so a failed update leaves the table
as it was and can simply be repeated; readers take the newest version of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import LOG_FIELDS as LOG_FIELDS_SQL
from tallyspark.sources.access_log import log_fields
from tallyspark.sources.tables import read_table

REQUESTS = "file_name string, line_no bigint, host string, status string, bytes bigint"
TRAFFIC = "day date, n_requests bigint, n_hosts bigint, n_errors bigint, total_bytes bigint"


def newest_days(spark: SparkSession, path: str, versions: int, schema: str) -> DataFrame:
    """Each day's rows of its newest version among the first ``versions`` below ``path``."""
    if not versions:
        return spark.createDataFrame([], f"{schema}, version int")
    rows = spark.read.schema(f"{schema}, version int").parquet(path).where(F.col("version") <= versions)
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))  # a row for each day of the calendar
    return rows.join(F.broadcast(newest), ["day", "version"], "left_semi")


def update_daily_traffic(lines: DataFrame, path: str, versions: int) -> int:
    """Add delivered log ``lines`` to the table below ``path``, which has had so many ``versions``; returns the new number.

    Each position in a log file counts once, however often and in whatever order it is delivered."""
    spark = lines.sparkSession
    fresh = (log_fields(lines).where("n_tokens >= 10 and ts is not null")
             .select("file_name", "line_no", "host", "status", "bytes", F.to_date("ts").alias("day")))
    days = [r.day for r in fresh.select("day").distinct().collect()]
    if not days:
        return versions
    known = newest_days(spark, f"{path}/requests", versions, f"{REQUESTS}, day date").where(F.col("day").isin(days)).drop("version")
    version = versions + 1
    whole = known.unionByName(fresh).dropDuplicates(["file_name", "line_no"])
    # small days share a file and large ones are split; sorted rows let later updates skip the days they don't need
    whole.hint("rebalance", F.col("day")).sortWithinPartitions("day").write.parquet(f"{path}/requests/version={version}")
    written = spark.read.schema(f"{REQUESTS}, day date").parquet(f"{path}/requests/version={version}")
    traffic = written.groupBy("day").agg(
        F.count("*").alias("n_requests"), F.count_distinct("host").alias("n_hosts"), F.count(F.when(F.col("status").rlike("^[45]"), 1)).alias("n_errors"),
        F.coalesce(F.sum(F.col("bytes").cast("decimal(20,0)")), F.lit(0)).try_cast("bigint").alias("total_bytes"))
    traffic.write.parquet(f"{path}/traffic/version={version}")
    return version


def daily_traffic_table(spark: SparkSession, path: str, versions: int) -> DataFrame:
    """The current table: requests, distinct hosts, errors and bytes of every day."""
    return newest_days(spark, f"{path}/traffic", versions, TRAFFIC).drop("version")


# ---------------------------------------------------------------- jobs

def log_rollup_update_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver the log in order of receipt, a year at a time, and return the table after the last update."""
    lines, out = read_table(spark, data_dir, "weblog_lines"), output_dir(spark, "log_rollup_update", out_dir)
    year = F.year("received_at")
    versions = 0
    for delivery in sorted(r[0] for r in lines.select(year).distinct().collect()):
        versions = update_daily_traffic(lines.where(year == F.lit(delivery)), out, versions)
    return daily_traffic_table(spark, out, versions)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

#: A full recount.
LOG_ROLLUP_UPDATE_SQL = f"""WITH {LOG_FIELDS_SQL},
once AS (SELECT DISTINCT file_name, line_no, host, status, bytes, ts::DATE AS day FROM f WHERE n_tokens >= 10 AND ts IS NOT NULL)
SELECT day, count(*) AS n_requests, count(DISTINCT host) AS n_hosts, count(*) FILTER (WHERE regexp_matches(status, '^[45]')) AS n_errors,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM once GROUP BY 1"""
