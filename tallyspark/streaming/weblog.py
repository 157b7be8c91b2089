"""Streaming log ingest and traffic reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.access_log import PARSED_COLUMNS, log_fields
from tallyspark.streaming.sources import trigger_args

MB = 1048576.0
REJECT_COLUMNS = ["file_name", "line_no", "n_tokens", "reason", "line"]


def latest_version(df: DataFrame) -> DataFrame:
    """Rows of the newest ``batch_id`` version of a versioned result table."""
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.filter(F.col("batch_id") == newest).drop("batch_id")


def _reason() -> Column:
    n = F.col("n_tokens")
    return F.when(n == 0, "empty").when(n == 9, "no_bytes").otherwise("short")


def start_weblog_ingest(lines: DataFrame, requests_path: str, quarantine_path: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Parse arriving log lines into a request table (ten or more tokens) and a
    quarantine table (the rest).

    Each micro-batch writes both tables under ``batch_id=<n>`` with overwrite, so a
    batch replayed after a failure replaces its own earlier partial output: every
    input row ends up exactly once in exactly one table. Both writes read the batch's files:
    parsed lines are several times larger than these, too large to keep for the second write.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = log_fields(batch)
        (fields.filter(F.col("n_tokens") >= 10).select(*PARSED_COLUMNS)
         .write.mode("overwrite").parquet(f"{requests_path}/batch_id={batch_id}"))
        (fields.filter(F.col("n_tokens") < 10).withColumn("reason", _reason()).select(*REJECT_COLUMNS)
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(trigger)).start())


def start_not_found_requests(lines: DataFrame, output_path: str, checkpoint: str,
                             status: str = "404", trigger: str | None = None) -> StreamingQuery:
    """Append every request answered with ``status`` to a Parquet table.

    The file sink commits each batch's files in its own log, and readers of the
    folder see only committed files, so a restart never duplicates rows.
    """
    found = (log_fields(lines).filter((F.col("n_tokens") >= 9) & (F.col("status") == status))
             .select("file_name", "line_no", "ts_text", "url"))
    return (found.writeStream.format("parquet").option("path", output_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger_args(trigger)).start())


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Running request and byte totals per ``Mon-yyyy`` month (streaming aggregation)."""
    return (log_fields(lines).filter(F.col("n_tokens") >= 10).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.coalesce(F.col("bytes"), F.lit(0)).cast("decimal(20,0)")).alias("total_bytes")))


def start_monthly_traffic(lines: DataFrame, result_path: str, quarantine_path: str, checkpoint: str,
                          trigger: str | None = None) -> list[StreamingQuery]:
    """Keep the monthly traffic table current and quarantine short lines.

    Exact totals live in the streaming state store (restored from the checkpoint on
    restart). Each trigger publishes the complete result as a new version,
    ``batch_id=<n>``; ``latest_version`` reads the newest one. Months are few, so
    the state stays small without a watermark.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("month", "n_requests", F.round(F.col("total_bytes").cast("double") / F.lit(MB), 2).alias("download_mb"))
         .write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}"))

    totals = (monthly_totals(lines).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint}/totals").trigger(**trigger_args(trigger)).start())
    rejected = (log_fields(lines).filter(F.col("n_tokens") < 10).withColumn("reason", _reason())
                .select(*REJECT_COLUMNS).writeStream.format("parquet").option("path", quarantine_path)
                .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append")
                .trigger(**trigger_args(trigger)).start())
    return [totals, rejected]


def event_time(ts_text: str = "ts_text", utc_offset: str = "utc_offset") -> Column:
    """The instant a request was logged: the local time text read with its UTC
    offset, so servers in different zones line up on one time axis."""
    text = F.concat(F.substring(F.col(ts_text), 1, 20), F.lit(" "), F.col(utc_offset))
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def hourly_request_counts(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Requests per event-time hour: ``n_requests``, ``n_late`` and the ``latest`` receipt of any.

    A line is late if the collector received it more than ``lateness`` after the end of its hour. That is a property of the line,
    so the same lines are late however the stream is cut into batches."""
    timed = (log_fields(lines).filter(F.col("n_tokens") >= 10)
             .withColumn("event_time", event_time()).filter(F.col("event_time").isNotNull()))
    hour = timed.withColumn("hour_start", F.date_trunc("hour", "event_time"))
    late = F.col("received_at") > F.col("hour_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    return hour.groupBy("hour_start").agg(F.count(F.when(~late, 1)).alias("n_requests"), F.count(F.when(late, 1)).alias("n_late"),
                                          F.max("received_at").alias("latest"))


def with_closed_hours(hours: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hours with their end and whether they are ``closed``: some line arrived so late that no other for this hour can still be on time."""
    newest = F.broadcast(hours.agg(F.max("latest").alias("newest")))
    end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return hours.crossJoin(newest).select("hour_start", end.alias("hour_end"), "n_requests", "n_late",
                                          (F.col("newest") > end + F.expr(f"INTERVAL {lateness}")).alias("closed"))


def start_hourly_requests(lines: DataFrame, output_path: str, checkpoint: str, lateness: str = "2 hours",
                          trigger: str | None = None) -> StreamingQuery:
    """Start the hourly request count stream. The state holds one row for each hour of the log. Each trigger publishes all
    hours as a new version, ``batch_id=<n>``; on-time and late lines of all hours add up to the lines read."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        with_closed_hours(batch, lateness).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    return (hourly_request_counts(lines, lateness).writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**trigger_args(trigger)).start())
