"""Structured Streaming versions of the ingest and report jobs.

All of them read Parquet files as they land in a folder, keep their progress in a
checkpoint folder, and write through sinks that make a restart neither lose nor
repeat rows: the file sink's commit log for appended tables, and batch-id keyed
overwrites inside ``foreachBatch`` for multi-table and complete-result outputs.
"""

from tallyspark.streaming.sources import parquet_stream, table_stream
from tallyspark.streaming.weblog import (
    start_weblog_ingest, start_not_found_requests, start_monthly_traffic, start_hourly_requests,
    event_time, hourly_request_counts,
)
from tallyspark.streaming.orders import start_channel_revenue

__all__ = ["parquet_stream", "table_stream", "start_weblog_ingest", "start_not_found_requests",
           "start_monthly_traffic", "start_hourly_requests", "event_time", "hourly_request_counts",
           "start_channel_revenue"]
