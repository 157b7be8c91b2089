"""Streaming jobs: results after stops and restarts equal the batch reports."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspark.plans import sales, streams, weblogs
from tallyspark.sources.access_log import parse_access_log, weblog_rejected_lines
from tallyspark.sources.orders import order_records_quarantine, parse_order_records
from tallyspark.sources.tables import read_table
from tests.compare import diff


def _land(folder: str, table: pa.Table, name: str) -> None:
    pq.write_table(table, os.path.join(folder, name))


def _chunks(path: str, n: int, order: str | None = None) -> list[pa.Table]:
    t = pq.read_table(path)
    if order:
        t = t.sort_by(order)
    step = -(-t.num_rows // n)
    return [t.slice(i * step, step) for i in range(n)]


def _same(a, b):
    problems = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="tallyspark-landing-")


def test_log_streams_survive_restarts(spark, sf001, landing, out_dir):
    parts = _chunks(os.path.join(sf001, "weblog_lines.parquet"), 3, "received_at")
    runs = {job: f"{out_dir}/{job.__name__}" for job in (
        streams.streaming_weblog_ingest_job, streams.streaming_not_found_requests_job,
        streams.streaming_monthly_traffic_job)}
    for i, part in enumerate(parts):
        _land(landing, part, f"weblog_lines-{i:04d}.parquet")
        for job, out in runs.items():
            job(spark, landing, out)
        if i == 0:
            # a run with nothing new must change nothing
            for job, out in runs.items():
                job(spark, landing, out)
    lines = read_table(spark, sf001, "weblog_lines")
    ingest_out = runs[streams.streaming_weblog_ingest_job]
    _same(streams.streaming_weblog_ingest_job(spark, landing, ingest_out),
          parse_access_log(lines).filter("n_tokens >= 10"))
    _same(spark.read.parquet(f"{ingest_out}/quarantine").drop("batch_id"), weblog_rejected_lines(lines))
    found = streams.streaming_not_found_requests_job(spark, landing, runs[streams.streaming_not_found_requests_job])
    _same(found.select("ts_text", "url"), weblogs.not_found_requests(lines))
    assert found.select("file_name", "line_no").count() == weblogs.not_found_requests(lines).count()
    monthly = streams.streaming_monthly_traffic_job(spark, landing, runs[streams.streaming_monthly_traffic_job])
    _same(monthly, weblogs.monthly_traffic(lines))


def test_ingest_keeps_no_parsed_lines(spark, landing, out_dir, monkeypatch):
    lines = spark.createDataFrame([("f", 1, "a b c", None), ("f", 2, "1 2 3 [01/Jan/2020:10:00:00 +0000] GET /x HTTP 200 5", None)],
                                  "file_name string, line_no bigint, line string, received_at timestamp")
    lines.write.parquet(f"{landing}/weblog_lines.parquet")
    kept = []
    for name in "persist", "cache":
        monkeypatch.setattr(type(lines), name, lambda df, *args: kept.append(df) or df)
    requests = streams.streaming_weblog_ingest_job(spark, landing, out_dir)
    assert [r.line_no for r in requests.collect()] == [2] and not kept
    assert [r.line_no for r in spark.read.parquet(f"{out_dir}/quarantine").collect()] == [1]


def test_channel_revenue_stream_survives_restarts(spark, sf001, landing, out_dir):
    for i, part in enumerate(_chunks(os.path.join(sf001, "order_records.parquet"), 4)):
        _land(landing, part, f"order_records-{i:04d}.parquet")
        got = streams.streaming_channel_revenue_job(spark, landing, out_dir)
    orders = read_table(spark, sf001, "order_records")
    _same(got, sales.channel_revenue(parse_order_records(orders)))
    _same(spark.read.parquet(f"{out_dir}/quarantine"), order_records_quarantine(orders))


def _line(when: dt.datetime) -> str:
    return (f'203.0.113.5 - - [{when.strftime("%d/%b/%Y:%H:%M:%S")} +0000] "GET /p HTTP/1.1" 200 10 "-" '
            f'"curl/8.0" "-"')


def _lines_table(rows: list[tuple]) -> pa.Table:
    return pa.table({"file_name": [r[0] for r in rows], "line_no": [r[1] for r in rows], "line": [r[2] for r in rows],
                     "received_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC"))})


def test_hours_close_after_the_lateness_limit_and_late_lines_drop(spark, landing, out_dir):
    at = lambda hour, minute=0: dt.datetime(2024, 5, 1, hour, minute)
    # log time and receipt of each line, by delivery
    arrivals = [
        [(at(10, 5), at(10, 5)), (at(10, 10), at(10, 11)), (at(11, 20), at(11, 20)), (at(12, 40), at(12, 41))],
        [(at(15), at(15)), (at(10, 59), at(13))],
        [(at(10, 30), at(18, 1)), (at(14, 10), at(16, 59)), (at(18), at(18))],
    ]
    everything = []
    for i, times in enumerate(arrivals):
        rows = [("node/access.log.20240501", 10 * i + j, _line(t), received) for j, (t, received) in enumerate(times)]
        everything += rows
        _land(landing, _lines_table(rows), f"weblog_lines-{i:04d}.parquet")
        got = streams.streaming_hourly_requests_late_data_job(spark, landing, out_dir)
    counts = {r.hour_start.hour: (r.n_requests, r.n_late) for r in got.collect()}
    # 10:30 was received five hours after the 10:00 hour had closed
    assert counts == {10: (3, 1), 11: (1, 0), 12: (1, 0), 14: (1, 0), 15: (1, 0)}
    hours = streams.latest_version(spark.read.parquet(f"{out_dir}/hourly"))
    assert sum(r.n_requests + r.n_late for r in hours.collect()) == 9
    # one delivery of all lines closes the same hours with the same counts
    whole = tempfile.mkdtemp(prefix="tallyspark-landing-")
    _land(whole, _lines_table(everything), "weblog_lines.parquet")
    _same(streams.streaming_hourly_requests_late_data_job(spark, whole), got)
