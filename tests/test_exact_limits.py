"""Limits, number texts and date texts at their edges, and visits across days."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.numbers import plain_double
from tallyspark.plans import sales, staff, streams, weblogs
from tallyspark.sources.orders import is_header
from tallyspark.sources.tables import read_table
from tests.rows import log_lines


def roster(spark, salaries):
    return spark.createDataFrame([(str(i), "n", "1", s, "TX", "M") for i, s in enumerate(salaries)],
                                 "empno string, name string, dno string, salary double, state string, gender string")


def test_salary_at_the_limit_is_not_above_it(spark):
    # mean 40000.10, limit exactly 60000.15
    assert staff.above_dept_average(roster(spark, [60000.15, 20000.05])).count() == 0
    assert staff.above_dept_average(roster(spark, [60000.16, 20000.04])).count() == 1


def test_deviation_limit_is_exact(spark):
    # the deviation of 0.15 and 0.35 is 0.14; 1.5 times that is 0.21
    rows = staff.above_dept_stddev(roster(spark, [0.15, 0.35])).collect()
    assert [r.salary for r in rows] == [0.35]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12.5", " 7 ", "1e3", "NaN", "Infinity", "12.5d", "", None, "1,000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(plain_double("t")).collect()] == [12.5, 7.0, 1000.0] + [None] * 6


def test_every_order_date_format(spark):
    texts = ["3/5/2024", "03/05/2024 0:00", "3/5/24", "05-Mar-2024", "2024-03-05", "2024-3-5 10:00", "5-Foo-2024", "13/45/2024", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    assert [r[0] for r in df.select(sales.any_order_date()).collect()] == [dt.date(2024, 3, 5)] * 6 + [None] * 4


def test_huge_byte_counts_do_not_stop_a_month(spark):
    line = '1.1.1.1 - - [01/Jan/2024:10:00:0{} +0000] "GET /a HTTP/1.1" 200 {} "-" "x" "-"'
    rows = [("f", i, line.format(i, b), None) for i, b in enumerate([9223372036854775807, 5])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
    assert weblogs.monthly_traffic(df).first().n_requests == 2


def test_visits_match_a_direct_walk(spark, sf001):
    lines = read_table(spark, sf001, "weblog_lines")
    got = {(r.host, r.session_start): tuple(r)[2:] for r in weblogs.visitor_sessions(lines).collect()}
    once = weblogs._full(lines.dropDuplicates(["file_name", "line_no"]))
    rows = (once.select("host", weblogs.event_time().alias("t"), "url").where("t is not null").collect())
    want, hosts = {}, {}
    for r in rows:
        hosts.setdefault(r.host, []).append((r.t, r.url))
    for host, seen in hosts.items():
        visit = []
        for t, url in sorted(seen) + [(dt.datetime.max, "")]:
            if visit and (t == dt.datetime.max or t - visit[-1][0] > dt.timedelta(minutes=30)):
                end = visit[-1][0]
                want[host, visit[0][0]] = (end, len(visit), visit[0][1], min(u for x, u in visit if x == end))
                visit = []
            visit.append((t, url))
    assert got == want


def test_visits_count_copies_once_and_real_repeats_each(spark):
    # log lines made up for this test: one visit across midnight, one empty and one short line
    line = '1.1.1.1 - - [{} +0000] "GET /{} HTTP/1.1" 200 5 "-" "x" "-"'
    lines = log_lines(spark, [line.format("01/Jan/2024:23:50:00", "b"), line.format("01/Jan/2024:23:50:00", "b"),
                              line.format("01/Jan/2024:23:50:00", "a"), line.format("02/Jan/2024:00:20:00", "c"),
                              line.format("02/Jan/2024:00:50:01", "d"), "", "1.1.1.1 - -", line.format("no time", "e")])
    got = weblogs.visitor_sessions(lines.unionAll(lines).unionAll(lines.where("line_no < 3")))
    clock = F.date_format("session_start", "HH:mm:ss"), F.date_format("session_end", "HH:mm:ss")
    assert sorted(map(tuple, got.select(*clock, "n_requests", "entry_url", "exit_url").collect())) == [
        ("00:50:01", "00:50:01", 1, "/d", "/d"), ("23:50:00", "00:20:00", 4, "/a", "/c")]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "weblog_lines").limit(2000)
    lines.repartition(3).write.parquet(f"{tmp_path}/weblog_lines.parquet")
    got = streams.streaming_monthly_traffic_job(spark, str(tmp_path), f"{tmp_path}/out")
    want = weblogs.monthly_traffic(read_table(spark, str(tmp_path), "weblog_lines"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cohort_sizes_add_up_to_all_customers(spark, sf001):
    raw = read_table(spark, sf001, "order_records")
    total = sales.customer_cohorts(raw).where("months_since = 0").agg(F.sum("n_customers")).first()[0]
    dated = raw.where(sales.any_order_date().isNotNull() & ~is_header()).select(F.trim("customer_name").alias("c"))
    assert total == dated.where("c != ''").distinct().count()
