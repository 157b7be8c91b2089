"""Web access-log reports.

Every report starts from ``log_fields``: one regular-expression tokenisation per
line, then positional fields. Grouped counts use partial aggregation, so a host or
URL with a large share of all requests is combined on the map side before any
shuffle. Month keys come from the log text (local time), never from a time-zone
conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import file_day, log_month_name
from tallyspark.functions.numbers import base10_int
from tallyspark.functions.text import prefix_before
from tallyspark.operators.heavy_hitters import heavy_hitters
from tallyspark.operators.moving import trailing_mean
from tallyspark.operators.once import with_columns_once
from tallyspark.operators.topk import top_k, top_k_per_group
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import LOG_FIELDS as LOG_FIELDS_SQL
from tallyspark.sinks.reports import write_keyed_json, write_table
from tallyspark.sources.access_log import log_fields, parse_access_log, weblog_rejected_lines
from tallyspark.sources.tables import read_table
from tallyspark.streaming.weblog import event_time

MB = 1048576.0


def _mb(total) -> F.Column:
    return F.round(total.cast("double") / F.lit(MB), 2)


def _bytes_or_zero():
    """Response bytes as a decimal: two corrupt lines must not overflow a month's total."""
    return F.coalesce(F.col("bytes"), F.lit(0)).cast("decimal(20,0)")


def _full(lines: DataFrame) -> DataFrame:
    return log_fields(lines).filter(F.col("n_tokens") >= 10)


def monthly_traffic(lines: DataFrame) -> DataFrame:
    """Requests and downloaded megabytes per ``Mon-yyyy`` month of the log's local time."""
    return (_full(lines).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 _mb(F.sum(_bytes_or_zero())).alias("download_mb")))


def not_found_requests(lines: DataFrame, status: str = "404") -> DataFrame:
    """Every request answered with ``status``; a filter and projection, no shuffle."""
    return (log_fields(lines).filter((F.col("n_tokens") >= 9) & (F.col("status") == status))
            .select("ts_text", "url"))


def calendar_month_traffic(lines: DataFrame) -> DataFrame:
    """Requests per month name with all years merged, the legacy status-sum figure
    (sum of the status codes, as the old report computed it) and the real bytes."""
    f = log_fields(lines).filter(F.col("n_tokens") >= 9)
    return (f.groupBy(log_month_name("time_token").alias("month_name"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 _mb(F.sum(F.coalesce(base10_int("status"), F.lit(0)))).alias("status_sum_mb"),
                 _mb(F.sum(_bytes_or_zero())).alias("download_mb")))


def browser_counts(lines: DataFrame) -> DataFrame:
    """Lines per browser name (lines with at least three tokens)."""
    return (log_fields(lines).filter(F.col("n_tokens") >= 3)
            .groupBy("browser").agg(F.count(F.lit(1)).alias("n_requests")))


def top_browser(lines: DataFrame) -> DataFrame:
    """The browser name (token-position rule) in the most requests; ties to the smallest name."""
    counts = browser_counts(lines)
    return (top_k(counts, 1, [F.col("n_requests").desc(), F.col("browser").asc()])
            .select("browser", "n_requests"))


def browser_share(counts: DataFrame) -> DataFrame:
    """Share of all counted lines per browser, from per-browser counts (see
    ``browser_counts``). The total is one distributed sum over those counts, used as
    a literal, so no task ever holds every browser name."""
    total = counts.agg(F.sum("n_requests")).first()[0]
    share = F.round(F.col("n_requests") / F.lit(total), 4) if total else F.lit(None).cast("double")
    return counts.withColumn("share", share)


def daily_traffic(lines: DataFrame) -> DataFrame:
    """Requests, 4xx/5xx errors and downloaded megabytes per local calendar day."""
    f = _full(lines).filter(F.col("ts").isNotNull())
    error = F.col("status").startswith("4") | F.col("status").startswith("5")
    return (f.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(error, F.lit(1))).alias("n_errors"),
                 _mb(F.sum(_bytes_or_zero())).alias("download_mb")))


def hourly_traffic_profile(lines: DataFrame) -> DataFrame:
    """Requests and mean response size per hour of the local day, over the whole log."""
    f = _full(lines).filter(F.col("ts").isNotNull())
    return (f.groupBy(F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.round(F.avg("bytes"), 2).alias("avg_bytes")))


def status_counts_by_month(lines: DataFrame) -> DataFrame:
    """Requests per month and status code; summing over status gives ``monthly_traffic``."""
    return _full(lines).groupBy("month", "status").agg(F.count(F.lit(1)).alias("n_requests"))


def top_not_found_urls(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URLs most often answered 404, ranked (ties by URL)."""
    counts = (log_fields(lines).filter((F.col("n_tokens") >= 9) & (F.col("status") == "404"))
              .groupBy("url").agg(F.count(F.lit(1)).alias("n_requests")))
    return (top_k(counts, k, [F.col("n_requests").desc(), F.col("url").asc()])
            .select(F.col("rank").cast("int").alias("rank"), "url", "n_requests"))


def top_urls_by_month(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URL paths of every month, ranked (ties by path)."""
    counts = _full(lines).groupBy("month", "path").agg(F.count(F.lit(1)).alias("n_requests"))
    ranked = top_k_per_group(counts, ["month"], k, [F.col("n_requests").desc(), F.col("path").asc()])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "path", "n_requests")


def host_request_counts(lines: DataFrame) -> DataFrame:
    """Requests, 404s, bytes and first and last request time per client host."""
    return (_full(lines).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "404", F.lit(1))).alias("n_not_found"),
        F.sum(_bytes_or_zero()).try_cast("bigint").alias("total_bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def host_daily_requests(lines: DataFrame) -> DataFrame:
    """Requests, 404s and bytes per client host and local day: a crawler shows up as
    a host with steady heavy traffic every day."""
    f = _full(lines).filter(F.col("ts").isNotNull())
    return (f.groupBy("host", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "404", F.lit(1))).alias("n_not_found"),
        F.sum(_bytes_or_zero()).try_cast("bigint").alias("total_bytes")))


REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def referrer_hosts(lines: DataFrame) -> DataFrame:
    """Requests per referring site, from the quoted referrer (token 11) of full
    request lines: the host of the referrer URL in lower case, ``(direct)`` for
    ``"-"`` or an empty referrer, ``(other)`` when there is none or no host can be read."""
    f = with_columns_once(_full(lines), {"_ref": F.regexp_replace(F.col("referrer_token"), r'^"|"$', "")})
    ref = F.col("_ref")
    host = F.lower(F.regexp_extract(ref, REFERRER_HOST, 1))
    site = (F.when((ref == "-") | (ref == ""), F.lit("(direct)"))
            .when(host != "", host).otherwise(F.lit("(other)")))
    return f.groupBy(site.alias("referrer_host")).agg(F.count(F.lit(1)).alias("n_requests"))


def _as_sessions(rows: DataFrame, keys: list[str], pause: str, end: str = "end_at", entry: str = "entry",
                 exit: str = "exit") -> DataFrame:
    """Merge rows of ``start_at``, ``end``, ``n``, ``entry`` and ``exit`` that follow each other by at
    most ``pause`` within ``keys``. Of several URLs at the first or last moment the smallest stays."""
    order = Window.partitionBy(*keys).orderBy("start_at")
    new = F.col("start_at") > F.lag(end).over(order) + F.expr(f"INTERVAL {pause}")
    numbered = rows.withColumn("_new", F.when(new, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start_at").alias("start_at"), F.max(end).alias("end_at"), F.sum("n").alias("n"),
        F.min(F.struct("start_at", entry))[entry].alias("entry"),
        F.min(F.struct(-F.unix_micros(end), exit))[exit].alias("exit"))


def visitor_sessions(lines: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits of each client host: requests that follow each other by at most ``pause``, with the first
    and last URL. Visits are formed per host and day first and then joined across days, so
    a crawler's requests are spread over tasks. Copies of a line have the same host and day: they meet
    in the task that forms the visits, so only the fields needed are shuffled, and once."""
    timed = _full(lines).select("file_name", "line_no", "host", "url", event_time().alias("start_at")).where("start_at is not null")
    dealt = timed.withColumn("day", F.to_date("start_at")).repartition("host", "day")
    once = dealt.groupBy("host", "day", "start_at", "file_name", "line_no").agg(F.min("url").alias("url"))
    by_day = _as_sessions(once.withColumn("n", F.lit(1).cast("bigint")), ["host", "day"], pause, "start_at", "url", "url")
    visits = _as_sessions(by_day.drop("_session"), ["host"], pause)
    return visits.select("host", F.col("start_at").alias("session_start"), F.col("end_at").alias("session_end"),
                         F.col("n").alias("n_requests"), F.col("entry").alias("entry_url"), F.col("exit").alias("exit_url"))


def monthly_traffic_moving_avg(lines: DataFrame, window_size: int = 3) -> DataFrame:
    """Monthly requests and megabytes with trailing means over the last ``window_size`` months present."""
    f = _full(lines).filter(F.col("ts").isNotNull())
    monthly = (f.groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_requests"),
                    (F.sum(_bytes_or_zero()).cast("double") / F.lit(MB)).alias("_mb")))
    averaged = trailing_mean(monthly, "month", {"avg_requests": "n_requests", "avg_mb": "_mb"},
                             window_size)
    return averaged.select("month", "n_requests", F.round("_mb", 2).alias("mb"),
                           "avg_requests", "avg_mb")


def late_log_lines_by_day(lines: DataFrame) -> DataFrame:
    """Lines filed under a later day's log file than the day they were logged."""
    f = (log_fields(lines).filter(F.col("ts").isNotNull())
         .withColumn("file_day", file_day("file_name")).filter(F.col("file_day").isNotNull())
         .withColumn("_lag", F.datediff("file_day", F.to_date("ts"))))
    late = F.col("_lag") > 0
    return (f.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(F.when(late, F.col("_lag"))).cast("int").alias("max_lag_days"))
        .filter(F.col("n_late") > 0))


def dedup_weblog_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): rows delivered twice by the collector are
    identical, while the same text at another line number is a real repeat."""
    return (lines.dropDuplicates(["file_name", "line_no"])
            .select("file_name", "line_no", "line", "received_at"))


def approx_distinct_hosts_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per month (relative standard error
    ``rsd``); sketches merge across partitions, so memory is fixed per month."""
    return (_full(lines).groupBy("month")
            .agg(F.approx_count_distinct("host", rsd).alias("n_hosts")))


def approx_bytes_percentiles_by_month(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile response size per month from mergeable quantile sketches."""
    f = _full(lines).filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (f.groupBy("month").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
            .select("month", "n_lines", F.get("_q", 0).alias("p50_bytes"),
                    F.get("_q", 1).alias("p95_bytes")))


def approx_top_urls(lines: DataFrame, k: int = 100, counters: int = 20_000) -> DataFrame:
    """The most requested URL paths with estimated counts from mergeable
    Misra-Gries summaries (bounded memory per partition).

    With ``counters`` per partition every estimate is at most ``n / (counters + 1)``
    below the true count, which keeps every path above 1% of the lines among the
    ``k = 100`` reported."""
    paths = _full(lines).select(prefix_before("url", "?").alias("path"))
    estimates = heavy_hitters(paths, "path", counters, "n_requests")
    return (top_k(estimates, k, [F.col("n_requests").desc(), F.col("path").asc()])
            .select("path", "n_requests"))


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog_lines")


def _keyed(spark: SparkSession, report: DataFrame, job: str, key: str, values: list[str],
           out_dir: str | None) -> DataFrame:
    out = output_dir(spark, job, out_dir)
    table = write_table(report, f"{out}/table")
    write_keyed_json(table, f"{out}/report", key, values)
    return table


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(_lines(spark, data_dir))


def weblog_rejected_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "weblog_rejected_lines", out_dir)
    return write_table(weblog_rejected_lines(_lines(spark, data_dir)), f"{out}/quarantine")


def monthly_traffic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _keyed(spark, monthly_traffic(_lines(spark, data_dir)), "monthly_traffic", "month",
                  ["n_requests", "download_mb"], out_dir)


def not_found_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _keyed(spark, not_found_requests(_lines(spark, data_dir)), "not_found_requests", "ts_text",
                  ["url"], out_dir)


def calendar_month_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_month_traffic(_lines(spark, data_dir))


def top_browser_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_browser(_lines(spark, data_dir))


def browser_share_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts are stored once in the shared folder; the total and the shares are
    then computed from the stored counts instead of re-reading the logs."""
    out = output_dir(spark, "browser_share", out_dir)
    counts = write_table(browser_counts(_lines(spark, data_dir)), f"{out}/counts")
    return browser_share(counts)


def daily_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_traffic(_lines(spark, data_dir))


def hourly_traffic_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic_profile(_lines(spark, data_dir))


def status_counts_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts_by_month(_lines(spark, data_dir))


def top_not_found_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_not_found_urls(_lines(spark, data_dir))


def top_urls_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls_by_month(_lines(spark, data_dir))


def host_request_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_request_counts(_lines(spark, data_dir))


def host_daily_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_daily_requests(_lines(spark, data_dir))


def referrer_hosts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrer_hosts(_lines(spark, data_dir))


def monthly_traffic_moving_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_traffic_moving_avg(_lines(spark, data_dir))


def late_log_lines_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_log_lines_by_day(_lines(spark, data_dir))


def dedup_weblog_deliveries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "dedup_weblog_deliveries", out_dir)
    return write_table(dedup_weblog_deliveries(_lines(spark, data_dir)), f"{out}/weblog")


def approx_distinct_hosts_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_hosts_by_month(_lines(spark, data_dir))


def approx_bytes_percentiles_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_bytes_percentiles_by_month(_lines(spark, data_dir))


def visitor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_sessions(_lines(spark, data_dir))


def approx_top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_urls(_lines(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_MB = "1048576.0"

PARSE_ACCESS_LOG_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT file_name, line_no, n_tokens::INTEGER AS n_tokens,
       CASE WHEN n_tokens >= 4 THEN ts_text END AS ts_text, ts, url, status, bytes, browser FROM f"""

WEBLOG_REJECTED_LINES_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT file_name, line_no, n_tokens::INTEGER AS n_tokens,
       CASE WHEN n_tokens = 0 THEN 'empty' WHEN n_tokens = 9 THEN 'no_bytes' ELSE 'short' END AS reason, line
FROM f WHERE n_tokens < 10"""

MONTHLY_TRAFFIC_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT month, count(*) AS n_requests, round(sum(coalesce(bytes, 0)) / {_MB}, 2) AS download_mb
FROM f WHERE n_tokens >= 10 GROUP BY 1"""

NOT_FOUND_REQUESTS_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT ts_text, url FROM f WHERE n_tokens >= 9 AND status = '404'"""

CALENDAR_MONTH_TRAFFIC_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT split_part(time_token, '/', 2) AS month_name, count(*) AS n_requests,
       round(sum(coalesce(CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS BIGINT) END, 0))
             / {_MB}, 2) AS status_sum_mb,
       round(sum(coalesce(bytes, 0)) / {_MB}, 2) AS download_mb
FROM f WHERE n_tokens >= 9 GROUP BY 1"""

TOP_BROWSER_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT browser, count(*) AS n_requests FROM f WHERE n_tokens >= 3 GROUP BY 1
ORDER BY n_requests DESC, browser LIMIT 1"""

BROWSER_SHARE_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT browser, n_requests, round((n_requests / sum(n_requests) OVER ())::DECIMAL(30,10), 4)::DOUBLE AS share FROM (
  SELECT browser, count(*) AS n_requests FROM f WHERE n_tokens >= 3 GROUP BY 1)"""

DAILY_TRAFFIC_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT ts::DATE AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE status LIKE '4%' OR status LIKE '5%') AS n_errors,
       round(sum(coalesce(bytes, 0)) / {_MB}, 2) AS download_mb
FROM f WHERE n_tokens >= 10 AND ts IS NOT NULL GROUP BY 1"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT hour(ts)::INTEGER AS hour, count(*) AS n_requests, round(avg(bytes)::DECIMAL(30,10), 2)::DOUBLE AS avg_bytes
FROM f WHERE n_tokens >= 10 AND ts IS NOT NULL GROUP BY 1"""

STATUS_COUNTS_BY_MONTH_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT month, status, count(*) AS n_requests FROM f WHERE n_tokens >= 10 GROUP BY 1, 2"""

TOP_NOT_FOUND_URLS_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT rank, url, n_requests FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, url)::INTEGER AS rank, url, count(*) AS n_requests
  FROM f WHERE n_tokens >= 9 AND status = '404' GROUP BY url) WHERE rank <= 20"""

TOP_URLS_BY_MONTH_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT month, rank, path, n_requests FROM (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, path)::INTEGER AS rank,
         path, count(*) AS n_requests
  FROM f WHERE n_tokens >= 10 GROUP BY month, path) WHERE rank <= 10"""

HOST_REQUEST_COUNTS_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT host, count(*) AS n_requests, count(*) FILTER (WHERE status = '404') AS n_not_found,
       sum(coalesce(bytes, 0))::BIGINT AS total_bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM f WHERE n_tokens >= 10 GROUP BY 1"""

MONTHLY_TRAFFIC_MOVING_AVG_SQL = f"""WITH {LOG_FIELDS_SQL},
m AS (SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_requests,
             sum(coalesce(bytes, 0)) / {_MB} AS mb
      FROM f WHERE n_tokens >= 10 AND ts IS NOT NULL GROUP BY 1)
SELECT month, n_requests, round(mb, 2) AS mb, round(avg(n_requests) OVER w, 2) AS avg_requests,
       round(avg(mb) OVER w, 2) AS avg_mb
FROM m WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

LATE_LOG_LINES_BY_DAY_SQL = f"""WITH {LOG_FIELDS_SQL},
d AS (
  SELECT CASE WHEN regexp_full_match(right(file_name, 8), '[0-9]{{8}}')
              THEN try_strptime(right(file_name, 8), '%Y%m%d')::DATE END AS file_day, ts::DATE AS day
  FROM f WHERE ts IS NOT NULL
)
SELECT file_day, count(*) AS n_lines, count(*) FILTER (WHERE file_day > day) AS n_late,
       max(file_day - day) FILTER (WHERE file_day > day)::INTEGER AS max_lag_days
FROM d WHERE file_day IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE file_day > day) > 0"""

DEDUP_WEBLOG_DELIVERIES_SQL = """
SELECT file_name, line_no, any_value(line) AS line, any_value(received_at) AS received_at
FROM weblog_lines GROUP BY 1, 2"""

HOST_DAILY_REQUESTS_SQL = f"""WITH {LOG_FIELDS_SQL}
SELECT host, ts::DATE AS day, count(*) AS n_requests, count(*) FILTER (WHERE status = '404') AS n_not_found,
       sum(coalesce(bytes, 0))::BIGINT AS total_bytes
FROM f WHERE n_tokens >= 10 AND ts IS NOT NULL GROUP BY 1, 2"""

REFERRER_HOSTS_SQL = f"""WITH {LOG_FIELDS_SQL},
r AS (SELECT regexp_replace(referrer_token, '^"|"$', '', 'g') AS ref FROM f WHERE n_tokens >= 10)
SELECT CASE WHEN ref = '-' OR ref = '' THEN '(direct)'
            WHEN lower(regexp_extract(ref, '{REFERRER_HOST}', 1)) <> '' THEN lower(regexp_extract(ref, '{REFERRER_HOST}', 1))
            ELSE '(other)' END AS referrer_host, count(*) AS n_requests
FROM r GROUP BY 1"""
