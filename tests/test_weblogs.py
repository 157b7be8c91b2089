import datetime as dt

from tallyspark.plans import weblogs
from tallyspark.sources.access_log import parse_access_log, weblog_rejected_lines
from tests import rows

LOG = [
    '192.0.2.1 - - [31/Jan/2021:23:30:00 -0500] "GET /a HTTP/1.1" 200 1048576 "-" '
    '"Mozilla/5.0 Chrome/90.0 Safari/537.36" "-"',
    '192.0.2.2 - - [02/Jan/2022:08:00:00 +0000] "GET /b?x=1 HTTP/1.1" 404 - "-" '
    '"Mozilla/5.0 Gecko/20100101 Firefox/95.0" "-"',
    '192.0.2.2 - - [02/Jan/2022:08:00:00 +0000] "GET /b?x=1 HTTP/1.1" 404 - "-" '
    '"Mozilla/5.0 Gecko/20100101 Firefox/95.0" "-"',
    '192.0.2.3 - - [03/Feb/2022:09:00:00 +0000] "GET /c HTTP/1.1" 404',
    "broken line",
    "",
    "\t 192.0.2.9  -  - [30/Feb/2022:09:00:00 +0000] \"GET /d HTTP/1.1\" 304 - \"-\" \"curl/8.0\"",
]


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_parse_keeps_every_row_and_reads_local_time(spark):
    parsed = parse_access_log(rows.log_lines(spark, LOG)).orderBy("line_no").collect()
    assert len(parsed) == len(LOG)
    first = parsed[0]
    assert (first.n_tokens, first.ts_text, first.ts, first.url, first.status, first.bytes, first.browser) == (
        15, "31/Jan/2021:23:30:00", dt.datetime(2021, 1, 31, 23, 30), "/a", "200", 1048576, "Chrome")
    assert parsed[1].bytes is None and parsed[1].browser == "Gecko"
    assert parsed[4].n_tokens == 2 and parsed[4].url is None
    assert parsed[5].n_tokens == 0
    # leading and doubled white space never makes empty tokens; 30 Feb does not parse; without
    # the trailing field the third token from the end is the bytes field
    assert parsed[6].n_tokens == 12 and parsed[6].ts is None and parsed[6].browser == "-"


def test_rejected_lines_reasons(spark):
    got = {(r.line_no, r.reason) for r in weblog_rejected_lines(rows.log_lines(spark, LOG)).collect()}
    assert got == {(4, "no_bytes"), (5, "short"), (6, "empty")}


def test_monthly_traffic_keeps_local_month(spark):
    df = rows.log_lines(spark, LOG)
    assert _set(weblogs.monthly_traffic(df)) == {("Jan-2021", 1, 1.0), ("Jan-2022", 2, 0.0),
                                                 ("Feb-2022", 1, 0.0)}


def test_not_found_keeps_duplicates_and_short_lines(spark):
    got = sorted(r.url for r in weblogs.not_found_requests(rows.log_lines(spark, LOG)).collect())
    assert got == ["/b?x=1", "/b?x=1", "/c"]


def test_calendar_month_merges_years_and_keeps_the_status_sum(spark):
    got = _set(weblogs.calendar_month_traffic(rows.log_lines(spark, LOG)))
    assert got == {("Jan", 3, 0.0, 1.0), ("Feb", 2, 0.0, 0.0)}
    many = rows.log_lines(spark, LOG[:4] * 1000)
    jan = [r for r in weblogs.calendar_month_traffic(many).collect() if r.month_name == "Jan"][0]
    assert (jan.n_requests, jan.status_sum_mb, jan.download_mb) == (3000, 0.96, 1000.0)


def test_top_browser_uses_the_token_position_rule(spark):
    assert _set(weblogs.top_browser(rows.log_lines(spark, LOG))) == {("Gecko", 2)}


def test_top_browser_tie_goes_to_smallest_name(spark):
    lines = [LOG[0], LOG[1]]
    assert _set(weblogs.top_browser(rows.log_lines(spark, lines))) == {("Chrome", 1)}


def test_late_lines_are_measured_against_the_file_day(spark):
    lines = ['h - - [01/Jan/2022:10:00:00 +0000] "GET /x HTTP/1.1" 200 1 "-" "a/1" "-"',
             'h - - [02/Jan/2022:10:00:00 +0000] "GET /x HTTP/1.1" 200 1 "-" "a/1" "-"',
             'h - - [31/Dec/2021:10:00:00 +0000] "GET /x HTTP/1.1" 200 1 "-" "a/1" "-"']
    got = _set(weblogs.late_log_lines_by_day(rows.log_lines(spark, lines, "n/access.log.20220102")))
    assert got == {(dt.date(2022, 1, 2), 3, 2, 2)}


def test_dedup_keeps_real_repeats(spark):
    df = rows.log_lines(spark, ["a", "a", "b"])
    doubled = df.unionByName(df.filter("line_no = 3"))
    assert weblogs.dedup_weblog_deliveries(doubled).count() == 3
