"""Totals that must agree across reports, and results that must not depend on how
the input is partitioned."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.nearest import collect_centroids
from tallyspark.plans import catalog, sales, staff, vectors, visits, weblogs
from tallyspark.sources.catalog import catalog_rejected_lines, parse_catalog_lines
from tallyspark.sources.orders import drop_order_headers, order_records_quarantine, parse_order_records, valid_orders
from tallyspark.sources.tables import read_table
from tallyspark.sources.visits import parse_site_visits, site_visits_rejected_rows
from tests.compare import diff


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_order_counts_add_up(spark, sf001):
    raw = read_table(spark, sf001, "order_records")
    non_header = drop_order_headers(raw).count()
    assert _sum(sales.channel_order_counts(raw), "n_orders") == non_header
    parsed = parse_order_records(raw)
    assert valid_orders(parsed).count() + order_records_quarantine(raw).count() == non_header
    by_channel_year = sales.channel_year_revenue(parsed).groupBy("year").agg(F.sum("n_orders").alias("n"))
    by_year = sales.yearly_revenue(parsed).select("year", F.col("n_orders").alias("n"))
    assert not diff([tuple(r) for r in by_channel_year.collect()], [tuple(r) for r in by_year.collect()])


def test_revenue_splits_into_matched_and_unmatched(spark, sf001):
    parsed = parse_order_records(read_table(spark, sf001, "order_records"))
    stores = read_table(spark, sf001, "store_directory")
    total = float(valid_orders(parsed).agg(F.sum("amount")).first()[0])
    matched = _sum(sales.state_revenue(parsed, stores), "revenue")
    lost = _sum(sales.unmatched_store_revenue(parsed, stores), "revenue")
    assert matched + lost == pytest.approx(total, abs=1e-6)
    by_channel = _sum(sales.state_channel_revenue(parsed, stores), "revenue")
    assert by_channel == pytest.approx(matched, abs=1e-6)
    assert _sum(sales.state_revenue_share(parsed, stores), "share") == pytest.approx(1.0, abs=1e-3)


def test_headcounts_add_up(spark, sf001):
    df = read_table(spark, sf001, "staff")
    n = df.count()
    assert _sum(staff.state_headcount(df), "n_employees") == n
    assert _sum(staff.state_dept_headcount(df), "n_employees") == n
    assert _sum(staff.dept_salary_summary(df), "n_rows") == n


def test_log_counts_add_up(spark, sf001):
    lines = read_table(spark, sf001, "weblog_lines")
    monthly = {r.month: r.n_requests for r in weblogs.monthly_traffic(lines).collect()}
    by_status = {}
    for r in weblogs.status_counts_by_month(lines).collect():
        by_status[r.month] = by_status.get(r.month, 0) + r.n_requests
    assert by_status == monthly
    full = sum(monthly.values())
    assert full + weblogs.weblog_rejected_lines(lines).count() == lines.count()
    assert _sum(weblogs.host_request_counts(lines), "n_requests") == full


def test_kept_and_rejected_lines_cover_the_input(spark, sf001):
    lines = read_table(spark, sf001, "catalog_lines")
    assert parse_catalog_lines(lines).count() + catalog_rejected_lines(lines).count() == lines.count()
    raw = read_table(spark, sf001, "site_visits")
    headers = raw.filter(F.lower(F.trim("visit_date")) == "date").count()
    assert parse_site_visits(raw).count() + site_visits_rejected_rows(raw).count() + headers == raw.count()


def test_every_valid_sample_is_classified_once(spark, sf001):
    samples = read_table(spark, sf001, "specimens")
    cents = read_table(spark, sf001, "class_centroids")
    centres = collect_centroids(cents)
    n_bad = vectors.specimen_vector_check(samples, centres).count()
    assert _sum(vectors.class_sizes(samples, cents, centres), "n_samples") == samples.count() - n_bad
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        vectors.nearest_centroid(samples, centres).explain()
    assert "Exchange" not in buf.getvalue()


@pytest.mark.parametrize("report,table", [
    (sales.channel_revenue, "order_records"),
    (catalog.category_price_stats, "catalog_lines"),
    (visits.site_monthly_visits_moving_avg, "site_visits"),
    (staff.top_earners_by_dept, "staff"),
    (weblogs.top_urls_by_month, "weblog_lines"),
])
def test_results_do_not_depend_on_partitioning(spark, sf001, report, table):
    raw = read_table(spark, sf001, table)
    prepare = {"order_records": parse_order_records, "catalog_lines": parse_catalog_lines,
               "site_visits": parse_site_visits}.get(table, lambda d: d)
    one = report(prepare(raw.coalesce(1)))
    many = report(prepare(raw.repartition(7)))
    assert not diff([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()])


def test_order_and_category_totals_add_up(spark, sf001):
    raw = read_table(spark, sf001, "order_records")
    parsed = parse_order_records(raw)
    valid = valid_orders(parsed)
    n_valid = valid.count()
    totals = sales.order_totals(parsed)
    assert _sum(totals, "n_lines") == drop_order_headers(raw).count()
    assert _sum(totals, "n_valid") == n_valid
    assert _sum(sales.category_revenue(parsed), "n_orders") == n_valid
    exact = float(valid.agg(F.sum("amount")).first()[0])
    assert _sum(totals, "value") == pytest.approx(exact, abs=0.005 * totals.count())


def test_visit_sums_agree_across_reports(spark, sf001):
    parsed = parse_site_visits(read_table(spark, sf001, "site_visits"))
    first = _sum(parsed, "first_visits")
    assert _sum(visits.visits_by_source_month(parsed), "first_visits") == first
    assert _sum(visits.site_monthly_visits_moving_avg(parsed), "first_visits") == first
