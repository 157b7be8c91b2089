import datetime as dt

from tallyspark.plans import catalog, visits
from tallyspark.sources.catalog import catalog_rejected_lines, parse_catalog_lines
from tallyspark.sources.visits import parse_site_visits, site_visits_rejected_rows
from tests import rows

HEADER = "product_id,product_name,category,brand,list_price"


def test_quote_aware_split_and_rejections(spark):
    lines = [HEADER, '7,"lamp, red",home,Brand,9.5', '8,"say ""hi""", Toys ,B,x', "", "   ",
             '9,"open quote,home,B,1', "10,a,b,c", "PRODUCT_ID,x,y,z,w", "n,a,b,c,1", "11,a,,c,"]
    df = rows.catalog_lines(spark, lines)
    got = {r.line_no: r for r in parse_catalog_lines(df).collect()}
    assert set(got) == {2, 3, 10}
    assert (got[2].product_name, got[2].category, got[2].list_price) == ("lamp, red", "home", 9.5)
    assert (got[3].product_name, got[3].category, got[3].list_price) == ('say "hi"', "Toys", None)
    assert (got[10].category, got[10].list_price) == ("", None)
    rejected = {(r.line_no, r.reason) for r in catalog_rejected_lines(df).collect()}
    assert rejected == {(1, "header"), (4, "blank"), (5, "blank"), (6, "malformed"), (7, "malformed"),
                        (8, "header"), (9, "malformed")}
    assert len(got) + len(rejected) == len(lines)


def test_raw_split_counts_fragments(spark):
    df = rows.catalog_lines(spark, ['7,"lamp, red",home,B,1'] * 11)
    assert {tuple(r) for r in catalog.frequent_categories_raw_split(df).collect()} == {(' red"', 11)}


def test_frequent_categories_threshold_is_strict(spark):
    lines = [HEADER] + [f"{i},p,tools,b,1" for i in range(11)] + [f"{i},p,toys,b,1" for i in range(10)]
    products = parse_catalog_lines(rows.catalog_lines(spark, lines))
    assert {tuple(r) for r in catalog.frequent_categories(products).collect()} == {("tools", 11)}


VISITS = [("s1", "9/1/2020", "paid", "10", "1"), ("s1", "09/02/2020", "paid", '"20"', "2"),
          ("s2", "10/1/2020", "organic", "60", "4"), ("s1", "1/5/2021", " paid ", "100", "9"),
          ("s1", "DATE", "source", "first_visits", "returning_visits"), ("s1", "13/45/2020", "paid", "1", "1"),
          ("s1", "1/6/2021", "paid", "n/a", "1"), ("s1", "1/6/21", "paid", "1", "1")]


def test_parse_and_reject_visits(spark):
    raw = rows.visits(spark, VISITS)
    assert parse_site_visits(raw).count() == 4
    assert {(r.visit_date, r.reason) for r in site_visits_rejected_rows(raw).collect()} == {
        ("13/45/2020", "bad_date"), ("1/6/2021", "bad_count"), ("1/6/21", "bad_date")}


def test_moving_average_window_two_skips_gaps(spark):
    got = visits.monthly_visits_moving_avg(parse_site_visits(rows.visits(spark, VISITS)), window_size=2)
    assert [tuple(r) for r in got.orderBy("month").collect()] == [
        (dt.date(2020, 9, 1), 30.0, 3.0), (dt.date(2020, 10, 1), 45.0, 3.5), (dt.date(2021, 1, 1), 80.0, 6.5)]


def test_window_of_one_equals_monthly_sums(spark):
    got = visits.monthly_visits_moving_avg(parse_site_visits(rows.visits(spark, VISITS)), window_size=1)
    assert [r.avg_first for r in got.orderBy("month").collect()] == [30.0, 60.0, 100.0]


def test_source_share_is_trimmed_and_null_safe(spark):
    data = VISITS[:4] + [("s3", "2/1/2020", "direct", "0", "0")]
    got = {(r.source, str(r.month)): r.returning_share
           for r in visits.visits_by_source_month(parse_site_visits(rows.visits(spark, data))).collect()}
    assert got[("paid", "2020-09-01")] == 0.0909 and got[("direct", "2020-02-01")] is None
