from pyspark.sql import functions as F

from tallyspark.plans import sales
from tallyspark.sources.orders import order_records_quarantine, parse_order_records
from tests import rows

ORDERS = [
    dict(order_number="ORDERNUMBER", channel="CHANNEL", order_date="ORDERDATE", store_id="STOREID",
         quantity="QUANTITY", unit_price="UNITPRICE"),
    dict(order_number="A1", channel="Web", order_date="3/9/2021", store_id="1", quantity="2", unit_price="10.25"),
    dict(order_number="A1", channel=" Web ", order_date="2022-01-04", store_id=" 2", quantity="1",
         unit_price="4.00"),
    dict(order_number="A2", channel="", order_date="7/1/21", store_id="1", quantity="3", unit_price="1.50"),
    dict(order_number="A3", channel="Shop", order_date="12/31/2021", store_id="9", quantity="1",
         unit_price="100.00"),
    dict(order_number="ordernumber", channel="channel"),
    dict(order_number="A4", channel=None, order_date=None, store_id=None, quantity="n/a", unit_price='"1,234.50"'),
    dict(order_number="A5", channel="web", order_date="05-Mar-2021", store_id="", quantity="5.0", unit_price="TBD"),
]
STORES = [("1", "OR"), ("2", "NV"), ("1", "WA")]


def _parsed(spark):
    return parse_order_records(rows.orders(spark, ORDERS))


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_channel_order_counts_count_every_non_header_row(spark):
    got = _as_set(sales.channel_order_counts(rows.orders(spark, ORDERS)))
    assert got == {("Web", 2), ("UNKNOWN", 2), ("Shop", 1), ("web", 1)}


def test_channel_revenue_uses_valid_rows_and_rounds_after_summing(spark):
    assert _as_set(sales.channel_revenue(_parsed(spark))) == {
        ("Web", 2, 24.5), ("UNKNOWN", 1, 4.5), ("Shop", 1, 100.0)}


def test_yearly_revenue_drops_two_digit_years(spark):
    assert _as_set(sales.yearly_revenue(_parsed(spark))) == {(2021, 2, 120.5), (2022, 1, 4.0)}


def test_last_store_line_wins_and_unknown_stores_drop(spark):
    st = rows.stores(spark, STORES)
    assert _as_set(sales.store_lookup_last_wins(st)) == {("1", "WA"), ("2", "NV")}
    assert _as_set(sales.state_revenue(_parsed(spark), st)) == {("WA", 25.0), ("NV", 4.0)}
    assert _as_set(sales.unmatched_store_revenue(_parsed(spark), st)) == {("9", 1, 100.0)}
    conflicts = sales.store_directory_conflicts(st).collect()
    assert [(r.store_id, r.n_lines, r.first_state, r.current_state, r.changed) for r in conflicts] == [
        ("1", 2, "OR", "WA", True)]


def test_state_revenue_plus_unmatched_equals_total(spark):
    st = rows.stores(spark, STORES)
    parsed = _parsed(spark)
    matched = sum(r.revenue for r in sales.state_revenue(parsed, st).collect())
    lost = sum(r.revenue for r in sales.unmatched_store_revenue(parsed, st).collect())
    total = parsed.filter("quantity is not null and unit_price is not null").agg(F.sum("amount")).first()[0]
    assert abs(matched + lost - float(total)) < 1e-9


def test_quarantine_reasons_and_raw_text(spark):
    got = _as_set(order_records_quarantine(rows.orders(spark, ORDERS)))
    assert got == {("A4", "n/a", '"1,234.50"', "bad_both"), ("A5", "5.0", "TBD", "bad_price")}


def test_top_stores_rank_and_missing_state(spark):
    got = sales.top_stores_by_revenue(_parsed(spark), rows.stores(spark, STORES)).orderBy("rank").collect()
    assert [(r.rank, r.store_id, r.state, r.n_orders, r.revenue) for r in got] == [
        (1, "9", None, 1, 100.0), (2, "1", "WA", 2, 25.0), (3, "2", "NV", 1, 4.0)]


def test_amounts_round_half_up_on_read(spark):
    df = parse_order_records(rows.orders(spark, [dict(order_number="B", quantity="1.005", unit_price="2.00005")]))
    r = df.first()
    assert str(r.quantity) == "1.01" and str(r.unit_price) == "2.0001"


def test_monthly_revenue_moving_average_skips_missing_months(spark):
    data = [dict(order_number="C", order_date=d, quantity="1", unit_price=p)
            for d, p in [("1/15/2024", "10"), ("2024-03-02", "20"), ("6/1/2024 0:00", "60"), ("7/1/24", "5")]]
    got = sales.monthly_revenue_moving_avg(parse_order_records(rows.orders(spark, data))).orderBy("month")
    assert [(str(r.month), r.revenue, r.avg_revenue) for r in got.collect()] == [
        ("2024-01-01", 10.0, 10.0), ("2024-03-01", 20.0, 15.0), ("2024-06-01", 60.0, 30.0)]


def test_dedup_keeps_distinct_rows_with_nulls_equal(spark):
    data = [dict(order_number="D", channel=None), dict(order_number="D", channel=None),
            dict(order_number="D", channel="Web"), dict(order_number="OrderNumber")]
    assert sales.dedup_order_records(rows.orders(spark, data)).count() == 2
