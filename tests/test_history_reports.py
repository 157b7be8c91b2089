"""Reports on orders, visits and clicks over time, on invented rows and against direct calculations."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tallyspark.functions.dates import any_order_date
from tallyspark.operators.change_points import steady_periods
from tallyspark.operators.forecast import seasonal_forecast
from tallyspark.operators.neighbours import neighbour_distance
from tallyspark.plans import customers, navigation, order_table, rollup
from tallyspark.sources.tables import read_table
from tests import rows
from tests.compare import diff


def test_order_dates_allow_only_a_time_after_them(spark):
    texts = {"3/5/2024": True, "03/05/24 7:30": True, "5-mar-2024 23:59:59": True, "2024-3-5": True, "3/5/2024 foo": False,
             "3/5/2024 25:00": False, "3/5/2024  0:00": False, "2/30/2024": False, "5-Foo-2024": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "order_date string").select("order_date", any_order_date().alias("d"))
    assert {r.order_date: r.d for r in df.collect()} == {t: dt.date(2024, 3, 5) if ok else None for t, ok in texts.items()}


def test_every_order_line_is_clean_or_quarantined(spark, out_dir):
    line = {"order_number": "1", "order_date": "1/2/2024", "store_id": " 7", "channel": " web ", "quantity": "2", "unit_price": '"1,234.50"'}
    orders = rows.orders(spark, [line, line, {**line, "unit_price": "1,23.5"}, {**line, "quantity": None, "channel": ""},
                                 {**line, "order_number": "OrderNumber"}, {**line, "store_id": "8"}])
    clean, quarantined = order_table.write_order_tables(orders, rows.stores(spark, [("7", "or"), ("7", "wa"), ("8", "")]), out_dir)
    assert sorted((r.store_id, r.state, r.channel, float(r.amount)) for r in clean.collect()) == [("7", "WA", "WEB", 2469.0), ("8", None, "WEB", 2469.0)]
    assert sorted((r.raw_quantity or "", r.raw_unit_price) for r in quarantined.collect()) == [("", '"1,234.50"'), ("2", "1,23.5")]


def test_forecast_beats_the_same_months_last_year():
    rng = np.random.default_rng(2)
    ours = naive = 0.0
    for _ in range(60):
        season = 1 + rng.uniform(0, 0.5) * np.sin(2 * np.pi * (np.arange(39) + rng.integers(12)) / 12)
        history = (100 + rng.uniform(0, 2) * np.arange(39)) * season + rng.normal(0, 10, 39)
        forecast, spread = seasonal_forecast(history[:36], 3)
        ours, naive = ours + np.abs(forecast - history[36:]).sum(), naive + np.abs(history[24:27] - history[36:]).sum()
        assert (spread > 0).all()
    assert ours < naive


@pytest.mark.parametrize("history", [[5.0], [0.0, 0.0], [3.0] * 40])
def test_forecast_of_short_and_constant_series(history):
    forecast, spread = seasonal_forecast(np.array(history), 3)
    assert np.allclose(forecast, history[0]) and (spread < 0.01).all()


def test_category_revenue_is_forecast_beyond_the_last_complete_month(spark):
    lines = [{"order_number": str(i), "category": "A", "order_date": f"{1 + i % 12}/28/{2022 + i // 12}", "quantity": "1", "unit_price": "10"} for i in range(24)]
    lines.append({**lines[0], "order_date": "1/5/2024", "unit_price": "9999"})  # January 2024 has only begun
    clean = order_table.clean_order_lines(rows.orders(spark, lines), rows.stores(spark, []))
    got = order_table.revenue_forecast(clean).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert all(abs(r.forecast - 10) < 0.01 and r.low <= r.forecast <= r.high for r in got)


def test_purchase_sequences_skip_and_repeat_categories(spark, out_dir):
    days = {"ann": "ABA", "bob": "ACBA", "cy": "BA", "di": "C"}
    lines = [{"order_number": f"{c}{i}", "customer_name": c, "category": x, "order_date": f"1/{i + 1}/2024"} for c, order in days.items() for i, x in enumerate(order)]
    got = {tuple(r.sequence): (r.n_customers, r.confidence) for r in customers.next_purchase_sequences(rows.orders(spark, lines), out_dir).collect()}
    assert got == {("A", "B"): (2, 2 / 3), ("A", "A"): (2, 2 / 3), ("B", "A"): (3, 1.0), ("A", "B", "A"): (2, 1.0)}
    assert customers.next_purchase_sequences(rows.orders(spark, []), f"{out_dir}-none").count() == 0


def log(host, time, page, status, referrer="-"):
    return f'{host} - - [{time} +0000] "GET {page} HTTP/1.1" {status} 10 "{referrer}" "x/1 y" "-"'


def test_broken_links_without_a_referrer_come_from_the_page_open_before(spark):
    day = "02/Jan/2022:"
    lines = [log("h", day + "10:00:00", "/a?x=1", 200), log("h", day + "10:29:59", "/late", 404), log("h", day + "10:30:00", "/late", 404),
             log("h", day + "10:30:01", "/late", 404), log("h", day + "11:00:00", "/c", 304), log("h", day + "11:00:00", "/b", 200),
             log("h", day + "11:00:00", "/same", 404), log("h", day + "11:00:01", "/gone", 404), log("i", day + "11:00:02", "/gone", 404),
             log("i", day + "11:00:03", "/gone", 404, "https://www.example.org/from?q"), log("i", day + "11:00:03", "/gone", 404, "http://other.net/x?y")]
    got = {(r.missing_page, r.source_page): (r.n_requests, r.n_referred) for r in navigation.broken_link_sources(rows.log_lines(spark, lines)).collect()}
    assert got == {("/late", "/a"): (2, 0), ("/late", None): (1, 0), ("/same", None): (1, 0), ("/gone", "/b"): (1, 0), ("/gone", None): (1, 0),
                   ("/gone", "/from"): (1, 1), ("/gone", "http://other.net/x"): (1, 1)}


def test_visits_reach_the_checkout_in_order_and_across_midnight(spark):
    steps = {"a": [("31/Jan/2022:23:50:00", "/products/1?x"), ("01/Feb/2022:00:10:00", "/cart"), ("01/Feb/2022:00:10:00", "/checkout")],
             "b": [("31/Jan/2022:10:00:00", "/cart"), ("31/Jan/2022:10:01:00", "/products/1"), ("31/Jan/2022:10:02:00", "/checkout")],
             "c": [("31/Jan/2022:10:00:00", "/cart"), ("31/Jan/2022:10:00:00", "/products/1"), ("31/Jan/2022:10:30:01", "/checkout")],
             "d": [("31/Jan/2022:23:40:00", "/cart"), ("01/Feb/2022:00:00:00", "/products/1"), ("01/Feb/2022:00:01:00", "/cart"), ("02/Feb/2022:00:01:00", "/")]}
    lines = [log(host, time, page, 200) for host, visit in steps.items() for time, page in visit]
    got = {str(r[0]): tuple(r)[1:] for r in navigation.checkout_funnel(rows.log_lines(spark, lines)).collect()}
    assert got == {"2022-01-01": (5, 4, 3, 1), "2022-02-01": (1, 0, 0, 0)}


@pytest.mark.parametrize("links", [
    [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2), ("d", "a", 1)],
    [("a", "b", 1), ("b", "a", 1)],  # visitors go to and fro
    [("a", "b", 1), ("b", "c", 4), ("b", "d", 1)],  # and end
])
def test_page_ranks_against_power_iteration(spark, out_dir, links):
    pages = sorted({p for a, b, _ in links for p in (a, b)})
    moves = np.zeros((len(pages), len(pages)))
    for a, b, n in links:
        moves[pages.index(b), pages.index(a)] = n
    moves = np.where(moves.sum(0) > 0, moves / np.maximum(moves.sum(0), 1), 1 / len(pages))
    score = np.full(len(pages), 1 / len(pages))
    for _ in range(300):
        score = 0.15 / len(pages) + 0.85 * moves @ score
    got = {r.page: r for r in navigation.url_rank(spark.createDataFrame(links, "source string, target string, n bigint"), out_dir).collect()}
    assert np.allclose([got[p].score for p in pages], score, rtol=1e-6)
    assert {p: got[p].n_clicks for p in pages} == {p: sum(n for _, b, n in links if b == p) for p in pages}


def test_no_clicks_rank_no_pages(spark, out_dir):
    assert navigation.url_rank(spark.createDataFrame([], "source string, target string, n bigint"), out_dir).count() == 0


def test_steady_periods_are_the_best_division():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 9)
        values = np.array([rng.choice([0, 1, 10, 11, 30]) for _ in range(n)], float)
        def cost(starts):
            parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
            return round(sum(((p - p.mean()) ** 2).sum() + 4 * np.log(n) * values.var() for p in parts), 6)
        divisions = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        assert steady_periods(values) == min(divisions, key=lambda s: (cost(s), len(s), s))
    noise = np.random.default_rng(5)
    assert steady_periods(noise.normal(100, 5, 400)) == [0]
    shifted = np.concatenate((noise.normal(100, 5, 200), noise.normal(40, 5, 60), noise.normal(100, 5, 140)))
    assert steady_periods(shifted) == [0, 200, 260]


@pytest.mark.parametrize("box_points", [3, 1000])
def test_neighbour_distances_against_all_pairs(spark, out_dir, box_points):
    rng = np.random.default_rng(6)
    points = np.concatenate((rng.normal(size=(150, 2)), np.repeat([[1.0, 1.0]], 7, 0), np.repeat([[9.0, 9.0]], 3, 0), [[1e6, 0.0]]))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "sample_id bigint, features array<double>")
    got = {r.sample_id: r.neighbour_distance for r in neighbour_distance(df, out_dir, box_points=box_points).collect()}
    apart = np.sort(np.sqrt(((points[:, None] - points) ** 2).sum(2)), 1)[:, 5]
    assert np.allclose([got[i] for i in range(len(points))], apart)


def test_few_samples_have_no_fifth_neighbour(spark, out_dir):
    df = spark.createDataFrame([(i, [float(i)]) for i in range(5)], "sample_id bigint, features array<double>")
    assert [r.neighbour_distance for r in neighbour_distance(df, out_dir).collect()] == [None] * 5
    assert neighbour_distance(df.limit(0), f"{out_dir}-none").count() == 0


def test_daily_table_is_the_same_in_any_order_of_delivery(spark, sf001, out_dir):
    lines = read_table(spark, sf001, "weblog_lines").where("received_at < '2023-03-01'")
    parts = [lines.where(f"pmod(xxhash64(line), 3) = {i}") for i in range(3)]
    tables = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 2, 1])):
        versions = 0
        for i in order:
            versions = rollup.update_daily_traffic(parts[i], f"{out_dir}/{name}", versions)
        tables.append([tuple(r) for r in rollup.daily_traffic_table(spark, f"{out_dir}/{name}", versions).collect()])
    assert len(tables[0]) > 50 and not diff(*tables)
    assert rollup.update_daily_traffic(lines.limit(0), f"{out_dir}/a", 3) == 3
