"""Physical-plan properties that keep the reports cheap at scale."""

import contextlib
import io

from tallyspark.plans import sales, staff, weblogs
from tallyspark.sources.tables import read_table


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_not_found_listing_never_shuffles(spark, sf001):
    text = plan(weblogs.not_found_requests(read_table(spark, sf001, "weblog_lines")))
    assert "Exchange" not in text
    assert "ReadSchema: struct<line:string>" in text


def test_store_reports_aggregate_before_a_broadcast_join(spark, sf001):
    text = plan(sales.state_revenue_job(spark, sf001))
    assert "BroadcastHashJoin" in text
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:text.index("(1) Scan")]
    assert "ReadSchema: struct<order_number:string,store_id:string,quantity:string,unit_price:string>" in text


def test_department_statistics_are_broadcast_not_windowed(spark, sf001):
    text = plan(staff.above_dept_average_job(spark, sf001))
    assert "BroadcastHashJoin" in text and "Window" not in text


def test_top_k_per_month_limits_before_the_shuffle(spark, sf001):
    text = plan(weblogs.top_urls_by_month_job(spark, sf001))
    first_limit = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") >= 2 and "Exchange" in text[first_limit:]


def test_visits_shuffle_only_the_fields_they_need(spark, sf001):
    text = plan(weblogs.visitor_sessions(read_table(spark, sf001, "weblog_lines")), "simple")
    assert text.count("Exchange hashpartitioning") == 2
    assert "first(line" not in text  # whole lines are not kept to find copies


def test_reports_use_no_python_row_functions(spark, sf001):
    jobs = [weblogs.monthly_traffic, weblogs.host_request_counts, weblogs.daily_traffic]
    for job in jobs:
        text = plan(job(read_table(spark, sf001, "weblog_lines")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_tokeniser_runs_once_per_line(spark, sf001):
    text = plan(weblogs.daily_traffic(read_table(spark, sf001, "weblog_lines")))
    physical = text[:text.index("(1) Scan")]
    body = text[text.index("(1) Scan"):]
    assert "Generate" in physical
    assert body.count("regexp_extract_all(") == 1


def test_lookup_join_gives_the_same_rows_without_broadcast(spark, sf001):
    from tallyspark.operators.joins import lookup_join
    from tallyspark.sources.orders import parse_order_records, valid_orders
    orders = valid_orders(parse_order_records(read_table(spark, sf001, "order_records")))
    stores = sales.store_lookup_last_wins(read_table(spark, sf001, "store_directory"))
    small = lookup_join(orders, stores, "store_id").select("store_id", "state", "amount")
    large = lookup_join(orders, stores, "store_id", max_broadcast_rows=0).select("store_id", "state", "amount")
    assert "strategy=broadcast" in plan(small, "extended")
    assert "strategy=broadcast" not in plan(large, "extended")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_no_report_evaluates_python_per_row(spark, data_root):
    import inspect
    import os

    from tallyspark.__main__ import jobs

    data = os.path.join(data_root, "sf0.001")
    arrow_batched = {"approx_top_urls"}
    checked = 0
    for name, job in sorted(jobs().items()):
        if "out_dir" in inspect.signature(job).parameters or name.startswith("streaming"):
            continue
        text = plan(job(spark, data))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        assert ("MapInPandas" in text) == (name in arrow_batched), name
        checked += 1
    assert checked >= 50


def test_scans_read_only_the_columns_used(spark, sf001):
    cases = [
        (staff.employees_in_state_job, "struct<empno:string,name:string,state:string>"),
        (staff.salary_band_counts_job, "struct<dno:string,salary:double>"),
        (weblogs.host_request_counts_job, "struct<line:string>"),
        (sales.channel_year_revenue_job, "struct<order_number:string,channel:string,order_date:string,"
                                         "quantity:string,unit_price:string>"),
    ]
    for job, schema in cases:
        assert f"ReadSchema: {schema}" in plan(job(spark, sf001)), job.__name__
