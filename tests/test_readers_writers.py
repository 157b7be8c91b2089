"""Readers and writers: exact round trips through new folders."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.plans import sales, staff
from tallyspark.sinks.reports import keyed_json_lines, write_fixed_width, write_keyed_json
from tallyspark.sources.lines import read_centroids_csv, read_csv_lines, read_delimited, read_lookup, read_text_lines, read_typed_csv
from tallyspark.sources.orders import parse_order_records
from tallyspark.sources.tables import read_table
from tests import rows


def test_text_lines_are_numbered_across_many_splits(spark, out_dir):
    os.makedirs(out_dir)
    expected = {}
    for f in range(3):
        path = os.path.join(out_dir, f"part{f}.txt")
        text = [f"file {f} line {i} " + "x" * (i % 37) for i in range(1, 2001)]
        with open(path, "w") as fh:
            fh.write("\n".join(text) + "\n")
        expected[path] = text
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, out_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 6000
    for r in got:
        name = r.file_name.replace("file://", "").replace("file:", "")
        assert expected[name][r.line_no - 1] == r.line


def test_csv_lines_round_trip_the_store_list(spark, out_dir):
    st = rows.stores(spark, [("1", "OR"), ("2", "N,V"), ("3", 'W"A')])
    quoted = st.orderBy("line_no").select(F.concat_ws(",", *[
        F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
        for c in ["store_id", "store_name", "city", "postal_code", "state"]]).alias("value"))
    quoted.coalesce(1).write.text(out_dir)
    back = read_csv_lines(spark, out_dir, ["store_id", "store_name", "city", "postal_code", "state"])
    got = {(r.line_no, r.store_id, r.state) for r in back.collect()}
    assert got == {(1, "StoreID", "State"), (2, "1", "OR"), (3, "2", "N,V"), (4, "3", 'W"A')}
    lookup = {tuple(r) for r in sales.store_lookup_last_wins(back).collect()}
    assert lookup == {("1", "OR"), ("2", "N,V"), ("3", 'W"A')}


def test_keyed_json_format(spark):
    df = spark.createDataFrame([("Web", 2, 24.5), ("Über", 10, 100.0), ("Big", 3, 19293494.2)],
                               "channel string, n_orders bigint, revenue double")
    got = {r.line for r in keyed_json_lines(df, "channel", ["n_orders", "revenue"]).collect()}
    assert got == {'"Web"\t[2, 24.5]', '"Über"\t[10, 100]', '"Big"\t[3, 19293494.2]'}


def test_keyed_report_files_are_ordered_by_key(spark, sf001, out_dir):
    report = sales.channel_revenue(parse_order_records(read_table(spark, sf001, "order_records")))
    write_keyed_json(report, out_dir, "channel", ["n_orders", "revenue"])
    files = sorted(f for f in os.listdir(out_dir) if f.startswith("part-"))
    lines = [ln.rstrip("\n") for f in files for ln in open(os.path.join(out_dir, f), encoding="utf-8")]
    keys = [ln.split("\t")[0] for ln in lines]
    assert len(lines) == report.count()
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)


def test_fixed_width_keeps_long_fields_whole(spark, out_dir):
    df = spark.createDataFrame([("a" * 26, 7), ("TX", 12)], "state string, n_employees bigint")
    write_fixed_width(df, out_dir, ["state", "n_employees"])
    got = {r.value for r in spark.read.text(out_dir).collect()}
    assert got == {"a" * 26 + "7" + " " * 19, "TX" + " " * 18 + "12" + " " * 18}


def test_report_jobs_write_and_return_the_stored_table(spark, sf001, out_dir):
    table = staff.state_headcount_job(spark, sf001, out_dir)
    assert table.count() == read_table(spark, sf001, "staff").select("state").distinct().count()
    lines = spark.read.text(f"{out_dir}/report").count()
    assert lines == table.count()


def test_delimited_reader_splits_on_every_comma(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "roster.csv"), "w") as fh:
        fh.write("empno,name,dno\n7,\"Doe, J\",4\nEMPNO,x,y\n8,Roe,\n")
    got = read_delimited(spark, out_dir, {"empno": 0, "name": 1, "dno": 2}, ("empno", "empno")).collect()
    assert sorted((r.line_no, r.empno, r.name, r.dno) for r in got) == [
        (2, "7", '"Doe', ' J"'), (4, "8", "Roe", "")]


def test_centroid_file_reader_numbers_classes_by_position(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "classes.csv"), "w") as fh:
        fh.write("a,b\n1.5, 2\n0, -1.25")
    got = sorted((r.class_id, r.centroid) for r in read_centroids_csv(spark, out_dir).collect())
    assert got == [(1, [1.5, 2.0]), (2, [0.0, -1.25])]


def test_lookup_file_last_line_wins_and_header_is_skipped(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "stores.csv"), "w") as fh:
        fh.write("StoreID,Name,City,Zip,State\n1,a,x,0,OR\n2,b,y,0,NV\n1,a,x,0, WA \n3,c\n")
    got = {tuple(r) for r in read_lookup(spark, out_dir).collect()}
    assert got == {("1", "WA"), ("2", "NV")}
    with open(os.path.join(out_dir, "stores2.csv"), "w") as fh:
        fh.write('2,"b, inc",y,0,CA\nSTOREID,n,c,z,s\n')
    got = {tuple(r) for r in read_lookup(spark, out_dir, header="storeid").collect()}
    assert got == {("1", "WA"), ("2", "CA")}


def test_quoted_csv_header_marker_drops_repeated_headers(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "orders.csv"), "w") as fh:
        fh.write('OrderNumber,Channel\n"A1",Web\norderNUMBER,channel\n"A2","Sh,op"\n')
    got = read_csv_lines(spark, out_dir, ["order_number", "channel"], ("order_number", "ordernumber")).collect()
    assert sorted((r.line_no, r.order_number, r.channel) for r in got) == [(2, "A1", "Web"), (4, "A2", "Sh,op")]


def test_typed_csv_has_no_header_blank_or_broken_lines(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "orders.csv"), "w") as fh:
        fh.write('OrderNumber,Day,Price,N\n\n A1 ,3/5/2024 0:00,"""1,234.50""",7\nordernumber,x,y,z\nA2,2024-02-30,TBD,x\nA3,"broken\n,5-Mar-2024,12,\n')
    table = read_typed_csv(spark, out_dir, {"id": "string", "day": "date", "price": "decimal(18,4)", "n": "bigint"}, ("id", "ordernumber"))
    assert [f.dataType.simpleString() for f in table.schema] == ["string", "date", "decimal(18,4)", "bigint"]
    day = datetime.date(2024, 3, 5)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [("A1", day, Decimal("1234.5"), 7), ("A2", None, None, None), (None, day, Decimal(12), None)], key=str)


def test_reading_without_line_numbers_needs_no_join(spark, out_dir):
    os.makedirs(out_dir)
    with open(os.path.join(out_dir, "a.csv"), "w") as fh:
        fh.write("1,x\n2,y\n")
    table = read_delimited(spark, out_dir, {"a": 0, "b": 1}, numbered=False)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert table.count() == 2 and "Join" not in plan and "Exchange" not in plan
