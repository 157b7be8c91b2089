"""Builders for small invented tables with the same columns as the real ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tallyspark.sources.orders import ORDER_COLUMNS

STRING = T.StringType()


def orders(spark, rows: list[dict]):
    """Order lines from dicts of the fields a test cares about; the rest are filler."""
    full = [tuple(r.get(c, "x") for c in ORDER_COLUMNS) for r in rows]
    schema = T.StructType([T.StructField(c, STRING) for c in ORDER_COLUMNS])
    return spark.createDataFrame(full, schema)


def stores(spark, rows: list[tuple[str, str]]):
    """Store list lines (store_id, state) in file order, after a header line."""
    body = [("StoreID", "StoreName", "City", "Zip", "State", 1)]
    body += [(sid, f"s{i}", "c", "00000", st, i + 2) for i, (sid, st) in enumerate(rows)]
    return spark.createDataFrame(body, "store_id string, store_name string, city string, "
                                       "postal_code string, state string, line_no bigint")


def log_lines(spark, lines: list[str], file_name: str = "node00a/access.log.20220102"):
    received = dt.datetime(2022, 1, 3)
    return spark.createDataFrame([(file_name, i + 1, ln, received) for i, ln in enumerate(lines)],
                                 "file_name string, line_no bigint, line string, received_at timestamp")


def catalog_lines(spark, lines: list[str], file_name: str = "catalog/part0.csv"):
    return spark.createDataFrame([(file_name, i + 1, ln) for i, ln in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def visits(spark, rows: list[tuple]):
    """(site_id, visit_date, source, first_visits, returning_visits) rows."""
    full = [(s, "site", "north", d, "Monday", src, f, r) for s, d, src, f, r in rows]
    return spark.createDataFrame(full, "site_id string, site_name string, region string, visit_date string, "
                                       "weekday string, source string, first_visits string, "
                                       "returning_visits string")


def staff(spark, rows: list[tuple]):
    """(empno, name, dno, salary, state) rows."""
    return spark.createDataFrame([(*r, "F") for r in rows],
                                 "empno string, name string, dno string, salary double, state string, "
                                 "gender string")


def specimens(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "sample_id bigint, features array<double>, label int")


def centroids(spark, rows: list[tuple]):
    return spark.createDataFrame([(cid, f"c{cid}", c) for cid, c in rows],
                                 "class_id int, class_name string, centroid array<double>")
