"""The catalogue parser against Python's csv module, line by line."""

import csv
import os
import re

import pytest

from tallyspark.sources.catalog import classify_catalog_lines
from tallyspark.sources.tables import read_table

WS = " \t\n\r\x0b\x0c"


def _classify(line: str):
    if line.strip(WS) == "":
        return ("blank", None)
    try:
        fields = next(csv.reader([line], strict=True))
    except (csv.Error, StopIteration):
        fields = None
    first = (fields[0] if fields else line.split(",")[0]).strip(WS)
    if first.lower() == "product_id":
        return ("header", None)
    if fields is None or len(fields) != 5:
        return ("malformed", None)
    fields = [f.strip(WS) for f in fields]
    if not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
        return ("malformed", None)
    return (None, (int(fields[0]), fields[1], fields[2], fields[3]))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_catalogue_lines_match_python_csv(spark, data_root, dataset):
    lines = read_table(spark, os.path.join(data_root, dataset), "catalog_lines")
    got = {(r.file_name, r.line_no): (r.reason, None if r.reason else (r.product_id, r.product_name, r.category, r.brand))
           for r in classify_catalog_lines(lines).collect()}
    want = {(r.file_name, r.line_no): _classify(r.line) for r in lines.collect()}
    assert got == want
