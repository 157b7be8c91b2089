"""The access-log parser against a direct Python version, line by line."""

import datetime as dt
import os
import re

import pytest

from tallyspark.sources.access_log import parse_access_log
from tallyspark.sources.tables import read_table


def _time(ts_text):
    if ts_text is None:
        return None
    head = ts_text[:20]
    if not re.fullmatch(r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None


def _parse(line: str):
    t = re.findall(r"[^ \t\r\n\x0b\x0c]+", line)

    def at(i):
        return t[i - 1] if len(t) >= i else None

    ts_text = at(4)[1:] if at(4) is not None and at(4).startswith("[") else at(4)
    b = at(10)
    return (len(t), ts_text, _time(ts_text), at(7), at(9),
            int(b) if b is not None and re.fullmatch(r"[+-]?[0-9]+", b) else None,
            t[-3].split("/")[0] if len(t) >= 3 else None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_parsed_rows_match_python(spark, data_root, dataset):
    lines = read_table(spark, os.path.join(data_root, dataset), "weblog_lines")
    cols = ["n_tokens", "ts_text", "ts", "url", "status", "bytes", "browser"]
    got = sorted((r.file_name, r.line_no, tuple(r[c] for c in cols))
                 for r in parse_access_log(lines).collect())
    want = sorted((r.file_name, r.line_no, _parse(r.line)) for r in lines.collect())
    assert got == want
