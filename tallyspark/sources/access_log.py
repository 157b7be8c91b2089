"""Combined-format access-log lines as typed request rows.

A line is split into maximal runs of non-white-space and fields are picked by
position, exactly as log-processing scripts traditionally do: 1 host, 4 time
(``[dd/Mon/yyyy:HH:MM:SS``), 7 URL, 9 status, 10 bytes, and the third token from the
end as the browser (the user agent's last product token when the line ends with
``"<agent>" "-"``). Short, empty and broken lines are kept with nulls so that counts
and quarantines can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import log_time, log_month_key
from tallyspark.functions.numbers import base10_int
from tallyspark.functions.text import prefix_before, token, token_from_end, tokens
from tallyspark.operators.once import with_columns_once

PARSED_COLUMNS = ["file_name", "line_no", "n_tokens", "ts_text", "ts", "url", "status", "bytes", "browser"]


def log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All positional fields of each line, next to the input columns.

    Adds ``n_tokens``, ``host``, ``time_token`` (raw token 4), ``ts_text``, ``ts``
    (local time as timestamp_ntz), ``month`` (``Mon-yyyy`` from the text),
    ``utc_offset`` (token 5 without ``]``, e.g. ``-0500``), ``url``,
    ``path`` (URL before ``?``), ``status``, ``bytes_token``, ``bytes``,
    ``referrer_token`` (raw token 11) and
    ``browser``.

    The token array is computed once per row (``with_columns_once``): filters on the
    derived fields (``n_tokens >= 10``, ``ts is not null``) read the array instead of
    re-running the tokeniser inside the filter.
    """
    with_tokens = with_columns_once(lines, {"_tok": tokens(line_col)})
    t4 = token("_tok", 4)
    url = token("_tok", 7)
    return with_tokens.select(
        *[c for c in lines.columns],
        F.size("_tok").alias("n_tokens"),
        token("_tok", 1).alias("host"),
        t4.alias("time_token"),
        F.regexp_replace(t4, r"^\[", "").alias("ts_text"),
        log_time(F.regexp_replace(t4, r"^\[", "")).alias("ts"),
        log_month_key(t4).alias("month"),
        F.regexp_replace(token("_tok", 5), r"\]$", "").alias("utc_offset"),
        url.alias("url"),
        prefix_before(url, "?").alias("path"),
        token("_tok", 9).alias("status"),
        token("_tok", 10).alias("bytes_token"),
        token("_tok", 11).alias("referrer_token"),
        base10_int(token("_tok", 10)).alias("bytes"),
        prefix_before(token_from_end("_tok", 3), "/").alias("browser"),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One typed row per input row, repeats, empty and broken lines included."""
    return log_fields(lines).select(*PARSED_COLUMNS)


def weblog_rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines under ten tokens with a reason: ``empty``, ``no_bytes`` (exactly nine
    tokens, the bytes field missing) or ``short``."""
    counted = with_columns_once(lines, {"n_tokens": F.size(tokens("line"))})
    n = F.col("n_tokens")
    reason = (F.when(n == 0, "empty").when(n == 9, "no_bytes").otherwise("short"))
    return (counted.filter(n < 10)
            .select("file_name", "line_no", "n_tokens", reason.alias("reason"), "line"))
