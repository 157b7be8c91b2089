"""Column expressions shared by the readers and reports.

Everything here builds ordinary Spark SQL expressions, so it runs inside the JVM
and whole-stage code generation; nothing evaluates Python per row.
"""

from tallyspark.functions.text import (
    blank_to_null, strip_ws, tokens, token, token_from_end, prefix_before,
)
from tallyspark.functions.numbers import (
    plain_decimal, base10_int, unsigned_int, exact_mean,
)
from tallyspark.functions.dates import log_time, log_month_key, log_month_name, mdy_date, file_day
from tallyspark.functions.vectors import vector_problem, euclidean_to

__all__ = [
    "blank_to_null", "strip_ws", "tokens", "token", "token_from_end", "prefix_before",
    "plain_decimal", "base10_int", "unsigned_int", "exact_mean",
    "log_time", "log_month_key", "log_month_name", "mdy_date", "file_day",
    "vector_problem", "euclidean_to",
]
