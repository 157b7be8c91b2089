"""Quote-aware CSV splitting of one text column, as SQL expressions.

A field is either quoted -- ``"..."`` where a doubled quote stands for one quote
and commas are data -- or unquoted, holding neither quotes nor commas. A line is
well formed when it is a comma-separated sequence of such fields. Possessive
quantifiers keep the regular expressions linear on very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col, strip_ws

FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def well_formed(line, n_fields: int) -> Column:
    """True when ``line`` is valid CSV with exactly ``n_fields`` fields."""
    pattern = rf"^(?:{FIELD})(?:,(?:{FIELD})){{{n_fields - 1}}}$"
    return _col(line).rlike(pattern)


def unquote(field) -> Column:
    """Remove enclosing quotes and undouble inner quotes of one raw field."""
    f = _col(field)
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"') & (F.length(f) >= 2) & f.endswith('"'),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_raw(line, n_fields: int) -> Column:
    """The first ``n_fields`` raw fields of a well-formed line, quotes still on.

    Each match consumes its trailing comma, so empty fields are never skipped.
    """
    return F.slice(F.regexp_extract_all(_col(line), F.lit(rf"({FIELD})(?:,|$)"), 1), 1, n_fields)


def split_fields(line, n_fields: int) -> Column:
    """The first ``n_fields`` fields of a well-formed line, unquoted and stripped."""
    return F.transform(split_raw(line, n_fields), lambda f: strip_ws(unquote(f)))


def first_field(line) -> Column:
    """The first field of a line, unquoted and stripped, whether or not the line is valid."""
    return strip_ws(unquote(F.regexp_extract(_col(line), rf"^({FIELD})", 1)))
