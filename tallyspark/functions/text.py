"""String helpers: white-space stripping and whitespace tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding ASCII white space (not only spaces, unlike ``trim``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Stripped text, with an empty result turned into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def tokens(c) -> Column:
    """Maximal runs of non-white-space characters, as an array of strings.

    Java's ``\\S`` is exactly "not space, tab, LF, CR, VT or FF", so doubled spaces
    and leading white space never produce empty tokens.
    """
    return F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0)


def token(toks, position: int) -> Column:
    """The 1-based ``position``-th token, null when the array is shorter."""
    return F.get(_col(toks), position - 1)


def token_from_end(toks, position: int) -> Column:
    """The ``position``-th token counted from the end (1 = last), null if too short."""
    return F.try_element_at(_col(toks), F.lit(-position))


def prefix_before(c, sep: str) -> Column:
    """Text up to, not including, the first ``sep``; the whole text without one."""
    return F.substring_index(_col(c), sep, 1)
