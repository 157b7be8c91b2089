"""Strict number parsing and rounding.

Exported text holds amounts such as ``5``, ``5.50``, ``n/a``, ``TBD`` or
``"1,234.50"``. Only plain decimals are accepted; everything else becomes null
instead of failing the job (ANSI casts raise, so every cast here is guarded).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
SIGNED_INT = r"^[+-]?[0-9]+$"
UNSIGNED_INT = r"^[0-9]+$"


def plain_decimal(c, precision: int, scale: int) -> Column:
    """Text of the form ``-?digits(.digits)?`` as ``decimal(precision, scale)``.

    Casting to a decimal rounds half up to ``scale`` places from the full text, so
    there is no intermediate rounding; values that do not fit become null.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


GROUPED_DECIMAL = r"-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?"


def grouped_decimal(c, precision: int, scale: int) -> Column:
    """As ``plain_decimal``, for text that may also have commas between thousands and
    double quotes around it: ``"1,234.50"`` is 1234.50."""
    c = _col(c)
    written = c.rlike(f'^({GROUPED_DECIMAL}|"{GROUPED_DECIMAL}")$')
    return F.when(written, F.translate(c, '",', "").try_cast(f"decimal({precision},{scale})"))


def plain_double(c) -> Column:
    """Number text, with an exponent or without, as a double; ``NaN``, ``Infinity`` and type
    suffixes such as ``12.5d`` are not numbers here."""
    c = _col(c)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def base10_int(c) -> Column:
    """An optionally signed base-10 integer as bigint; null for ``-`` or other text."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT), c.try_cast("bigint"))


def unsigned_int(c) -> Column:
    """A non-negative integer written with digits only, as bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_INT), c.try_cast("bigint"))




def exact_mean(c) -> Column:
    """Mean of a double column computed over decimals.

    Each double enters as its shortest decimal text (so ``19.2`` is exactly 19.2),
    and the mean is an exact decimal: rounding it half up then gives the result a
    person would get by hand, e.g. the mean of 1.26 and 37.15 rounds to 19.21.
    """
    return F.avg(_col(c).cast("decimal(30,10)"))
