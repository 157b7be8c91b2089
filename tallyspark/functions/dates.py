"""Date and time parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col, strip_ws

LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


# English month abbreviations in calendar order, three letters each.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def month_number(abbrev) -> Column:
    """1-12 for an English month abbreviation (any case), else null."""
    a = F.upper(_col(abbrev))
    pos = F.instr(F.lit(MONTH_ABBREVIATIONS.upper()), a)
    return F.when((F.length(a) == 3) & (pos % 3 == 1), ((pos + 2) / 3).cast("int"))


def log_time(ts_text) -> Column:
    """Local time of an access-log time text such as ``01/Jan/2023:01:27:05 +0000``.

    The first 20 characters are read as ``dd/MMM/yyyy:HH:mm:ss`` (English month
    abbreviation) and returned as ``timestamp_ntz``; the UTC offset is ignored, so
    the value is the server's wall-clock time. The fields sit at fixed positions, so
    they are cut out with ``substring`` and assembled with ``try_make_timestamp_ntz``,
    which also rejects impossible dates such as 30 February; no time-zone or DST
    rule can move the value. Anything that does not parse gives null.
    """
    head = F.substring(_col(ts_text), 1, 20)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(head, start, length).try_cast("int")

    # make_timestamp would roll second 60 over into the next minute; a time text
    # with second 60 is invalid.
    return F.when(
        head.rlike(LOG_TIME_SHAPE) & (part(19) < 60),
        F.try_make_timestamp_ntz(part(8, 4), month_number(F.substring(head, 4, 3)), part(1),
                                 part(13), part(16), part(19)),
    )


def log_month_key(raw_time_token) -> Column:
    """``Mon-yyyy`` from a raw time token that starts with ``[``: characters 5-7, a
    hyphen and characters 9-12, taken from the text (local time, offset ignored)."""
    t = _col(raw_time_token)
    return F.concat(F.substring(t, 5, 3), F.lit("-"), F.substring(t, 9, 4))


def log_month_name(raw_time_token) -> Column:
    """The text between the first and second ``/`` of the time token, e.g. ``Jan``."""
    return F.split_part(_col(raw_time_token), F.lit("/"), F.lit(2))


MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def mdy_date(c) -> Column:
    """``M/d/yyyy`` text (one or two digit month and day, four-digit year) as a date.

    The shape is checked first: the date parser alone would also accept longer
    numbers such as a five-digit year.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def file_day(file_name) -> Column:
    """The date written as ``yyyyMMdd`` in the last eight characters of a file name."""
    tail = F.substring(_col(file_name), -8, 8)
    return F.when(tail.rlike(r"^[0-9]{8}$"), F.try_to_date(tail, "yyyyMMdd"))


TIME_OF_DAY = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
ANY_MDY = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{2}}|[0-9]{{4}}){TIME_OF_DAY}$"
DAY_MONTH_NAME = rf"^([0-9]{{1,2}})-([A-Za-z]{{3}})-([0-9]{{4}}){TIME_OF_DAY}$"
ANY_ISO = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){TIME_OF_DAY}$"


def any_order_date(c: str = "order_date") -> Column:
    """A date in any way the exports write it: ``M/d/yyyy``, ``M/d/yy`` (from 2000 on), ``dd-Mon-yyyy`` or
    ``yyyy-MM-dd``, with or without a time after a space."""
    d = strip_ws(c)
    part = lambda pattern, i: F.regexp_extract(d, pattern, i)
    year = F.when(F.length(part(ANY_MDY, 3)) == 2, F.concat(F.lit("20"), part(ANY_MDY, 3))).otherwise(part(ANY_MDY, 3))
    text = (F.when(d.rlike(ANY_MDY), F.concat_ws("-", year, part(ANY_MDY, 1), part(ANY_MDY, 2)))
            .when(d.rlike(DAY_MONTH_NAME), F.concat_ws(
                "-", part(DAY_MONTH_NAME, 3), F.coalesce(month_number(part(DAY_MONTH_NAME, 2)), F.lit(0)), part(DAY_MONTH_NAME, 1)))
            .when(d.rlike(ANY_ISO), F.concat_ws("-", *[part(ANY_ISO, i) for i in (1, 2, 3)])))
    return F.try_to_date(text, "yyyy-M-d")
