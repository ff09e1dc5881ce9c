"""Date text expressions for the notice and register exports.

A *date text* is ``d.M.yyyy``: day and month of one or two digits, a
four-digit year from 0001 to 9999 and a real calendar date.  Anything else
(``05.06.23``, ISO dates, ``31.02.2023``, ``00.00.0000``) is not a date.
ANSI mode is on in Spark 4, so parsing uses ``try_to_date`` behind a
shape check instead of ``to_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from regstar.functions.text import strip_ws

# Sentinels the bronze loader writes for unknown and open-ended dates.
UNKNOWN_DATE = dt.date(1900, 1, 1)
OPEN_DATE = dt.date(9999, 12, 31)
# Token that marks an open-ended notice, after trimming and lowercasing.
OPEN_TOKEN = "tähtajatu"

_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """The date of a date text, else NULL.  The text is not trimmed."""
    c = _col(c)
    ok = c.rlike(_DATE_SHAPE) & ~c.endswith(".0000")
    return F.when(ok, F.try_to_date(c, "d.M.yyyy"))


def bronze_start_date(c: Column | str) -> Column:
    """Bronze ``alguskuupaev``: the untrimmed date text, else 1900-01-01."""
    return F.coalesce(parse_date_text(c), F.lit(UNKNOWN_DATE))


def end_text(c: Column | str) -> Column:
    """End-date text as compared: whitespace-trimmed and lowercased."""
    return F.lower(strip_ws(_col(c)))


def is_open_end(c: Column | str) -> Column:
    """True when the trimmed, lowercased end text mentions open-endedness."""
    return F.coalesce(end_text(c).contains(OPEN_TOKEN), F.lit(False))


def bronze_end_date(c: Column | str) -> Column:
    """Bronze ``loppkuupaev``: 9999-12-31 when open, the date, else 1900-01-01."""
    return (
        F.when(is_open_end(c), F.lit(OPEN_DATE))
        .otherwise(F.coalesce(parse_date_text(end_text(c)), F.lit(UNKNOWN_DATE)))
    )


def end_kind(c: Column | str) -> Column:
    """``open``, ``dated`` or ``unknown`` for an end-date text."""
    return (
        F.when(is_open_end(c), F.lit("open"))
        .when(parse_date_text(end_text(c)).isNotNull(), F.lit("dated"))
        .otherwise(F.lit("unknown"))
    )


def dated_end(c: Column | str) -> Column:
    """The end date of a dated end text; NULL for open and unknown ends."""
    return F.when(~is_open_end(c), parse_date_text(end_text(c)))


def month_end_on_or_after(d: Column) -> Column:
    """The first month end on or after ``d``."""
    return F.last_day(d)


def month_end_on_or_before(d: Column) -> Column:
    """The last month end on or before ``d``."""
    return F.when(F.last_day(d) == d, d).otherwise(F.last_day(F.add_months(d, -1)))
