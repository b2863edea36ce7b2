"""Built-in Spark column expressions for parsing and deriving profile values.

Everything here stays inside the JVM (no Python UDFs), so the expressions take
part in whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date on which ages are measured unless a job is told otherwise.
AS_OF_DEFAULT = dt.date(2019, 9, 29)

# Days in the year used for ages: whole years are elapsed days / 365.25.
DAYS_PER_YEAR = 365.25

_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, in any session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days)


def utc_hour(c) -> Column:
    """The start of a timestamp's UTC hour, in any session time zone."""
    hours = F.floor(F.unix_micros(_col(c)) / F.lit(3_600_000_000)).cast("bigint")
    return F.timestamp_micros(hours * F.lit(3_600_000_000))


def parse_id(c) -> Column:
    """A base-10 integer once surrounding spaces are trimmed, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def is_blank(c) -> Column:
    """True for an empty line or one of nothing but white space."""
    return _col(c).rlike(r"^\s*$")


def strip_trailing(c, sep: str) -> Column:
    """Remove every trailing occurrence of the one-character separator ``sep``."""
    return F.regexp_replace(_col(c), "[" + sep + "]+$", "")


def trim_ws(c) -> Column:
    """Trim all white space (not only spaces) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_dob(c) -> Column:
    """month/day/year with one or two digits for month and day; bad dates give NULL."""
    s = _col(c)
    return F.when(s.rlike(_DATE), F.try_to_date(s, "M/d/yyyy"))


def month_ignored(dob) -> Column:
    """The same day of January of the same year (a birth month read as minutes)."""
    d = _col(dob)
    return F.make_date(F.year(d), F.lit(1), F.dayofmonth(d))


def age_years(dob, as_of) -> Column:
    """Whole years between ``dob`` and ``as_of``: floor(days / 365.25)."""
    as_of_col = F.lit(as_of) if isinstance(as_of, (dt.date, str)) else as_of
    if isinstance(as_of, str):
        as_of_col = F.to_date(F.lit(as_of))
    days = F.datediff(as_of_col, _col(dob))
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("bigint")


def label(name, state) -> Column:
    """``name:state`` exactly as stored."""
    return F.concat(_col(name), F.lit(":"), _col(state))


def address(street, city, state) -> Column:
    """``street,city,state`` exactly as stored."""
    return F.concat_ws(",", _col(street), _col(city), _col(state))


def canonical_pair(a, b) -> tuple[Column, Column]:
    """The smaller id first, so both directions of a pair share one key."""
    return F.least(_col(a), _col(b)), F.greatest(_col(a), _col(b))
