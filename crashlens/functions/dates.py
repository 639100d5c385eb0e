"""Parsing of the feed's date and time-of-day text.

All functions map a Column to a Column and stay inside Spark's JVM expressions
(no Python per row).  Text that does not match the expected form gives null
instead of failing, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions._util import col_of

# Whole-text H:mm: hour 0-23 in one or two digits, minute in exactly two.
_TIME_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
# Whole-text month/day/year with one- or two-digit month and day and a two- or
# four-digit year.
_DATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"


def hour_of_day(c) -> Column:
    """Hour (int) of an ``H:mm`` time text; null for anything else.

    ``'9:05'`` and ``'09:05'`` give 9; ``'24:00'``, ``'9:5'``, ``'9:05:30'``,
    padded text and ``'Unspecified'`` give null.
    """
    c = col_of(c)
    return F.when(c.rlike(_TIME_RE), F.regexp_extract(c, _TIME_RE, 1).cast("int"))


def parse_crash_date(c) -> Column:
    """Date of a month/day/year text; null unless it is a real calendar date.

    Month and day have one or two digits; the year has four digits, or two
    digits meaning 20yy.  ``'02/30/2021'``, ``'2021-09-12'`` and
    ``'Unspecified'`` give null.
    """
    c = col_of(c)
    month = F.regexp_extract(c, _DATE_RE, 1)
    day = F.regexp_extract(c, _DATE_RE, 2)
    year = F.regexp_extract(c, _DATE_RE, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.concat_ws("-", year4, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(_DATE_RE), F.try_to_date(iso, "yyyy-MM-dd"))


def weekday_name(d) -> Column:
    """Full English day name ('Sunday' ... 'Saturday') of a date column."""
    return F.date_format(col_of(d), "EEEE")


def weekday_order(d) -> Column:
    """1 for Sunday through 7 for Saturday; null for a null date."""
    return F.dayofweek(col_of(d))


def year_of(d) -> Column:
    """Calendar year (int) of a date column."""
    return F.year(col_of(d))
