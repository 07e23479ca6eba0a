"""Calendar labels and time conversions as Spark column expressions.

Labels are computed from epoch microseconds, so they are UTC whatever the
session time zone is, and they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_DAY_MICROS = DAY_SECONDS * 1_000_000

# Days of the years 1 to 9999, counted from 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896

DAY_PATTERN = "yyyy-MM-dd"
MONTH_PATTERN = "yyyy-MM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant (``TimestampType``) as a ``DATE``."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))


def day_label(ts: str | Column) -> Column:
    """UTC day of an instant as ``yyyy-MM-dd`` text; null stays null.

    The year is the calendar year: 2013-12-29 stays 2013-12-29.
    """
    return F.date_format(utc_date(ts), DAY_PATTERN)


def utc_day_number(ts: str | Column) -> Column:
    """UTC calendar day of an instant as days since 1970-01-01 (``INT``).

    A fixed-width day key: grouping and ``min`` on it stay in hash
    aggregation, where a text label would fall back to sorting.
    """
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_MICROS)).cast("int")


def day_number_label(days: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a day number; null stays null."""
    return F.date_format(F.date_from_unix_date(_col(days).cast("int")), DAY_PATTERN)


def month_label(ts: str | Column) -> Column:
    """UTC calendar month of an instant as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), MONTH_PATTERN)


def week_start_of_label(label: str | Column) -> Column:
    """The Monday on or before a ``yyyy-MM-dd`` day, as ``yyyy-MM-dd``; null stays null."""
    d = F.to_date(_col(label), DAY_PATTERN)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back.
    back = (F.dayofweek(d) + F.lit(5)) % F.lit(7)
    return F.date_format(F.date_sub(d, back), DAY_PATTERN)


def calendar_day(seconds: str | Column) -> Column:
    """UTC day number of epoch seconds; null beyond the calendar, as for times in microseconds."""
    days = F.floor(_col(seconds) / F.lit(DAY_SECONDS))
    return F.when(days.between(F.lit(_FIRST_DAY), F.lit(_LAST_DAY)), days).cast("int")


def epoch_seconds_label(seconds: str | Column) -> Column:
    """UTC day of epoch seconds as ``yyyy-MM-dd`` text; null beyond the calendar."""
    return F.date_format(F.date_from_unix_date(calendar_day(seconds)), DAY_PATTERN)


def month_number(date: Column) -> Column:
    """Months since the year 0 of a ``DATE``, so that the next month is one more."""
    return F.year(date) * F.lit(12) + F.month(date) - F.lit(1)


def month_number_label(months: str | Column) -> Column:
    """``yyyy-MM`` text of a month number; null stays null."""
    number = _col(months)
    text = F.format_string("%04d-%02d", F.floor(number / F.lit(12)).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"))
    return F.when(number.isNotNull(), text)


def ntz_to_instant(ntz: str | Column) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall clock as a UTC instant, zone-independently."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), _col(ntz))
    return F.timestamp_micros(micros)


def floor_epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of an instant, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")


_WEEK_YEAR = re.compile(r"Y")
_QUOTED = re.compile(r"'[^']*'")


def check_pattern(pattern: str) -> str:
    """Reject date patterns that silently give wrong calendar labels.

    ``Y`` is the week-based year (2014-12-28 would print as 2015) and ``D`` is
    the day of the year; both are common typos for ``y`` and ``d``.
    """
    bare = _QUOTED.sub("", pattern)
    if _WEEK_YEAR.search(bare):
        raise ValueError(f"date pattern {pattern!r} uses 'Y' (week-based year); use 'y' for the calendar year")
    if "D" in bare:
        raise ValueError(f"date pattern {pattern!r} uses 'D' (day of year); use 'd' for the day of the month")
    return pattern


def relabel(label: str | Column, pattern: str) -> Column:
    """Rewrite a ``yyyy-MM-dd`` label with another pattern; null stays null."""
    return F.date_format(F.to_date(_col(label), DAY_PATTERN), check_pattern(pattern))


def label_to_epoch_seconds(label: str | Column) -> Column:
    """Epoch seconds of midnight UTC of a ``yyyy-MM-dd`` label."""
    return (F.unix_date(F.to_date(_col(label), DAY_PATTERN)).cast("long") * F.lit(DAY_SECONDS)).cast("long")
