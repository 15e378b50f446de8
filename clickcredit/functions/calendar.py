"""Calendar labels the reports print.

All of them work on zoneless dates, so no session time zone can move a visit
to another day. Names are English and right-padded with spaces to nine
characters, the width of the longest weekday (Wednesday) and month (September),
as in the dashboard's fixed-width text columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def to_day(ts: Column) -> Column:
    """The calendar date of a zoneless timestamp (the time of day dropped)."""
    return ts.cast("date")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def date_text(day: Column) -> Column:
    """ISO date text, ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def weekday_name(day: Column) -> Column:
    """English weekday name, padded to nine characters."""
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_name(day: Column) -> Column:
    """English month name, padded to nine characters."""
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")


def weekday_number_sunday_first(day: Column) -> Column:
    """Weekday as text, '1' for Sunday to '7' for Saturday."""
    return F.dayofweek(day).cast("string")


def iso_weekday(day: Column) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + F.lit(1)).cast("int")


def whole_days_since_day(day: Column, ts: Column) -> Column:
    """Whole days from midnight of ``day`` to ``ts``, rounded down.

    Equal to the difference of the two calendar dates, because midnight of
    ``day`` is the start of a day.
    """
    return F.datediff(to_day(ts), day)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, independent of time zones."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), ts)


def period_of(ts: Column, seconds: int) -> Column:
    """Number of the period of ``seconds`` that a zoneless timestamp falls into, rising with time."""
    micros, length = micros_since_epoch(ts), F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, length)) / length).cast("long")
