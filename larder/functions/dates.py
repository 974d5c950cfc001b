"""UTC days, Sunday weeks and whole-second differences."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def week_start_sunday(d) -> Column:
    """The Sunday on or before a date (``dayofweek`` is 1 on Sunday)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def whole_weeks_between(end, start) -> Column:
    """Whole weeks from ``start`` to ``end``; exact for week-aligned dates, can be negative."""
    return (F.datediff(_col(end), _col(start)) / 7).cast("int")


def whole_seconds_between(start, end) -> Column:
    """Second boundaries crossed: both ends truncated to the second, then subtracted.

    10:00:00.9 to 10:00:01.1 gives 1.
    """
    return F.unix_seconds(F.date_trunc("second", _col(end))) - F.unix_seconds(
        F.date_trunc("second", _col(start)))


def seconds_between(start, end) -> Column:
    """Exact difference in seconds, with fractions, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def end_of_day(d) -> Column:
    """Midnight UTC following a date, as a timestamp: the moment a day is judged at."""
    return F.to_timestamp(F.date_add(_col(d), 1))
