"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, using buckets of ``seconds`` counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Adding an interval would count days in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def ntz_to_utc(timestamp_ntz: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ value as UTC. A cast would use the session time zone."""
    return F.timestamp_micros(
        F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp_ntz
        )
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return month_start(utc_date(timestamp))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")
