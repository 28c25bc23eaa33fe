"""UTC date and time arithmetic, independent of the session and system time zones."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def utc_day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * _DAY_SECONDS))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(_DAY_SECONDS)) / _HOUR_SECONDS).cast(
        "int"
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor(micros_between(start, end) / 1_000)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(timedelta(hours=1))
