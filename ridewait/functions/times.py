"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` apply the session time zone and shift
timestamps that fall in a daylight-saving gap. These functions count from 1970-01-01 00:00:00
wall-clock time instead, so their results are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MINUTES_PER_DAY = DAY // MINUTE
HOURS_PER_DAY = DAY // HOUR

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_instant(ts: Column | str) -> Column:
    """Interpret ``ts`` as UTC and convert it to ``timestamp_ltz``, which watermarks require.

    Given a pattern, Spark converts between the two timestamp types without applying a time zone.
    """
    return F.to_timestamp_ltz(ts, F.lit(TIME_PATTERN))


def as_wall_clock(instant: Column | str) -> Column:
    """Convert an instant to ``timestamp_ntz``; the inverse of :func:`as_instant`."""
    return F.to_timestamp_ntz(instant, F.lit(TIME_PATTERN))


def epoch_micros(ts: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.unix_micros(as_instant(ts))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute integer floor division, exact over the full ``bigint`` range."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def period_index(ts: Column | str, period: int) -> Column:
    """Return the number of whole ``period``-second intervals from the epoch to ``ts``."""
    return floor_div(epoch_micros(ts), period * MICROS_PER_SECOND)


def period_start(index: Column, period: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return as_wall_clock(F.timestamp_seconds(index.cast("bigint") * period))


def epoch_seconds(ts: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return period_index(ts, SECOND)


def floor_time(ts: Column | str, period: int) -> Column:
    """Truncate ``ts`` to the start of its ``period``-second interval."""
    micros = epoch_micros(ts)
    remainder = F.pmod(micros, F.lit(period * MICROS_PER_SECOND))
    return as_wall_clock(F.timestamp_micros(micros - remainder))


def shift_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Truncate ``ts`` to the second and add a whole number of seconds."""
    return period_start(epoch_seconds(ts) + seconds, SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def validate_period(period: int) -> int:
    """Return ``period`` if it is positive and evenly divides a day, else raise ``ValueError``."""
    if period <= 0 or DAY % period:
        raise ValueError(
            f"the period must be a positive divisor of {DAY} seconds, not {period}"
        )
    return period


def time_bucket(ts: Column | str, period: Column | int = MINUTE) -> Column:
    """Return the number of whole periods since midnight, ignoring the date."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(DAY)) / period).cast("int")


def wrap_bucket(bucket: Column, bucket_count: Column | int) -> Column:
    """Wrap a bucket index modulo ``bucket_count``, so that -1 maps to the last bucket."""
    return F.pmod(bucket, F.lit(bucket_count)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """Return the hour of day, 0 to 23."""
    return time_bucket(ts, HOUR)


def date_of(ts: Column | str) -> Column:
    """Return the calendar date."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def day_of_week(ts: Column | str) -> Column:
    """Return the ISO day of week, 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(ts)) + 1
