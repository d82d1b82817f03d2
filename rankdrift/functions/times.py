"""Timestamp and UTC date helpers. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from rankdrift.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def time_bucket(instant: ColumnOrName, seconds: int) -> Column:
    """Return a timestamp's bucket index, for buckets of width ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date. ``to_date`` would use the session time zone."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_time_of_day(instant: ColumnOrName) -> Column:
    """The UTC clock time as text, like 07:05:09.000000."""
    micros_of_day = pmod(unix_micros(instant), SECONDS_PER_DAY * MICROS_PER_SECOND)
    # Spark formats in the session time zone, so anchor the time to a date with no DST transition.
    local_ts = timestamp_add(
        "MICROSECOND", micros_of_day, lit("2015-01-15").cast("timestamp")
    )
    return date_format(local_ts, "HH:mm:ss.SSSSSS")


def subtract_duration(instant: ColumnOrName, duration: timedelta) -> Column:
    """Subtract a fixed duration. A day interval would follow DST in the session time zone."""
    return timestamp_micros(
        unix_micros(instant) - duration // timedelta(microseconds=1)
    )


def start_of_day(day: date) -> Column:
    """Return midnight UTC as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time(), timezone.utc))


def in_date_range(instant: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Return whether a timestamp is in an inclusive UTC date range. Allows predicate pushdown."""
    instant = as_column(instant)
    end = last_day + timedelta(days=1)
    return (instant >= start_of_day(first_day)) & (instant < start_of_day(end))


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; return null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds (possibly doubles) to a timestamp; null if NaN or out of range."""
    millis = as_column(millis)
    lower, upper = (bound * 1000 for bound in _EPOCH_RANGE)
    return timestamp_millis(when(millis.between(lower, upper), millis).cast("bigint"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset; return null for anything else."""
    text = as_column(text)
    with_seconds = regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    instant = translate(with_seconds, ",", ".").try_cast("timestamp")
    return when(text.rlike(ISO_INSTANT_PATTERN), instant)


def expand_dates(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Expand each date ``before`` days back and ``after`` days ahead, then deduplicate and sort."""
    offsets = [timedelta(days=offset) for offset in range(-before, after + 1)]
    return sorted({day + offset for day in days for offset in offsets})
