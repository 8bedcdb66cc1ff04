"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from reelpulse.functions.columns import ColumnOrName, to_column, floor_div

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def slot_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp for a bucket index computed by :func:`slot`."""
    return timestamp_micros(to_column(index).cast("long") * to_micros(duration))


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned time bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(MILLISECOND))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(slot(timestamp, HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def parse_clock_text(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; return null for any other format or invalid times."""
    text = to_column(text)
    return when(
        text.rlike(_DATETIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ISO 8601 with an explicit time zone; return null for other formats or invalid times."""
    text = to_column(text)
    with_seconds = when(
        text.rlike(rf"{_ISO_MINUTE_PATTERN}:\d\d(\.\d+)?{_TIMEZONE_PATTERN}"), text
    ).when(
        text.rlike(_ISO_MINUTE_PATTERN + _TIMEZONE_PATTERN),
        regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00"),
    )
    return with_seconds.try_cast("timestamp")
