"""UTC timestamp arithmetic. All functions use epoch offsets, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    lpad,
    pmod,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Record timestamp format: second precision, with optional fractional seconds and an optional UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?(?:[+-]\d\d:\d\d)?\z"
)
_WHOLE_SECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss")
_MICROSECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def shift(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return floor(
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_hour_partition(timestamp: Column | str) -> Column:
    """Return the UTC hour partition value for ``timestamp``, such as '2024-03-01T09', or 'none' for null."""
    hour = lpad(hour_of_day(timestamp).cast("string"), 2, "0")
    return coalesce(
        concat(utc_date(timestamp).cast("string"), lit("T"), hour), lit("none")
    )


def parse_time(text: Column) -> Column:
    """Parse a record timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    has_offset = substring(text, -len("+00:00"), 1).isin("+", "-")
    text_with_zone = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp_ltz")
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a record timestamp in UTC, with six fractional digits unless the fraction is zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    text = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
    return when(
        length(text) > _WHOLE_SECONDS_WIDTH, rpad(text, _MICROSECONDS_WIDTH, "0")
    ).otherwise(text)
