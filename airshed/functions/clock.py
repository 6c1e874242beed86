"""UTC calendar arithmetic.

Everything is computed from the epoch, so no result depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the whole ``bigint`` range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to ``timestamp``, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def hour_bit(timestamp: Column | str) -> Column:
    """Return a 24-bit mask for the UTC hour. ``bit_or`` over a day gives its distinct hours."""
    return call_function("shiftleft", lit(1), hour_of_day(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year."""
    return year(utc_date(timestamp))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + lit(hours) * MICROS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 with second precision, e.g. ``2026-01-05T12:00:00Z``."""
    second_of_hour = pmod(unix_seconds(timestamp), lit(SECONDS_PER_HOUR))
    return format_string(
        "%sT%02d:%02d:%02dZ",
        utc_date(timestamp).cast("string"),
        hour_of_day(timestamp),
        floor_div(second_of_hour, 60),
        second_of_hour % 60,
    )
