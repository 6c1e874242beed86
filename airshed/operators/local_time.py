"""Conversion of reading timestamps to the local date and hour of their location.

Spark re-parses a time zone column for every row, which costs several times as much as the rest of
an aggregation. UTC offsets are therefore joined from a lookup table keyed by time zone and week,
and only readings in a week with an offset change, such as DST, are converted row by row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    from_utc_timestamp,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from airshed.functions.clock import SECONDS_PER_DAY, hour_of_day, utc_date
from airshed.functions.zones import is_known_zone
from airshed.operators.joins import join_lookup

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# Range of the offset lookup, in weeks since the Unix epoch. Readings outside it fall back to the
# slower per-row conversion.
FIRST_WEEK, LAST_WEEK = (
    int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()) // SECONDS_PER_WEEK
    for year in (2015, 2037)
)


def _utc_offset_at(timestamp: Column) -> Column:
    local_timestamp = from_utc_timestamp(timestamp, col("timezone"))
    return unix_seconds(local_timestamp) - unix_seconds(timestamp)


def _get_stable_weekly_offsets(timezones: DataFrame) -> DataFrame:
    """Return the UTC offset per time zone and week, or null for weeks in which it changes."""
    week = col("_week")
    start_offset, end_offset = (
        _utc_offset_at(timestamp_seconds(bound * SECONDS_PER_WEEK))
        for bound in (week, week + 1)
    )
    weeks = sequence(lit(FIRST_WEEK).cast("bigint"), lit(LAST_WEEK).cast("bigint"))
    return (
        timezones.select("timezone")
        .distinct()
        .withColumn("_week", explode(weeks))
        .withColumn("_offset", when(start_offset == end_offset, start_offset))
    )


def _get_valid_timezones(locations: DataFrame) -> DataFrame:
    return locations.filter(is_known_zone()).select("location_id", "timezone")


def _with_local_time(df: DataFrame, timezones: DataFrame) -> DataFrame:
    # Safe to broadcast: at most 600 IANA time zones times 1,150 weeks, regardless of data volume.
    offsets = broadcast(_get_stable_weekly_offsets(timezones))
    epoch_seconds = unix_seconds("period_from")
    offset = coalesce("_offset", _utc_offset_at(col("period_from")))
    return (
        df.withColumn("_week", floor(epoch_seconds / SECONDS_PER_WEEK))
        .join(offsets, ["timezone", "_week"], "left")
        .withColumn("_clock", timestamp_seconds(epoch_seconds + offset))
        .select(
            *df.columns,
            utc_date("_clock").alias("local_date"),
            hour_of_day("_clock").alias("local_hour"),
        )
    )


def localise_fact(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``timezone``, ``local_date`` and ``local_hour`` for each row's ``period_from``.

    Rows whose location is unknown or has no valid time zone are dropped.
    """
    timezones = _get_valid_timezones(locations)
    return _with_local_time(join_lookup(fact, timezones, "location_id"), timezones)


def localise_readings(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame
) -> DataFrame:
    """Like ``localise_fact``, but for staged readings; the same join adds the sensor columns."""
    timezones = _get_valid_timezones(locations)
    sensors_with_timezone = sensors.join(timezones, "location_id")
    return _with_local_time(
        join_lookup(readings, sensors_with_timezone, "sensor_id"), timezones
    )
