"""Build requests for the source API."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from airshed.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    epoch_hour,
    floor_div,
    hour_bit,
    hours_between,
    format_iso_timestamp,
)
from airshed.tables import SENSORS

# The API returns one page of at most this many readings and silently drops the rest.
PAGE_LIMIT = 1_000
# Every load refetches this many days to pick up late and corrected readings.
RELOAD_DAYS = 7
# Thirty days of hourly readings fit on a page.
SLICE_DAYS = 30
# Limits the request fan-out caused by a burst of readings.
_MAX_WINDOW_SPLITS = 32


def _timestamp_literal(dt: datetime) -> Column:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone.")
    return lit(dt)


def build_requests(windows: DataFrame, base_url: str) -> DataFrame:
    """Build requests from rows of ``sensor_id``, ``datetime_from`` and ``datetime_to``."""
    url = concat(
        lit(f"{base_url.rstrip('/')}/sensors/"), "sensor_id", lit("/measurements")
    )
    window_columns = ["datetime_from", "datetime_to"]
    return windows.select(
        *(name for name in windows.columns if name not in window_columns),
        url.alias("url"),
        *window_columns,
        lit(PAGE_LIMIT).alias("page_limit"),
    )


def with_source_url(requests: DataFrame) -> DataFrame:
    """Add ``source_url``, the request URL with the window and page size as query parameters."""
    source_url = format_string(
        "%s?datetime_from=%s&datetime_to=%s&limit=%d",
        "url",
        format_iso_timestamp("datetime_from"),
        format_iso_timestamp("datetime_to"),
        "page_limit",
    )
    return requests.withColumn("source_url", source_url)


def _build_sensor_slices(
    sensors: DataFrame, start: Column, end: Column, slice_days: int
) -> DataFrame:
    """Return one row per sensor and ``slice`` of the window; the last slice may be shorter."""
    slice_hours = 24 * slice_days
    last_slice = ceil(hours_between(start, end) / slice_hours) - 1
    slice_start = add_hours(start, col("slice") * slice_hours)
    return sensors.withColumn(
        "slice", explode(sequence(lit(0), last_slice))
    ).withColumns(
        {
            "datetime_from": slice_start,
            "datetime_to": least(add_hours(slice_start, slice_hours), end),
        }
    )


def build_trailing_requests(
    sensors: DataFrame, as_of: datetime, base_url: str, days: int = RELOAD_DAYS
) -> DataFrame:
    """Build each sensor's requests for the ``days`` up to ``as_of``, one per page-sized slice."""
    if days < 1:
        raise ValueError("A load must reach at least one day back.")
    end = _timestamp_literal(as_of)
    windows = _build_sensor_slices(
        sensors.select(SENSORS.columns), add_hours(end, -24 * days), end, SLICE_DAYS
    )
    return build_requests(windows.drop("slice"), base_url)


def can_be_split() -> Column:
    """Return whether a window is longer than one second, the API's resolution for its bounds."""
    return unix_seconds("datetime_to") - unix_seconds("datetime_from") > 1


def split_windows(full_pages: DataFrame) -> DataFrame:
    """Split each window that hit the page limit into two or more subwindows that fully cover it.

    This makes no assumption about which readings the API returned. Their time span in seconds,
    ``spanned``, is only a hint for the subwindow length, so that one more pass is usually enough.
    """
    start = unix_seconds("datetime_from")
    end = unix_seconds("datetime_to")
    estimated_step = greatest(
        floor(col("spanned") * 0.8), ceil((end - start) / _MAX_WINDOW_SPLITS)
    )
    step = least(estimated_step, ceil((end - start) / 2))
    return full_pages.withColumn(
        "piece", explode(sequence(start, end - 1, step))
    ).select(
        "sensor_id",
        timestamp_seconds("piece").alias("datetime_from"),
        timestamp_seconds(least(col("piece") + step, end)).alias("datetime_to"),
    )


def find_missing_windows(
    sensors: DataFrame,
    readings: DataFrame,
    start: datetime,
    end: datetime,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Return the slices of ``[start, end)`` in which a sensor has clock hours with no readings."""
    if start >= end or any(
        bound.timestamp() % SECONDS_PER_HOUR for bound in (start, end)
    ):
        raise ValueError("A backfill runs from one full UTC hour to a later one.")
    start_ts = _timestamp_literal(start)
    end_ts = _timestamp_literal(end)
    day_index = floor_div(epoch_hour("period_from") - epoch_hour(start_ts), 24)
    covered_hours = (
        readings.filter(
            (col("period_from") >= start_ts) & (col("period_from") < end_ts)
        )
        .groupBy("sensor_id", day_index.alias("day"))
        .agg(bit_count(bit_or(hour_bit("period_from"))).alias("hours"))
        .groupBy("sensor_id", floor_div(col("day"), slice_days).alias("slice"))
        .agg(F.sum("hours").alias("hours"))
    )
    missing_hours = hours_between("datetime_from", "datetime_to") - coalesce(
        "hours", lit(0)
    )
    return (
        _build_sensor_slices(sensors.select("sensor_id"), start_ts, end_ts, slice_days)
        .join(covered_hours, ["sensor_id", "slice"], "left")
        .withColumn("missing_hours", missing_hours.cast("int"))
        .filter(col("missing_hours") > 0)
        .select("sensor_id", "datetime_from", "datetime_to", "missing_hours")
    )
