"""Splitting of each sensor's readings into task-sized time slices, at any reporting frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    unix_micros,
    when,
)

from airshed.functions.clock import MICROS_PER_HOUR
from airshed.operators.joins import broadcast_if_small
from airshed.sources.scratch import materialize

ROWS_PER_SLICE = 200_000


def with_time_slice(
    readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``slice``, a number that is non-decreasing in ``period_from`` for each sensor.

    A slice is normally a UTC day. If a sensor has more than ``rows_per_slice`` readings in a day,
    their time range is split into enough equal-width intervals to meet that size on average.
    """
    micros = unix_micros("period_from")
    sliced_by_day = readings.withColumn(
        "slice", micros - pmod(micros, 24 * MICROS_PER_HOUR)
    )
    width = ceil(
        (F.max(micros) - F.min(micros) + 1) / ceil(count("*") / rows_per_slice)
    )
    oversized_slices = materialize(
        sliced_by_day.groupBy("sensor_id", "slice")
        .agg(when(count("*") > rows_per_slice, width).alias("_width"))
        .dropna(subset="_width")
    )
    subslice_index = call_function("div", micros - col("slice"), col("_width"))
    return (
        sliced_by_day.join(
            broadcast_if_small(oversized_slices), ["sensor_id", "slice"], "left"
        )
        .withColumn("slice", col("slice") + coalesce(subslice_index, lit(0)))
        .drop("_width")
    )
