"""Aggregation of readings per series, where a series is one pollutant at one location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airshed.functions.clock import utc_date
from airshed.functions.measures import (
    Measure,
    Measures,
    merge_aggregates,
    measured,
    sum_and_count,
)
from airshed.operators.joins import join_lookup

SERIES = ["location_id", "parameter_name"]


def sensor_labels(sensors: DataFrame) -> DataFrame:
    """Return each sensor's location and pollutant."""
    return sensors.select("sensor_id", *SERIES)


def label_readings(
    readings: DataFrame, sensors: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add each reading's location and pollutant. Readings from unknown sensors are dropped."""
    return join_lookup(
        readings, sensor_labels(sensors), "sensor_id", spread_by=spread_by
    )


def with_series(per_sensor: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add location and pollutant to rows already aggregated per sensor, which have no hot keys."""
    return per_sensor.join(sensor_labels(sensors), "sensor_id")


def aggregate_readings(
    readings: DataFrame,
    sensors: DataFrame,
    measures: Measures,
    by: Sequence[str] = tuple(SERIES),
    **buckets: Column,
) -> DataFrame:
    """Compute ``measures`` for known sensors, grouped by the series columns ``by`` and ``buckets``.

    Readings are pre-aggregated per sensor before the join, so raw readings are never shuffled and
    high-frequency sensors do not skew the join.
    """
    bucket_cols = [bucket.alias(name) for name, bucket in buckets.items()]
    per_sensor = readings.groupBy("sensor_id", *bucket_cols).agg(*measured(measures))
    return (
        with_series(per_sensor, sensors)
        .groupBy(*by, *buckets)
        .agg(*merge_aggregates(measures))
    )


def daily_totals(
    readings: DataFrame, sensors: DataFrame, **extra_measures: Measure
) -> DataFrame:
    """Return the ``total`` and count ``n`` of values per series and UTC ``day`` with readings."""
    measures = {**sum_and_count(col("value")), **extra_measures}
    return aggregate_readings(readings, sensors, measures, day=utc_date("period_from"))
