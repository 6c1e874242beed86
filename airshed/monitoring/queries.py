"""Entry points that compute the monitoring reports from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.marts.fact import measurement_fact
from airshed.monitoring import agreement, feed
from airshed.sources.folder import TableFolder


def colocated_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's bias relative to co-located sensors that measure the same pollutant."""
    tables = TableFolder(spark, data_dir)
    return agreement.colocated_bias(tables.readings, tables.sensors)


def particle_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often PM2.5 exceeds PM10 at each location, which is physically impossible."""
    tables = TableFolder(spark, data_dir)
    return agreement.particle_inversions(
        measurement_fact(tables.readings, tables.sensors)
    )


def empty_run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of three or more consecutive loads that added no new data."""
    tables = TableFolder(spark, data_dir)
    return feed.empty_run_streaks(tables.runs, tables.readings)


def source_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag until readings first arrive, per location and month."""
    tables = TableFolder(spark, data_dir)
    return feed.source_lag(tables.readings, tables.runs, tables.sensors)


def last_good_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last known good reading, the dashboard's fallback while loads fail."""
    tables = TableFolder(spark, data_dir)
    return feed.last_good_readings(tables.readings, tables.sensors, tables.runs)
