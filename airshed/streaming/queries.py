"""Queries that replay a stored log through a streaming job and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.plans.scheduled import catch_up
from airshed.plans.setup import create_sandbox
from airshed.plans.stored_report import EXCEEDANCE_REPORT
from airshed.plans.transform import transform
from airshed.sources.folder import TableFolder
from airshed.streaming import alerts, freshness, index, readings
from airshed.streaming.replay import replay_deliveries, replay_responses
from airshed.tables import (
    DAILY,
    DIMENSIONS,
    LIMITS,
    LOCATIONS,
    READINGS,
    RESPONSES,
    RUNS,
    SENSORS,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into an empty staging table and return it."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[SENSORS])
    replay_responses(readings.stage_responses, warehouse, source.read(RESPONSES))
    return warehouse.read(READINGS)


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late and corrected readings into the marts and return the daily table."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[SENSORS, LOCATIONS], copy=[READINGS])
    transform(warehouse)
    replay_deliveries(readings.revise_marts, warehouse, source.deliveries)
    return warehouse.read(DAILY).drop("computed_at")


def stream_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compliance report, updated and validated after each micro-batch of deliveries."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[RUNS, *DIMENSIONS], copy=[READINGS])
    catch_up(warehouse)
    replay_deliveries(readings.revise_report, warehouse, source.deliveries)
    return warehouse.read(EXCEEDANCE_REPORT)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert, active or withdrawn, per reading that ever exceeded an hourly limit."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[SENSORS, LIMITS])
    replay_deliveries(alerts.update_alerts, warehouse, source.deliveries)
    return warehouse.read(alerts.ALERTS)


def stream_sensor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each sensor last had newer data, its load count since, and if it is stale."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[SENSORS])
    replay_deliveries(freshness.update_freshness, warehouse, source.deliveries)
    return warehouse.read(freshness.SENSOR_STATUS)


def stream_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly index of the delivered readings, with all streamed revisions applied."""
    source = TableFolder(spark, data_dir)
    warehouse = create_sandbox(source, link=[SENSORS])
    replay_deliveries(index.revise_index, warehouse, source.deliveries)
    return warehouse.read(index.HOURLY_INDEX).drop("deciding_pollutant")
