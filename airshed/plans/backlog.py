"""Backlog of weeks for which the marts and the stored report may lag behind the staging table.

Jobs record pending changes before applying them (write-ahead), so the backlog stays correct after
any interruption. It is only maintained in warehouses that have had an incremental refresh.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airshed.marts.fact import find_changed_sensors
from airshed.operators.joins import join_lookup
from airshed.sources.warehouse import Warehouse
from airshed.tables import LIMITS, LOCATIONS, READINGS, SENSORS, STAGING, Table

# A null ``monday`` marks all weeks as stale.
BACKLOG = Table(
    STAGING, "backlog", {"monday": "date"}, key=("monday",), optional=("monday",)
)


def enqueue_reading_weeks(warehouse: Warehouse, readings: DataFrame) -> None:
    """Enqueue the weeks of readings that are about to be merged or relabelled."""
    if warehouse.holds(BACKLOG):
        warehouse.add_missing(
            BACKLOG, readings.select(READINGS.week().alias("monday")).distinct()
        )


def enqueue_full_refresh(warehouse: Warehouse) -> None:
    """Mark all weeks as stale, for a change that affects the whole history."""
    if warehouse.holds(BACKLOG):
        warehouse.add_missing(BACKLOG, warehouse.spark.range(1))


def _find_affected_sensors(
    warehouse: Warehouse, dimension: Table, changes: DataFrame
) -> DataFrame:
    """Return the sensors whose series or location time zone is about to change."""
    sensors = warehouse.read(SENSORS)
    if dimension is SENSORS:
        return find_changed_sensors(sensors, changes)
    timezone_changes = changes.join(
        warehouse.read(LOCATIONS), ["location_id", "timezone"], "left_anti"
    )
    return sensors.join(timezone_changes, "location_id", "left_semi").select(
        "sensor_id"
    )


def record_pending_dimension_changes(
    warehouse: Warehouse, dimension: Table, changes: DataFrame
) -> None:
    """Enqueue the weeks affected by rows that are about to be written to a dimension.

    New stations and name changes do not trigger any reprocessing.
    """
    if dimension is LIMITS:
        enqueue_full_refresh(warehouse)
    elif dimension in (SENSORS, LOCATIONS) and warehouse.holds(BACKLOG):
        affected_sensors = _find_affected_sensors(warehouse, dimension, changes)
        readings = warehouse.read(READINGS)
        enqueue_reading_weeks(
            warehouse, join_lookup(readings, affected_sensors, "sensor_id", "left_semi")
        )


def get_stale_weeks(warehouse: Warehouse) -> list[date] | None:
    """Return the weeks in the backlog, or ``None`` if a full refresh is required."""
    if not warehouse.holds(BACKLOG):
        return None
    weeks = [row.monday for row in warehouse.read(BACKLOG).collect()]
    return None if None in weeks else sorted(weeks)
