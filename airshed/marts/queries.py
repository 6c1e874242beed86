"""Entry points that build each mart from a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.dimensions.updates import apply_changes
from airshed.functions.readings import is_valid
from airshed.marts import daily
from airshed.marts.dates import DATES
from airshed.marts.fact import measurement_fact, relabelling_effect
from airshed.marts.units import HARMONISED, standard_factors
from airshed.operators.local_time import localise_readings
from airshed.plans.dimensions import prepare_load
from airshed.plans.ingest import merge_deliveries
from airshed.plans.publish import rebuild_date_dimension
from airshed.plans.setup import DAILY_VIEW, create_sandbox
from airshed.plans.transform import (
    harmonise,
    rebuild_daily,
    rebuild_fact,
    refresh_marts,
    relabel_fact,
    transform,
)
from airshed.sources.folder import TableFolder
from airshed.tables import (
    DAILY,
    FACT,
    LOCATIONS,
    PARAMETERS,
    READINGS,
    SENSOR_UPDATES,
    SENSORS,
)

TODAY = date(2026, 1, 3)


def fact_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table: staged readings with their pollutant and location."""
    warehouse = create_sandbox(TableFolder(spark, data_dir), link=[READINGS, SENSORS])
    rebuild_fact(warehouse)
    return warehouse.read(FACT)


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null, unflagged fact rows that feed the daily statistics."""
    data = TableFolder(spark, data_dir)
    return measurement_fact(data.readings, data.sensors).filter(is_valid())


def attach_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with their location's time zone, local date and local hour."""
    data = TableFolder(spark, data_dir)
    local_readings = localise_readings(data.readings, data.sensors, data.locations)
    return local_readings.select(*FACT.columns, "timezone", "local_date", "local_hour")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily min, max and mean per series directly from the staged readings."""
    data = TableFolder(spark, data_dir)
    return daily.daily_stats(
        localise_readings(data.readings, data.sensors, data.locations)
    )


def transform_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job to rebuild the fact and daily tables, and return the daily table."""
    warehouse = create_sandbox(
        TableFolder(spark, data_dir), link=[READINGS, SENSORS, LOCATIONS]
    )
    transform(warehouse)
    return warehouse.read(DAILY)


def daily_stats_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table and return its dashboard view, with display names and units."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[LOCATIONS, PARAMETERS])
    rebuild_daily(
        warehouse, localise_readings(data.readings, data.sensors, data.locations)
    )
    return warehouse.view(DAILY_VIEW)


def transform_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the transform's control totals: all fact rows, and valid readings for ``today``."""
    data = TableFolder(spark, data_dir)
    return daily.control_totals(data.readings, data.sensors, data.locations, today)


def daily_extreme_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each local day's min and max with the times at which they occurred."""
    data = TableFolder(spark, data_dir)
    return daily.daily_extreme_times(
        localise_readings(data.readings, data.sensors, data.locations)
    )


def upsert_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, refresh only the affected days and return the changed daily rows."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS, LOCATIONS], copy=[READINGS])
    transform(warehouse)
    return refresh_marts(warehouse, merge_deliveries(warehouse, data.deliveries))


def relabel_moved_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending sensor updates to the fact table and return their impact per series."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[READINGS, SENSORS, LOCATIONS, PARAMETERS])
    rebuild_fact(warehouse)
    load = prepare_load(warehouse, SENSOR_UPDATES, data.read(SENSOR_UPDATES))
    updated_sensors = apply_changes(SENSORS, data.sensors, load.changes)
    relabel_fact(warehouse, updated_sensors)
    return relabelling_effect(data.readings, data.sensors, updated_sensors)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension for the full date range of the readings."""
    warehouse = create_sandbox(TableFolder(spark, data_dir), link=[READINGS])
    rebuild_date_dimension(warehouse)
    return warehouse.read(DATES)


def harmonise_units(
    spark: SparkSession, data_dir: str, factors: DataFrame | None = None
) -> DataFrame:
    """Store and return readings in their pollutant's default unit, alongside the source values."""
    warehouse = create_sandbox(
        TableFolder(spark, data_dir), link=[READINGS, SENSORS, PARAMETERS]
    )
    harmonise(warehouse, standard_factors(spark) if factors is None else factors)
    return warehouse.read(HARMONISED)
