"""Dimension jobs. Loads run on a sandbox copy of the dimensions in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed import tables
from airshed.dimensions.audit import audit_dimensions
from airshed.dimensions.updates import rule_overview, with_load_action
from airshed.plans import dimensions
from airshed.plans.setup import create_sandbox
from airshed.quality.constraints import FOREIGN_KEYS
from airshed.sources.folder import TableFolder
from airshed.tables import Table


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all four update tables and return the load counts for each dimension."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, copy=tables.DIMENSIONS)
    return dimensions.summarize_dimension_loads(
        warehouse, dimensions.load_dimensions(warehouse, data.updates)
    )


def _load_dimension(
    data: TableFolder, update_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Apply one update table and return the updated dimension and its changed rows."""
    dimension = dimensions.DIMENSION_BY_UPDATE_TABLE[update_table]
    warehouse = create_sandbox(
        data, link=FOREIGN_KEYS.get(update_table, ()), copy=[dimension]
    )
    (load,) = dimensions.load_dimensions(
        warehouse, {update_table: data.read(update_table)}
    )
    return warehouse.read(dimension), load.changes


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert location updates and return all locations, marked inserted, changed or kept."""
    stored, changes = _load_dimension(
        TableFolder(spark, data_dir), tables.LOCATION_UPDATES
    )
    return with_load_action(tables.LOCATIONS, stored, changes)


def upsert_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pollutant updates and return all pollutants, marked inserted, changed or kept."""
    stored, changes = _load_dimension(
        TableFolder(spark, data_dir), tables.PARAMETER_UPDATES
    )
    return with_load_action(tables.PARAMETERS, stored, changes)


def upsert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates that reference a known location and pollutant, and return all sensors."""
    stored, changes = _load_dimension(
        TableFolder(spark, data_dir), tables.SENSOR_UPDATES
    )
    return with_load_action(tables.SENSORS, stored, changes)


def insert_new_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the limit rules that do not exist yet and return one row per stored rule."""
    return rule_overview(
        *_load_dimension(TableFolder(spark, data_dir), tables.LIMIT_UPDATES)
    )


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data entry errors in the dimensions and the number of readings each affects."""
    data = TableFolder(spark, data_dir)
    return audit_dimensions(
        data.readings, data.sensors, data.locations, data.parameters, data.limits
    )
