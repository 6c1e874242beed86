"""Dashboard queries, each computed from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.compliance.exceedances import build_report, verdicts
from airshed.dashboard import figures, index
from airshed.marts.fact import measurement_fact
from airshed.operators.local_time import localise_readings
from airshed.plans.publish import rebuild_monthly_summary
from airshed.plans.setup import create_sandbox
from airshed.sources.folder import TableFolder
from airshed.tables import LOCATIONS, READINGS, SENSORS


def measurement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: measurement count, mean value and time range."""
    tables = TableFolder(spark, data_dir)
    return figures.measurement_kpis(tables.readings, tables.sensors)


def exceedance_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of limit exceedances, overall and by averaging period."""
    tables = TableFolder(spark, data_dir)
    compliance_verdicts = verdicts(tables.readings, tables.sensors, tables.limits)
    report = build_report(compliance_verdicts, tables.locations, tables.parameters)
    return figures.exceedance_total(report)


def pollutant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's mean concentration by day, week and month."""
    tables = TableFolder(spark, data_dir)
    return figures.pollutant_trend(tables.readings, tables.sensors)


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their mean concentration of each pollutant."""
    tables = TableFolder(spark, data_dir)
    return figures.city_comparison(tables.readings, tables.sensors, tables.locations)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean nitrogen dioxide, an indicator of traffic, per location and local hour."""
    tables = TableFolder(spark, data_dir)
    local_readings = localise_readings(
        tables.readings, tables.sensors, tables.locations
    )
    return figures.intraday_profile(local_readings, tables.locations)


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily mean and daily range per series and season."""
    tables = TableFolder(spark, data_dir)
    local_readings = localise_readings(
        tables.readings, tables.sensors, tables.locations
    )
    return figures.seasonal_means(local_readings, tables.locations)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the rollup by geography and month, so refreshes avoid a fact table scan."""
    warehouse = create_sandbox(
        TableFolder(spark, data_dir), link=[READINGS, SENSORS, LOCATIONS]
    )
    rebuild_monthly_summary(warehouse)
    return warehouse.read(figures.SUMMARY)


def approx_concentration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concentration percentiles, which, unlike means, are robust to sentinel values."""
    tables = TableFolder(spark, data_dir)
    return figures.concentration_percentiles(
        measurement_fact(tables.readings, tables.sensors)
    )


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly index level and the pollutant that sets it."""
    tables = TableFolder(spark, data_dir)
    return index.air_quality_index(measurement_fact(tables.readings, tables.sensors))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant that most often sets each location's index."""
    tables = TableFolder(spark, data_dir)
    return index.dominant_pollutant(measurement_fact(tables.readings, tables.sensors))
