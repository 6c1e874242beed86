"""Compliance report queries, each computed from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.compliance import (
    episodes,
    evidence,
    exceedances,
    revisions,
    rolling,
    strict,
)
from airshed.compliance.rules import ANNUAL, DAILY, HOURLY, is_period
from airshed.marts.fact import measurement_fact
from airshed.plans.setup import EXCEEDANCE_VIEW, create_sandbox
from airshed.plans.transform import rebuild_fact
from airshed.sources.folder import TableFolder
from airshed.tables import DIMENSIONS, READINGS


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exceedance count and compliance verdict per location, limit and year.

    The result is a warehouse view, so it reflects changes to the stored fact table and rules.
    """
    warehouse = create_sandbox(
        TableFolder(spark, data_dir), link=[READINGS, *DIMENSIONS]
    )
    rebuild_fact(warehouse)
    return warehouse.view(EXCEEDANCE_VIEW)


def combined_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily and annual counts and verdicts in one scan, without writing tables."""
    tables = TableFolder(spark, data_dir)
    return exceedances.verdicts(tables.readings, tables.sensors, tables.limits)


def _get_verdicts_for_period(tables: TableFolder, period: str) -> DataFrame:
    return exceedances.verdicts(
        tables.readings, tables.sensors, tables.limits.filter(is_period(period))
    )


def hourly_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings above each hourly limit, per series and year."""
    return _get_verdicts_for_period(TableFolder(spark, data_dir), HOURLY)


def daily_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the UTC days with a mean above each daily limit, per series and year."""
    return _get_verdicts_for_period(TableFolder(spark, data_dir), DAILY)


def annual_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each series' annual mean exceeds each annual limit, as a count of 1 or 0."""
    return _get_verdicts_for_period(TableFolder(spark, data_dir), ANNUAL)


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC daily means used to check daily limits, with and without flagged readings."""
    tables = TableFolder(spark, data_dir)
    return evidence.daily_means(tables.readings, tables.sensors)


def hourly_exceedance_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that exceed an hourly limit, numbered within each year."""
    tables = TableFolder(spark, data_dir)
    return evidence.hourly_exceedance_readings(
        tables.readings, tables.sensors, tables.limits
    )


def annual_mean_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each annual mean with its limit and report its data coverage."""
    tables = TableFolder(spark, data_dir)
    return evidence.annual_mean_margins(tables.readings, tables.sensors, tables.limits)


def allowance_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each annual allowance is used and when a location exceeded it."""
    tables = TableFolder(spark, data_dir)
    return evidence.allowance_exhaustion(tables.readings, tables.sensors, tables.limits)


def deciding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration that determines each verdict, excluding allowed exceedances."""
    tables = TableFolder(spark, data_dir)
    return evidence.deciding_values(tables.readings, tables.sensors, tables.limits)


def ozone_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rolling eight-hour ozone mean per location and day."""
    tables = TableFolder(spark, data_dir)
    return rolling.daily_peaks(measurement_fact(tables.readings, tables.sensors))


def eight_hour_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual verdicts for the eight-hour rules, which the main report excludes."""
    tables = TableFolder(spark, data_dir)
    fact = measurement_fact(tables.readings, tables.sensors)
    return rolling.eight_hour_exceedances(fact, tables.limits)


def coverage_checked_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdicts that exclude flagged readings and means with insufficient coverage."""
    tables = TableFolder(spark, data_dir)
    return strict.coverage_checked_exceedances(
        tables.readings, tables.sensors, tables.limits
    )


def exceedances_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdicts for only the rules that were in force and match the sensor's unit."""
    tables = TableFolder(spark, data_dir)
    return strict.exceedances_in_force(
        tables.readings, tables.sensors, tables.locations, tables.limits
    )


def sustained_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three or more consecutive hours above an hourly limit, which require a public alert."""
    tables = TableFolder(spark, data_dir)
    fact = measurement_fact(tables.readings, tables.sensors)
    return episodes.sustained_exceedances(fact, tables.limits)


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days above a daily limit per location, with their duration and peak."""
    tables = TableFolder(spark, data_dir)
    return episodes.exceedance_episodes(tables.readings, tables.sensors, tables.limits)


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group episodes at neighbouring locations to distinguish regional events from local ones."""
    tables = TableFolder(spark, data_dir)
    return episodes.regional_episodes(
        exceedance_episodes(spark, data_dir), tables.locations
    )


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published counts and verdicts that pending deliveries would change."""
    tables = TableFolder(spark, data_dir)
    return revisions.verdict_changes(
        tables.readings, tables.deliveries, tables.sensors, tables.limits
    )
