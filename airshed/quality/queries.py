"""Queries that compute individual constraints, checks and listings from a table folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airshed.compliance.exceedances import build_report, verdicts
from airshed.ingestion.ledger import latest_run_readings
from airshed.marts.daily import daily_stats, labelled_daily_stats
from airshed.operators.local_time import localise_readings
from airshed.plans.quality import store_pending_run_results, validate_and_route_inputs
from airshed.plans.setup import create_sandbox
from airshed.quality import checks, constraints, listings
from airshed.sources.folder import TableFolder
from airshed.tables import DAILY, DELIVERIES, RUNS, UPDATES, quarantine_of


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all pending input, quarantine invalid rows and return their column violations."""
    data = TableFolder(spark, data_dir)
    inputs = {table: data.read(table) for table in (DELIVERIES, *UPDATES)}
    warehouse = create_sandbox(data)
    validate_and_route_inputs(warehouse, inputs)
    violations = (
        constraints.find_column_violations(warehouse.read(quarantine_of(table)), table)
        for table in inputs
    )
    return reduce(DataFrame.union, violations)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned sensor, run, location and pollutant keys in stored or pending rows."""
    return constraints.find_orphan_keys(TableFolder(spark, data_dir).read)


def run_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pending run before it is merged, and return the stored results."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[RUNS])
    store_pending_run_results(warehouse, data.deliveries)
    return warehouse.read(checks.RUN_RESULTS)


def check_for_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest successful run stored no duplicate keys."""
    data = TableFolder(spark, data_dir)
    return checks.check_no_duplicates(latest_run_readings(data.readings, data.runs))


def concentrations_reasonable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest successful run added no negative values."""
    data = TableFolder(spark, data_dir)
    return checks.check_no_negative_values(
        latest_run_readings(data.readings, data.runs)
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs of any status, with their load windows and full messages."""
    runs = TableFolder(spark, data_dir).runs.drop("sensors", "rows_loaded")
    return listings.runs_listing(runs).numbered()


def list_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sensors, sorted lexicographically by id."""
    return listings.sensors_listing(TableFolder(spark, data_dir).sensors).ordered()


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations, sorted by name."""
    return listings.locations_listing(TableFolder(spark, data_dir).locations).ordered()


def latest_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest labelled daily statistics, using the stored table in a warehouse."""
    data = TableFolder(spark, data_dir)
    if data.is_warehouse:
        daily = data.read(DAILY)
    else:
        daily = daily_stats(
            localise_readings(data.readings, data.sensors, data.locations)
        )
    labelled = labelled_daily_stats(daily, data.locations, data.parameters)
    return listings.daily_listing(labelled).ordered()


def exceedance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full compliance report, sorted by year descending and then by name."""
    data = TableFolder(spark, data_dir)
    results = verdicts(data.readings, data.sensors, data.limits)
    report = build_report(results, data.locations, data.parameters)
    return listings.exceedances_listing(report, first=None).ordered()
