"""Data quality jobs: input validation and post-load warehouse checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from airshed import tables
from airshed.ingestion.ledger import latest_run_readings
from airshed.plans.setup import EXCEEDANCE_VIEW
from airshed.quality import checks
from airshed.quality.constraints import (
    filter_valid_rows,
    refused,
    with_rejection_reason,
)
from airshed.session import run_concurrently
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table, accepted_of, quarantine_of

# Dashboards and alerts identify the staging table check by this name.
_STAGING_SUBJECT = "parameter_values_raw"


class QualityGateError(RuntimeError):
    """At least one data quality check failed. Raised after the results have been stored."""


def validate_and_route_inputs(
    warehouse: Warehouse, inputs: Mapping[Table, DataFrame]
) -> None:
    """Write each input's valid rows to its accepted table and quarantine the rest with a reason."""
    writes = []
    for table, df in inputs.items():
        validated_df = with_rejection_reason(df, table)
        writes.append(
            partial(
                warehouse.add_missing,
                accepted_of(table),
                filter_valid_rows(validated_df),
            )
        )
        writes.append(
            partial(warehouse.add_missing, quarantine_of(table), refused(validated_df))
        )
    run_concurrently(warehouse.spark, *writes)


def store_pending_run_results(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Check each run in ``deliveries`` and upsert one result per run."""
    results = checks.check_pending_runs(deliveries, warehouse.read(tables.RUNS))
    warehouse.upsert(checks.RUN_RESULTS, materialize(results))


def run_checks(warehouse: Warehouse, report: DataFrame | None = None) -> None:
    """Run the nine checks and overwrite the stored results. No other table is modified.

    Pass ``report`` to check a stored report instead of the exceedance view, e.g. when streaming.
    """
    readings = warehouse.read(tables.READINGS)
    runs = warehouse.read(tables.RUNS)
    dfs_by_subject = {table.name: warehouse.read(table) for table in tables.DIMENSIONS}
    dfs_by_subject[_STAGING_SUBJECT] = readings
    latest_run_query = latest_run_readings(readings, runs).select(
        *tables.READINGS.key, "value"
    )
    latest_run_df, *non_empty_results = run_concurrently(
        warehouse.spark,
        partial(materialize, latest_run_query),
        *(
            partial(checks.has_rows, subject, df)
            for subject, df in dfs_by_subject.items()
        ),
    )
    results = checks.union_checks(
        [
            *non_empty_results,
            checks.check_no_duplicates(latest_run_df),
            checks.check_no_negative_values(latest_run_df),
            checks.check_daily_extremes_not_null(warehouse.read(tables.DAILY)),
            checks.check_exceedance_counts_not_null(
                warehouse.view(EXCEEDANCE_VIEW) if report is None else report
            ),
        ]
    )
    timestamped_results = results.withColumn("test_run_at", current_timestamp())
    warehouse.overwrite(tables.TEST_RESULTS, timestamped_results)


def enforce_quality_gate(warehouse: Warehouse) -> None:
    """Raise ``QualityGateError`` if no check results are stored or any check failed."""
    results = sorted(
        warehouse.read(tables.TEST_RESULTS).collect(), key=lambda row: row.test_name
    )
    if not results:
        raise QualityGateError("No check results are stored.")
    failed_checks = [row for row in results if row.status == checks.FAILED]
    if failed_checks:
        failure_summary = ", ".join(
            f"{row.test_name} ({row.failed_rows})" for row in failed_checks
        )
        raise QualityGateError(f"Failed checks: {failure_summary}.")
