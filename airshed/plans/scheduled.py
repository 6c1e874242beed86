"""Scheduled pipelines that ingest, transform and run checks, as a full refresh or incrementally.

In both modes, a failed step aborts the remaining steps and a rerun completes the work. Rejected
responses and failed checks do not trigger a rollback: ``LoadError`` (which takes precedence) or
``QualityGateError`` is raised after everything has been stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from airshed.plans.backlog import BACKLOG, get_stale_weeks
from airshed.plans.dimensions import load_dimensions
from airshed.plans.ingest import MergeResult
from airshed.plans.quality import enforce_quality_gate, run_checks
from airshed.plans.stored_report import (
    EXCEEDANCE_REPORT,
    rebuild_report,
    refresh_report,
)
from airshed.plans.transform import (
    overwrite_daily_weeks,
    overwrite_fact_weeks,
    transform,
)
from airshed.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.tables import BASE_TABLES, SENSORS, Table

IngestJob = Callable[[Warehouse], MergeResult]


def run_all(
    warehouse: Warehouse, updates: Mapping[Table, DataFrame], ingest: IngestJob
) -> None:
    """Load the dimension ``updates``, call ``ingest``, rebuild the marts and run the checks."""
    load_dimensions(warehouse, updates)
    merge_result = ingest(warehouse)
    transform(warehouse)
    run_checks(warehouse)
    merge_result.require_success()
    enforce_quality_gate(warehouse)


def catch_up(warehouse: Warehouse) -> None:
    """Process the backlog to bring the marts and the stored report up to date."""
    warehouse.recover(*BASE_TABLES)
    stale_weeks = get_stale_weeks(warehouse)
    if stale_weeks is None:
        transform(warehouse)
        rebuild_report(warehouse)
    elif stale_weeks:
        overwrite_fact_weeks(warehouse, stale_weeks, warehouse.read(SENSORS))
        run_concurrently(
            warehouse.spark,
            lambda: overwrite_daily_weeks(warehouse, stale_weeks),
            lambda: refresh_report(warehouse, stale_weeks),
        )
    warehouse.truncate(BACKLOG)


def run_increment(
    warehouse: Warehouse, updates: Mapping[Table, DataFrame], ingest: IngestJob
) -> None:
    """Produce the same result as ``run_all``, recomputing only the affected weekly partitions.

    Only the first run and runs that add a limit rule trigger a full refresh.
    """
    load_dimensions(warehouse, updates)
    merge_result = ingest(warehouse)
    catch_up(warehouse)
    run_checks(warehouse, warehouse.read(EXCEEDANCE_REPORT))
    merge_result.require_success()
    enforce_quality_gate(warehouse)
