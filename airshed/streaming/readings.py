"""Micro-batch jobs that update the staging table, the marts and the compliance report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.plans.ingest import (
    merge_deliveries,
    merge_responses,
    parse_and_quarantine_responses,
)
from airshed.plans.quality import run_checks
from airshed.plans.scheduled import catch_up
from airshed.plans.stored_report import EXCEEDANCE_REPORT
from airshed.plans.transform import refresh_marts
from airshed.sources.warehouse import Warehouse


def stage_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Quarantine a micro-batch's invalid responses and merge the rest into the staging table."""
    merge_responses(
        warehouse, parse_and_quarantine_responses(warehouse, responses), streaming=True
    )


def revise_marts(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge a micro-batch of deliveries and refresh the fact and daily tables."""
    refresh_marts(warehouse, merge_deliveries(warehouse, deliveries, streaming=True))


def revise_report(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge a micro-batch, refresh the marts and report, and store the quality check results.

    A failed check does not stop the stream.
    """
    merge_deliveries(warehouse, deliveries, streaming=True)
    catch_up(warehouse)
    run_checks(warehouse, warehouse.read(EXCEEDANCE_REPORT))
