"""Warehouse-wide maintenance jobs: reset and crash recovery."""

from __future__ import annotations

from functools import partial

from airshed import tables
from airshed.dashboard.figures import SUMMARY
from airshed.ingestion.deliveries import VERSIONS
from airshed.ingestion.log import DELIVERY_LOG
from airshed.ingestion.refetch import REFETCH_WINDOWS
from airshed.marts.dates import DATES
from airshed.marts.units import HARMONISED
from airshed.models.sites import CENTRES
from airshed.plans.backlog import enqueue_full_refresh
from airshed.plans.publish import FORECAST
from airshed.plans.stored_report import EXCEEDANCE_REPORT, DAILY_COUNTS
from airshed.quality.checks import RUN_RESULTS
from airshed.session import run_concurrently
from airshed.sources.warehouse import Warehouse
from airshed.streaming.alerts import ALERTS, MONITORED_READINGS
from airshed.streaming.freshness import SENSOR_LOADS, SENSOR_STATUS
from airshed.streaming.index import HOURLY_INDEX

_LOADED_TABLES = (
    tables.READINGS,
    tables.RUNS,
    tables.FACT,
    tables.DAILY,
    tables.TEST_RESULTS,
)

# These tables exist only after their job has run, and would be stale once the readings are deleted.
_DERIVED_TABLES = (
    DELIVERY_LOG,
    REFETCH_WINDOWS,
    VERSIONS,
    HARMONISED,
    DATES,
    SUMMARY,
    RUN_RESULTS,
    CENTRES,
    FORECAST,
    DAILY_COUNTS,
    EXCEEDANCE_REPORT,
    MONITORED_READINGS,
    ALERTS,
    SENSOR_LOADS,
    SENSOR_STATUS,
    HOURLY_INDEX,
)


def reset(warehouse: Warehouse) -> None:
    """Truncate the loaded and derived tables, keeping dimensions, quarantines, schemas and views.

    Streaming checkpoints still track the files already processed. To reload those files after a
    reset, start the stream with a new checkpoint.
    """
    enqueue_full_refresh(warehouse)
    tables_to_truncate = [*_LOADED_TABLES, *filter(warehouse.holds, _DERIVED_TABLES)]
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.truncate, table) for table in tables_to_truncate),
    )


def recover_unfinished_updates(warehouse: Warehouse) -> None:
    """Complete any updates that were interrupted mid-commit, so that the tables are readable again."""
    warehouse.recover(*tables.CORE_TABLES, *_DERIVED_TABLES)
