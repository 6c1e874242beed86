"""The read-only check job, which reports the warehouse status to operators."""

from __future__ import annotations

from airshed import tables
from airshed.plans.setup import DAILY_VIEW, EXCEEDANCE_VIEW
from airshed.quality import listings
from airshed.quality.listings import Listing
from airshed.sources.warehouse import Warehouse


def build_operator_listings(warehouse: Warehouse) -> dict[str, Listing]:
    """Return listings of recent runs, dimensions, latest results and checks, keyed by section name."""
    return {
        "runs": listings.runs_listing(warehouse.read(tables.RUNS)),
        "sensors": listings.sensors_listing(warehouse.read(tables.SENSORS)),
        "locations": listings.locations_listing(warehouse.read(tables.LOCATIONS)),
        "daily": listings.daily_listing(warehouse.view(DAILY_VIEW)),
        "exceedances": listings.exceedances_listing(warehouse.view(EXCEEDANCE_VIEW)),
        "checks": listings.checks_listing(warehouse.read(tables.TEST_RESULTS)),
    }
