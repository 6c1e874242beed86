"""Seed data for end-to-end job tests: a small synthetic sensor network with a few readings."""

from __future__ import annotations

from airshed import tables
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table
from tests.rows import (
    FETCHED_AT,
    HOUR,
    at,
    hourly,
    location,
    numbered,
    parameter,
    reading,
    rule,
    run,
    sensor,
    values,
)

# The second no2 reading falls on a Sunday in UTC but on a Monday in local time.
SEED_TABLES = {
    tables.LOCATIONS: [location(), location("harbour", "America/New_York")],
    tables.PARAMETERS: [parameter("no2"), parameter("pm10")],
    tables.SENSORS: [sensor("no2"), sensor("pm10")],
    tables.LIMITS: numbered(
        [rule("no2", "1_hour", 200, 0), rule("pm10", "24_hours", 50, 0)], "limit_id"
    ),
    tables.RUNS: [run()],
    tables.READINGS: [
        *hourly("no2", "2026-05-10 20:00", [250, 30]),
        *hourly("pm10", "2026-04-01 10:00", [60]),
    ],
}


def delivery(
    delivery_id: int,
    sensor_id: str,
    start: str | None,
    value,
    hours_later=1,
    **overrides,
):
    """Build a delivery row for a run that starts ``hours_later`` hours after the seed run."""
    run_metadata = {
        "run_id": f"run-{hours_later}",
        "fetched_at": FETCHED_AT + hours_later * HOUR,
    }
    return reading(
        sensor_id,
        start and at(start),
        value,
        delivery_id=delivery_id,
        **run_metadata,
        **overrides,
    )


def snapshot_tables(warehouse: Warehouse, *selected_tables: Table) -> dict[str, list]:
    """Return each table's rows keyed by table name, excluding audit timestamp columns."""
    return {
        table.name: values(warehouse.read(table).drop("computed_at", "test_run_at"))
        for table in selected_tables
    }
