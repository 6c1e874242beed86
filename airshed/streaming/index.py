"""The materialized hourly air quality index, updated incrementally as readings are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.dashboard.index import air_quality_index
from airshed.marts.fact import measurement_fact
from airshed.plans.ingest import merge_deliveries
from airshed.sources.warehouse import Warehouse
from airshed.tables import MART, READINGS, SENSORS, Table

HOURLY_INDEX = Table(
    MART,
    "hourly_index",
    {
        "location_id": "string",
        "hour_start": "timestamp",
        "index_level": "int",
        "deciding_pollutant": "string",
        "pollutants": "int",
    },
    key=("location_id", "hour_start"),
    weekly_by="hour_start",
)


def revise_index(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge a micro-batch and recompute the index for the affected weeks.

    Hours that no longer have an index level are deleted.
    """
    weeks = merge_deliveries(warehouse, deliveries, streaming=True).weeks
    fact_df = measurement_fact(warehouse.read(READINGS, weeks), warehouse.read(SENSORS))
    warehouse.update(HOURLY_INDEX, lambda _: air_quality_index(fact_df), weeks)
