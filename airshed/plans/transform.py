"""Transform jobs: full rebuilds and incremental refreshes of the marts."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from airshed.functions.clock import utc_date
from airshed.marts.daily import (
    DAY_KEY,
    diff_daily_stats,
    daily_stats,
    get_affected_day_keys,
)
from airshed.marts.fact import measurement_fact, find_changed_sensors
from airshed.marts.units import HARMONISED, harmonised_readings
from airshed.operators.joins import fits_broadcast, join_lookup
from airshed.operators.local_time import localise_fact, localise_readings
from airshed.operators.series import sensor_labels
from airshed.plans.backlog import enqueue_full_refresh
from airshed.plans.ingest import MergeResult
from airshed.session import run_concurrently
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import Warehouse, week_of, get_week_partitions
from airshed.tables import DAILY, FACT, LOCATIONS, PARAMETERS, READINGS, SENSORS


def _with_computed_at(daily: DataFrame) -> DataFrame:
    return daily.withColumn("computed_at", current_timestamp())


def _preserves_week_partitioning(warehouse: Warehouse, sensors: DataFrame) -> bool:
    """Return whether the fact table is built from the staging table's weeks without a shuffle."""
    return not warehouse.is_linked(READINGS) and fits_broadcast(sensor_labels(sensors))


def rebuild_fact(warehouse: Warehouse) -> None:
    """Rebuild the fact table from all staged readings and the current sensor dimension."""
    warehouse.recover(READINGS, SENSORS)
    enqueue_full_refresh(warehouse)
    sensors = warehouse.read(SENSORS)
    fact = measurement_fact(warehouse.read(READINGS), sensors)
    warehouse.overwrite(FACT, fact, _preserves_week_partitioning(warehouse, sensors))


def rebuild_daily(warehouse: Warehouse, localised_readings: DataFrame) -> None:
    """Overwrite the daily table with statistics computed from readings in local time."""
    warehouse.overwrite(DAILY, _with_computed_at(daily_stats(localised_readings)))


def transform(warehouse: Warehouse) -> None:
    """Rebuild both marts from the staging table, fully replacing any previous build."""
    inputs = (READINGS, SENSORS, LOCATIONS)
    warehouse.recover(*inputs)
    enqueue_full_refresh(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_fact(warehouse),
        lambda: rebuild_daily(
            warehouse, localise_readings(*map(warehouse.read, inputs))
        ),
    )


def harmonise(warehouse: Warehouse, conversion_factors: DataFrame) -> None:
    """Write all staged readings, in their pollutant's default unit, to a separate fact table."""
    inputs = map(warehouse.read, (READINGS, SENSORS, PARAMETERS))
    warehouse.overwrite(HARMONISED, harmonised_readings(*inputs, conversion_factors))


def overwrite_fact_weeks(
    warehouse: Warehouse, weeks: Collection[date], sensors: DataFrame
) -> None:
    """Overwrite the given week partitions of the fact table."""
    fact = measurement_fact(warehouse.read(READINGS, weeks), sensors)
    warehouse.overwrite_weeks(
        FACT, fact, weeks, _preserves_week_partitioning(warehouse, sensors)
    )


def _with_adjacent_days(days: Iterable[date]) -> set[date]:
    """Pad by one day on each side, as a local date can overlap adjacent UTC dates and vice versa."""
    return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}


def _compute_stats_for_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Compute statistics for the given local dates, reading only the required fact partitions."""
    utc_days = _with_adjacent_days(days)
    fact = warehouse.read(FACT, set(map(week_of, utc_days)))
    fact = fact.filter(utc_date("period_from").isin(*utc_days))
    stats = daily_stats(localise_fact(fact, warehouse.read(LOCATIONS)))
    return stats.filter(col("measure_date").isin(*days))


def _get_affected_local_dates(weeks: Collection[date]) -> set[date]:
    return _with_adjacent_days(
        week + timedelta(days=offset) for week in weeks for offset in range(7)
    )


def get_affected_daily_weeks(weeks: Collection[date]) -> set[date]:
    """Return the week partitions of the daily table that the given fact weeks can affect."""
    return set(map(week_of, _get_affected_local_dates(weeks)))


def overwrite_daily_weeks(warehouse: Warehouse, weeks: Collection[date]) -> None:
    """Overwrite all daily rows that the given fact weeks can affect."""
    days = _get_affected_local_dates(weeks)
    new_stats = _with_computed_at(_compute_stats_for_days(warehouse, days))
    warehouse.update(
        DAILY,
        lambda existing: existing.filter(~col("measure_date").isin(*days)).unionByName(
            new_stats
        ),
        get_affected_daily_weeks(weeks),
    )


def refresh_marts(warehouse: Warehouse, merge_result: MergeResult) -> DataFrame:
    """Propagate a merge to the fact and daily tables, and return the daily rows that changed.

    Only the weeks affected by the merge are read and written. Unaffected days keep their
    ``computed_at``, and the row of a day with no remaining valid readings is deleted.
    """
    sensors = warehouse.read(SENSORS)
    incoming = localise_readings(
        merge_result.arrived, sensors, warehouse.read(LOCATIONS)
    )
    affected_keys, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_affected_day_keys(incoming)),
        lambda: overwrite_fact_weeks(warehouse, merge_result.weeks, sensors),
    )

    days = [
        row.measure_date
        for row in affected_keys.select("measure_date").distinct().collect()
    ]
    warehouse.recover(DAILY)
    existing = warehouse.read(DAILY, set(map(week_of, days)))
    new_stats, old_stats = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _compute_stats_for_days(warehouse, days).join(
                affected_keys, DAY_KEY, "left_semi"
            )
        ),
        lambda: materialize(existing.join(affected_keys, DAY_KEY, "left_semi")),
    )
    warehouse.upsert(DAILY, _with_computed_at(new_stats), replacing=affected_keys)
    return diff_daily_stats(old_stats, new_stats)


def relabel_fact(warehouse: Warehouse, sensors: DataFrame) -> None:
    """Rewrite the fact partitions with readings that ``sensors`` maps to a different series."""
    changed_sensors = find_changed_sensors(warehouse.read(SENSORS), sensors)
    readings = join_lookup(
        warehouse.read(READINGS), changed_sensors, "sensor_id", "left_semi"
    )
    overwrite_fact_weeks(warehouse, get_week_partitions(FACT, readings), sensors)
