"""Streaming freshness monitoring for sensors whose loads are missing or contain no newer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    unix_micros,
)

from airshed.functions.clock import add_hours, utc_date
from airshed.functions.readings import has_period
from airshed.monitoring.sensors import STALE_HOURS
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import Warehouse, get_week_partitions_between
from airshed.tables import MART, SENSORS, STAGING, Table

# The latest period end per sensor and load.
SENSOR_LOADS = Table(
    STAGING,
    "sensor_loads",
    {"sensor_id": "string", "fetched_at": "timestamp", "period_to": "timestamp"},
    key=("sensor_id", "fetched_at"),
    weekly_by="fetched_at",
)

SENSOR_STATUS = Table(
    MART,
    "sensor_status",
    {
        "sensor_id": "string",
        "latest_period_to": "timestamp",
        "advanced_at": "timestamp",
        "idle_loads": "bigint",
        "stale": "boolean",
        "last_fetched_at": "timestamp",
    },
    key=("sensor_id",),
    optional=("latest_period_to", "advanced_at"),
    hidden=("last_fetched_at",),
)


def _max_period_to(by_load: GroupedData) -> DataFrame:
    return by_load.agg(F.max("period_to").alias("period_to"))


def _compute_sensor_progress(status_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return each sensor's latest period end, when it was first fetched, and the last fetch time.

    Sensors that have never delivered data are omitted.
    """
    newest_first = struct(-unix_micros("latest_period_to"), "advanced_at")
    return (
        status_df.filter(col("advanced_at").isNotNull())
        .select("sensor_id", "latest_period_to", "advanced_at", "last_fetched_at")
        .union(loads_df.select("sensor_id", "period_to", "fetched_at", "fetched_at"))
        .groupBy("sensor_id")
        .agg(
            F.max("latest_period_to").alias("latest_period_to"),
            min_by("advanced_at", newest_first).alias("advanced_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )


def _count_idle_loads(warehouse: Warehouse, progress_df: DataFrame) -> DataFrame:
    """Count the loads since each sensor last had newer data, pruning earlier week partitions."""
    bounds = progress_df.agg(
        utc_date(F.min("advanced_at")), utc_date(F.max("last_fetched_at"))
    ).first()
    return (
        warehouse.read(
            SENSOR_LOADS, get_week_partitions_between(*bounds) if all(bounds) else []
        )
        .join(progress_df, "sensor_id")
        .groupBy("sensor_id")
        .agg(count_if(col("fetched_at") > col("advanced_at")).alias("recounted"))
    )


def update_freshness(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Update the freshness status of every sensor from a micro-batch.

    A sensor is stale if it has never delivered data, or if its latest period ended more than nine
    hours before the latest load of any sensor.
    """
    sensors_df = warehouse.read(SENSORS).select("sensor_id")
    by_load = deliveries.filter(has_period()).groupBy(*SENSOR_LOADS.key)
    loads_df = materialize(_max_period_to(by_load).join(sensors_df, "sensor_id"))
    warehouse.merge(SENSOR_LOADS, loads_df, _max_period_to)

    def compute_status(status_df: DataFrame) -> DataFrame:
        progress_df = materialize(_compute_sensor_progress(status_df, loads_df))
        idle_df = _count_idle_loads(
            warehouse, progress_df.join(loads_df, "sensor_id", "left_semi")
        )
        latest_load_time = progress_df.agg(F.max("last_fetched_at")).scalar()
        is_stale = add_hours("latest_period_to", STALE_HOURS) < latest_load_time
        return (
            sensors_df.join(progress_df, "sensor_id", "left")
            .join(status_df.select("sensor_id", "idle_loads"), "sensor_id", "left")
            .join(idle_df, "sensor_id", "left")
            .withColumn("idle_loads", coalesce("recounted", "idle_loads", lit(0)))
            .withColumn("stale", coalesce(is_stale, lit(True)))
        )

    warehouse.update(SENSOR_STATUS, compute_status)
