"""Hourly limit exceedance alerts: raised once per reading, withdrawn if a revision clears them."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from airshed.compliance.rules import HOURLY, get_strictest_limits
from airshed.functions.means import CONCENTRATION_TYPE
from airshed.functions.readings import has_period
from airshed.ingestion.versions import READING_KEY
from airshed.operators.series import SERIES, label_readings
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import Warehouse
from airshed.tables import FACT, LIMITS, MART, SENSORS, STAGING, Table

_ALERT_COLUMN_TYPES = {
    **FACT.types_of(*READING_KEY, *SERIES),
    **LIMITS.types_of("limit_value"),
    "raised_at": "timestamp",
    "latest_value": CONCENTRATION_TYPE,
}

# Also stores readings within the limit: a correction may arrive before the value it corrects.
MONITORED_READINGS = Table(
    STAGING,
    "watched_readings",
    {**_ALERT_COLUMN_TYPES, "fetched_at": "timestamp", "delivery_id": "bigint"},
    key=tuple(READING_KEY),
    optional=("raised_at", "latest_value"),
    weekly_by="period_from",
    bucket_by="sensor_id",
)

ALERTS = Table(
    MART,
    "exceedance_alerts",
    {**_ALERT_COLUMN_TYPES, "state": "string"},
    key=tuple(READING_KEY),
    optional=("latest_value",),
    weekly_by="period_from",
)


def _aggregate_alerts(by_reading: GroupedData) -> DataFrame:
    latest = F.max(
        struct("fetched_at", "delivery_id", "latest_value", *SERIES, "limit_value")
    )
    summary_df = by_reading.agg(
        F.min("raised_at").alias("raised_at"), latest.alias("last")
    )
    return summary_df.select(*READING_KEY, "raised_at", "last.*")


def update_alerts(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Update the alert table from a micro-batch, using each pollutant's strictest hourly limit."""
    exceeds_limit = col("latest_value") > col("limit_value")
    monitored_df = (
        label_readings(
            deliveries.filter(has_period()), warehouse.read(SENSORS), "delivery_id"
        )
        .join(get_strictest_limits(warehouse.read(LIMITS), HOURLY), "parameter_name")
        .withColumnRenamed("value", "latest_value")
        .withColumn("raised_at", when(exceeds_limit, col("fetched_at")))
    )
    updates_df = materialize(_aggregate_alerts(monitored_df.groupBy(*READING_KEY)))
    weeks = warehouse.merge(MONITORED_READINGS, updates_df, _aggregate_alerts)
    alerts_df = (
        warehouse.read(MONITORED_READINGS, weeks)
        .filter(col("raised_at").isNotNull())
        .withColumn("state", when(exceeds_limit, "active").otherwise("withdrawn"))
    )
    warehouse.overwrite_weeks(ALERTS, alerts_df, weeks)
