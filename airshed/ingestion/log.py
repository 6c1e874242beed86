"""The delivery log, which records every reading as ingested and feeds the streaming jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from airshed.ingestion.deliveries import filter_to_delivered_dates
from airshed.ingestion.versions import group_by_reading
from airshed.tables import DELIVERIES, READINGS, STAGING, Table

# Deliveries are keyed by their position in the response, which makes reloads idempotent.
DELIVERY_LOG = replace(
    DELIVERIES,
    types={**DELIVERIES.types, "response_id": "bigint", "pos": "int"},
    key=("run_id", "response_id", "pos"),
    hidden=("response_id", "pos"),
    weekly_by="fetched_at",
)

# One row per load, holding the highest delivery id that it reserved.
RESERVED_DELIVERY_IDS = Table(
    STAGING, "taken_delivery_ids", {"last_id": "bigint"}, key=("last_id",)
)

LOG_ORDER = ["fetched_at", "response_id", "run_id", "pos"]

_LOAD_KEY = ["run_id", "sensor_id"]


def loads_per_sensor(
    responses: DataFrame,
    rejected_responses: DataFrame,
    log: DataFrame,
    existing_readings: DataFrame,
) -> DataFrame:
    """Return load metrics for each run and sensor in ``responses``.

    ``new_readings`` counts the readings that are not in ``existing_readings`` and were first
    delivered by that run.
    """

    def count_responses(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*_LOAD_KEY).agg(
            count_distinct("response_id").alias(output_col)
        )

    load_stats = log.groupBy(*_LOAD_KEY).agg(
        count("*").alias("rows_loaded"), F.max("period_to").alias("latest_period_to")
    )
    first_run_id = F.min(struct("fetched_at", "delivery_id", "run_id"))["run_id"]
    new_reading_counts = (
        group_by_reading(log, "delivery_id")
        .agg(first_run_id.alias("run_id"))
        .join(
            filter_to_delivered_dates(existing_readings, log),
            list(READINGS.key),
            "left_anti",
        )
        .groupBy(*_LOAD_KEY)
        .agg(count("*").alias("new_readings"))
    )
    return (
        count_responses(responses, "responses")
        .join(count_responses(rejected_responses, "refused"), _LOAD_KEY, "left")
        .join(load_stats, _LOAD_KEY, "left")
        .join(new_reading_counts, _LOAD_KEY, "left")
        .select(
            *_LOAD_KEY,
            "responses",
            "refused",
            "rows_loaded",
            "new_readings",
            "latest_period_to",
        )
        .fillna(0)
    )
