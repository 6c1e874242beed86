"""The run ledger, which tracks the status and outcome of each ingestion run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    format_string,
    lit,
    struct,
    when,
)

from airshed.functions.clock import add_hours
from airshed.ingestion.requests import RELOAD_DAYS
from airshed.tables import RUNS

RUNNING = "running"
SUCCESS = "success"
ERROR = "error"
SOURCE_NAME = "Measurements API"

_OUTCOME_COLUMNS = ["status", "message", "sensors", "rows_loaded"]


def _build_running_rows(
    run_starts: DataFrame, window_start: Column, window_end: Column
) -> DataFrame:
    run_columns = {
        "source_name": lit(SOURCE_NAME),
        "datetime_from": window_start,
        "datetime_to": window_end,
        "status": lit(RUNNING),
        "message": lit("The load has started."),
    }
    return RUNS.conform(run_starts.withColumns(run_columns))


def build_new_run(
    spark: SparkSession,
    run_id: str,
    started_at: datetime,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Build the ``running`` ledger row for a run that will request ``start`` to ``end``."""
    run = spark.range(1).withColumns(
        {"run_id": lit(run_id), "fetched_at": lit(started_at)}
    )
    return _build_running_rows(run, lit(start), lit(end))


def build_runs_from_responses(responses: DataFrame) -> DataFrame:
    """Build a ``running`` ledger row per run in ``responses``, using the default reload window."""
    run_starts = responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return _build_running_rows(
        run_starts, add_hours("fetched_at", -24 * RELOAD_DAYS), col("fetched_at")
    )


def close_runs(runs: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return ``runs`` with the final status, message and counts from ``parsed_responses``.

    A single rejected response marks the run as ``error``, but its other responses are still loaded.
    """
    rejection = when(col("reason").isNotNull(), struct("response_id", "reason"))
    run_stats = (
        parsed_responses.withColumn("readings", array_size("readings"))
        .select("run_id", "response_id", "sensor_id", "reason", "readings")
        .distinct()
        .groupBy("run_id")
        .agg(
            count_distinct("sensor_id").alias("sensors"),
            F.sum("readings").alias("rows_loaded"),
            count("reason").alias("refused"),
            F.min(rejection)["reason"].alias("first_reason"),
        )
    )
    has_rejections = col("refused") > 0
    error_message = format_string(
        "Responses refused: %d, the first for %s.", "refused", "first_reason"
    )
    counts_message = format_string(
        "Sensors: %d. Rows loaded: %d.", "sensors", "rows_loaded"
    )
    return (
        runs.drop(*_OUTCOME_COLUMNS)
        .join(run_stats, "run_id", "left")
        .fillna({"sensors": 0, "rows_loaded": 0})
        .withColumn("status", when(has_rejections, ERROR).otherwise(SUCCESS))
        .withColumn(
            "message",
            concat_ws(" ", counts_message, when(has_rejections, error_message)),
        )
        .select(RUNS.columns)
    )


def close_crashed_runs(
    runs: DataFrame, started_runs: DataFrame, error_message: str
) -> DataFrame:
    """Return ledger rows for the ``started_runs`` still running, failed with ``error_message``."""
    return (
        runs.filter(col("status") == RUNNING)
        .join(started_runs, "run_id", "left_semi")
        .withColumns({"status": lit(ERROR), "message": lit(error_message)})
    )


def latest_successful_run(runs: DataFrame) -> DataFrame:
    """Return the latest run with status ``success``, if there is one."""
    successful = runs.filter(col("status") == SUCCESS)
    return successful.orderBy(desc("fetched_at"), desc("run_id")).limit(1)


def latest_run_readings(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the readings first loaded by the latest successful run.

    The run id is a scalar subquery, so Spark pushes the filter down to the readings scan.
    """
    return readings.filter(
        col("run_id") == latest_successful_run(runs).select("run_id").scalar()
    )
