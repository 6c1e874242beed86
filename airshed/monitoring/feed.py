"""Liveness and latency monitoring for the feed as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from airshed.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_div,
    micros_between,
    utc_date,
    utc_month,
)
from airshed.functions.measures import Measure, count_where
from airshed.functions.readings import is_valid
from airshed.ingestion.ledger import ERROR, SUCCESS
from airshed.monitoring.sensors import STALE_HOURS
from airshed.operators.joins import join_lookup
from airshed.operators.ordering import (
    collapse_consecutive_runs,
    value_at,
    with_running_count,
)
from airshed.operators.series import SERIES, label_readings, aggregate_readings
from airshed.sources.scratch import materialize


def _reading_key() -> Column:
    return struct("sensor_id", "period_from")


def empty_run_streaks(
    runs: DataFrame, readings: DataFrame, min_runs: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs that added no new readings."""
    order_cols = ["fetched_at", "run_id"]
    non_empty_runs = readings.select("run_id", lit(True).alias("productive")).distinct()
    streaks = collapse_consecutive_runs(
        runs.join(non_empty_runs, "run_id", "left"),
        keys=[],
        order=order_cols,
        content=["productive"],
        slice_by=utc_date("fetched_at"),
        measures={
            "first": Measure(F.min, struct(*order_cols)),
            "last": Measure(F.max, struct(*order_cols)),
            "failed_runs": count_where(col("status") == ERROR),
        },
        having=col("productive").isNull(),
        min_rows=min_runs,
    )
    latest_run_id = runs.agg(F.max(struct(*order_cols))["run_id"]).scalar()
    return streaks.select(
        col("first.run_id").alias("first_run_id"),
        col("last.run_id").alias("last_run_id"),
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("ended_at"),
        col("rows").alias("runs"),
        "failed_runs",
        (col("last.run_id") == latest_run_id).alias("ongoing"),
    )


def source_lag(readings: DataFrame, runs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Summarise the lag in seconds from period end to first arrival, per location and UTC month.

    Percentiles are exact. They are computed from a histogram of whole seconds, which avoids
    sorting or collecting a group's readings.
    """
    arrivals = runs.select("run_id", col("fetched_at").alias("arrived_at"))
    group_keys = ["location_id", "month"]
    lag_seconds = floor_div(
        micros_between("period_to", "arrived_at"), MICROS_PER_SECOND
    )
    sensor_lag_counts = (
        join_lookup(readings, arrivals, "run_id", spread_by=_reading_key())
        .groupBy(
            "sensor_id",
            utc_month("period_from").alias("month"),
            lag_seconds.alias("lag"),
        )
        .count()
    )
    # A high-frequency sensor has many distinct lags, so it is still a hot key after aggregation.
    labelled = label_readings(sensor_lag_counts, sensors, spread_by="lag")
    histogram = labelled.groupBy(*group_keys, "lag").agg(F.sum("count").alias("n"))
    cumulative_histogram = with_running_count(
        histogram,
        keys=group_keys,
        order=["lag"],
        slice_by=floor_div(col("lag"), SECONDS_PER_HOUR),
        weight=col("n"),
    )

    def percentile(percent: int) -> Column:
        return value_at(floor_div(col("group_size") * percent + 99, 100), "lag")

    late_count = when(col("lag") > STALE_HOURS * SECONDS_PER_HOUR, col("n")).otherwise(
        0
    )
    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("readings"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(late_count).alias(f"over_{STALE_HOURS}_hours"),
    )


def last_good_readings(
    readings: DataFrame, sensors: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each series' latest valid reading from a successful run.

    Used as a fallback while loads are failing. ``newer_readings`` counts the later readings that
    were skipped.
    """
    successful_runs = runs.filter(col("status") == SUCCESS).select("run_id", "status")

    def with_good_flag(df: DataFrame) -> DataFrame:
        with_status = join_lookup(df, successful_runs, "run_id", "left", _reading_key())
        return with_status.withColumn("is_good", is_valid() & col("status").isNotNull())

    last_good_times = aggregate_readings(
        with_good_flag(readings).filter("is_good"),
        sensors,
        {"last_good": Measure(F.max, "period_from")},
    )
    series_key = struct(*SERIES).alias("series")
    cutoffs = materialize(
        join_lookup(
            sensors.select("sensor_id", series_key),
            materialize(last_good_times.select(series_key, "last_good")),
            "series",
            spread_by="sensor_id",
        ).select("sensor_id", "series.*", "last_good")
    )
    since_last_good = join_lookup(readings, cutoffs, "sensor_id").filter(
        col("period_from") >= col("last_good")
    )
    reading_struct = struct("sensor_id", "period_from", "value", "run_id")
    return (
        with_good_flag(since_last_good)
        .groupBy(*SERIES)
        .agg(
            F.max(when(col("is_good"), reading_struct)).alias("reading"),
            count_if(col("period_from") > col("last_good")).alias("newer_readings"),
        )
        .select(*SERIES, "reading.*", "newer_readings")
    )
