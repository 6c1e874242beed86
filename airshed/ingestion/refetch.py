"""Find the time windows to refetch per sensor after rejected, missing or truncated responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from airshed.ingestion.ledger import build_runs_from_responses
from airshed.ingestion.responses import is_full_page
from airshed.sources.scratch import materialize
from airshed.tables import RUNS, STAGING, Table

_WINDOW_COLUMNS = ["datetime_from", "datetime_to"]

REFETCH_WINDOWS = Table(
    STAGING,
    "refetch_windows",
    {"sensor_id": "string", **RUNS.types_of(*_WINDOW_COLUMNS), "reason": "string"},
    key=("sensor_id", "datetime_from"),
)

_EARLIEST, _LATEST = -(1 << 62), 1 << 62


def _get_run_windows(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's ``start`` and ``end`` from the ledger, falling back to the default window."""
    ledger_windows = runs.select("run_id", struct(*_WINDOW_COLUMNS).alias("noted"))
    start, end = (
        unix_micros(coalesce(f"noted.{name}", name)) for name in _WINDOW_COLUMNS
    )
    return (
        build_runs_from_responses(parsed)
        .join(ledger_windows, "run_id", "left")
        .select("run_id", start.alias("start"), end.alias("end"))
        .filter(col("start") < col("end"))
    )


def _find_uncovered_intervals(windows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the maximal gaps in each key's windows, between ``_EARLIEST`` and ``_LATEST``."""
    (key_column,) = keys.columns
    sentinels = keys.select(key_column, lit(_LATEST), lit(_LATEST))
    preceding_rows = (
        Window.partitionBy(key_column)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = coalesce(F.max("end").over(preceding_rows), lit(_EARLIEST))
    return (
        windows.select(key_column, "start", "end")
        .union(sentinels)
        .withColumn("reached", covered_until)
        .filter(col("reached") < col("start"))
        .select(key_column, "reached", "start")
        .toDF(key_column, "start", "end")
    )


def _merge_requested_windows(windows: DataFrame) -> Column:
    """Merge the run windows into an array of intervals, usually just one because runs overlap."""
    global_key = windows.sparkSession.range(1)
    merged = _find_uncovered_intervals(
        _find_uncovered_intervals(windows.withColumn("id", lit(0)), global_key),
        global_key,
    )
    return merged.agg(collect_list(struct("start", "end"))).scalar()


def find_refetch_windows(
    parsed: DataFrame, runs: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return, per sensor, the maximal requested intervals that no response covers.

    A response covers its run's window unless it was rejected or hit the page limit. The ``reason``
    is ``full_page`` or ``refused``, in that order of precedence, if such a response overlaps the
    interval, and ``unanswered`` otherwise. Missing responses are detected as gaps between a
    sensor's covered windows, which avoids a cross join of sensors and runs.
    """
    windows = materialize(_get_run_windows(parsed, runs))
    failure_reason = when(col("reason").isNotNull(), "refused").when(
        is_full_page(), "full_page"
    )
    outcomes = parsed.select(
        "run_id", "sensor_id", failure_reason.alias("fault")
    ).distinct()
    response_windows = materialize(outcomes.join(windows, "run_id"))
    gaps = (
        _find_uncovered_intervals(
            response_windows.filter(col("fault").isNull()), sensors.select("sensor_id")
        )
        .withColumn("asked", _merge_requested_windows(windows))
        .withColumn("asked", explode("asked"))
        .select(
            "sensor_id",
            greatest("start", "asked.start").alias("owed_from"),
            least("end", "asked.end").alias("owed_to"),
        )
        .filter(col("owed_from") < col("owed_to"))
    )
    overlaps = (col("start") < col("owed_to")) & (col("owed_from") < col("end"))
    # "full_page" sorts before "refused", so min() picks the reason that takes precedence.
    reason = coalesce(F.min(when(overlaps, col("fault"))), lit("unanswered"))
    return (
        gaps.join(
            response_windows.filter(col("fault").isNotNull()), "sensor_id", "left"
        )
        .groupBy(
            "sensor_id",
            timestamp_micros("owed_from").alias("datetime_from"),
            timestamp_micros("owed_to").alias("datetime_to"),
        )
        .agg(reason.alias("reason"))
    )
