"""Ingestion jobs that load readings into the staging table.

Every step is idempotent, so an interrupted job can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    format_string,
    lit,
    transform,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from airshed.ingestion import ledger, requests
from airshed.ingestion.deliveries import VERSIONS, compact
from airshed.ingestion.log import DELIVERY_LOG, LOG_ORDER, RESERVED_DELIVERY_IDS
from airshed.ingestion.refetch import REFETCH_WINDOWS, find_refetch_windows
from airshed.ingestion.responses import (
    FULL_PAGE,
    flatten,
    is_full_page,
    parse_responses,
    get_rejected_responses,
)
from airshed.ingestion.versions import (
    group_by_reading,
    merge_versions,
    deliveries_to_versions,
    responses_to_versions,
    to_baseline_versions,
)
from airshed.operators.ordering import with_position
from airshed.operators.tasks import compute_num_tasks
from airshed.plans.backlog import enqueue_reading_weeks
from airshed.quality.constraints import (
    filter_valid_rows,
    refused,
    with_rejection_reason,
)
from airshed.session import run_concurrently
from airshed.sources import files
from airshed.sources.api import Source, fetch_with_retries
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import (
    Warehouse,
    get_week_partitions_between,
    get_week_partitions,
)
from airshed.tables import DELIVERIES, READINGS, RESPONSES, RUNS, SENSORS, quarantine_of

log = logging.getLogger(__name__)

_WINDOWS_SCHEMA = "sensor_id string, datetime_from timestamp, datetime_to timestamp"


class LoadError(RuntimeError):
    """The source returned incomplete data. Raised after the data it did return has been stored."""


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: one row per incoming reading (``arrived``) and the affected partitions.

    ``failures`` holds a message for each run that was closed with an error status.
    """

    arrived: DataFrame
    weeks: list[date]
    failures: tuple[str, ...] = ()

    def require_success(self) -> None:
        """Raise ``LoadError`` if any run failed."""
        if self.failures:
            raise LoadError(" ".join(self.failures))


def _merge(warehouse: Warehouse, versions: DataFrame, streaming: bool) -> MergeResult:
    """Merge reading versions into the matching weekly partitions of the staging table.

    A batch load stores the merged rows as baseline versions. A stream also keeps each row's arrival
    metadata, so the result does not depend on how versions are split across micro-batches.
    """

    def resolve_versions(grouped_versions: GroupedData) -> DataFrame:
        merged_df = merge_versions(grouped_versions)
        return merged_df if streaming else to_baseline_versions(merged_df)

    incoming_df = materialize(
        merge_versions(group_by_reading(versions, "last_arrival"))
    )
    enqueue_reading_weeks(warehouse, incoming_df)
    return MergeResult(
        incoming_df, warehouse.merge(READINGS, incoming_df, resolve_versions)
    )


def merge_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, *, streaming: bool = False
) -> MergeResult:
    """Upsert deliveries, quarantining those with a missing period or an unknown sensor."""
    warehouse.recover(SENSORS)
    validated_df = with_rejection_reason(
        deliveries, DELIVERIES, {SENSORS: warehouse.read(SENSORS)}
    )
    merge_result, _ = run_concurrently(
        warehouse.spark,
        lambda: _merge(
            warehouse,
            deliveries_to_versions(filter_valid_rows(validated_df)),
            streaming,
        ),
        lambda: warehouse.add_missing(
            quarantine_of(DELIVERIES), refused(validated_df).distinct()
        ),
    )
    return merge_result


def _parse_and_materialize(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    warehouse.recover(SENSORS)
    return materialize(parse_responses(responses, warehouse.read(SENSORS)))


def _quarantine_rejected_responses(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    warehouse.add_missing(quarantine_of(RESPONSES), get_rejected_responses(parsed_df))


def parse_and_quarantine_responses(
    warehouse: Warehouse, responses: DataFrame
) -> DataFrame:
    """Parse responses once, quarantine the rejected ones and return both valid and rejected rows."""
    parsed_df = _parse_and_materialize(warehouse, responses)
    _quarantine_rejected_responses(warehouse, parsed_df)
    return parsed_df


def append_to_delivery_log(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    """Append new readings from validated responses to the delivery log, if the log exists.

    IDs are reserved before use, so an interruption can leave gaps but never duplicate an ID.
    """
    if not warehouse.holds(DELIVERY_LOG):
        return
    (reading_count,) = parsed_df.agg(
        zeroifnull(F.sum(array_size("readings.period_from")))
    ).first()
    num_partitions = compute_num_tasks(parsed_df, reading_count)
    key_cols = list(RESPONSES.key)
    readings = flatten(
        parsed_df.repartition(num_partitions, *key_cols).dropDuplicates(key_cols)
    )
    new_readings = warehouse.missing(
        DELIVERY_LOG, readings, get_week_partitions(DELIVERY_LOG, parsed_df)
    )
    numbered_df = with_position(new_readings, LOG_ORDER, num_partitions)
    max_reserved_id = (
        warehouse.read(RESERVED_DELIVERY_IDS).agg(zeroifnull(F.max("last_id"))).scalar()
    )
    new_count, last_id = (
        numbered_df.agg(count("*")).select("*", max_reserved_id).first()
    )
    if new_count:
        warehouse.append(
            RESERVED_DELIVERY_IDS,
            parsed_df.sparkSession.sql(f"SELECT {last_id + new_count} AS last_id"),
        )
        delivery_id = col("position") + last_id
        warehouse.append(
            DELIVERY_LOG, numbered_df.withColumn("delivery_id", delivery_id)
        )


def merge_responses(
    warehouse: Warehouse, parsed_df: DataFrame, *, streaming: bool = False
) -> MergeResult:
    """Upsert and log the readings from validated responses, skipping rejected responses."""
    merge_result, _ = run_concurrently(
        warehouse.spark,
        lambda: _merge(warehouse, responses_to_versions(flatten(parsed_df)), streaming),
        lambda: append_to_delivery_log(warehouse, parsed_df),
    )
    return merge_result


def store_reading_versions(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Compact a delivery log into the stored reading versions, so that the log can be retired."""
    key_cols = list(READINGS.key)
    delivered_keys = materialize(deliveries.select(key_cols).distinct())

    def apply_deliveries(existing_df: DataFrame) -> DataFrame:
        matched_df = existing_df.join(delivered_keys, key_cols, "left_semi")
        versions = compact(deliveries, None if matched_df.isEmpty() else matched_df)
        return existing_df.join(delivered_keys, key_cols, "left_anti").unionByName(
            versions
        )

    warehouse.update(
        VERSIONS, apply_deliveries, get_week_partitions(VERSIONS, delivered_keys)
    )


def plan_refetch(warehouse: Warehouse, responses: DataFrame) -> None:
    """Store the windows that the runs in ``responses`` left incomplete, for ``ingest_owed`` to refetch."""
    sensors = warehouse.read(SENSORS)
    refetch_windows = find_refetch_windows(
        parse_responses(responses, sensors), warehouse.read(RUNS), sensors
    )
    warehouse.overwrite(REFETCH_WINDOWS, refetch_windows)


@contextmanager
def _track_runs(warehouse: Warehouse, open_runs: DataFrame) -> Iterator[None]:
    """Record runs in the ledger as running, and close them as errors if the block raises."""
    warehouse.add_missing(RUNS, open_runs)
    try:
        yield
    except Exception as exc:
        error_summary = f"{type(exc).__name__}: {exc}".splitlines()[0]
        try:
            warehouse.recover(RUNS)
            warehouse.upsert(
                RUNS,
                ledger.close_crashed_runs(
                    warehouse.read(RUNS), open_runs, error_summary
                ),
            )
        except Exception:
            log.exception(
                "The failed run could not be closed; it stays open until it is resumed."
            )
        raise


def _finish(
    warehouse: Warehouse,
    open_runs: DataFrame,
    parsed_df: DataFrame,
    *concurrent_steps: Callable[[], None],
) -> MergeResult:
    """Merge the parsed responses and run ``concurrent_steps``, closing the runs only afterwards."""
    runs = warehouse.read(RUNS).join(open_runs, "run_id", "left_semi")
    merge_result, closed_runs, *_ = run_concurrently(
        warehouse.spark,
        lambda: merge_responses(warehouse, parsed_df),
        lambda: materialize(ledger.close_runs(runs, parsed_df)),
        *concurrent_steps,
    )
    failure_message = format_string("Run %s failed. %s", "run_id", "message")
    failures, _ = run_concurrently(
        warehouse.spark,
        closed_runs.filter(col("status") == ledger.ERROR)
        .select(failure_message)
        .collect,
        lambda: warehouse.upsert(RUNS, closed_runs),
    )
    return replace(
        merge_result, failures=tuple(sorted(message for (message,) in failures))
    )


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> MergeResult:
    """Load landed responses and record their runs in the ledger, closing any left open."""
    open_runs = materialize(ledger.build_runs_from_responses(responses))
    with _track_runs(warehouse, open_runs):
        parsed_df = _parse_and_materialize(warehouse, responses)
        return _finish(
            warehouse,
            open_runs,
            parsed_df,
            lambda: _quarantine_rejected_responses(warehouse, parsed_df),
        )


@dataclass(frozen=True)
class LiveRun:
    """A single ingestion run against the source API."""

    source: Source
    base_url: str
    run_id: str = field(default_factory=lambda: str(uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def _fetch_with_window_splitting(
    warehouse: Warehouse, run: LiveRun, windows: DataFrame
) -> DataFrame:
    """Fetch and validate the windows, splitting and refetching any that return a full page.

    If a window cannot be split, its full page is still loaded but the run is marked as an error.
    """
    pass_results: list[DataFrame] = []
    while not pass_results or not windows.isEmpty():
        pass_path = (
            f"{_landing_path(warehouse, run.run_id)}/pass-{len(pass_results) + 1}"
        )
        requests_df = requests.with_source_url(
            requests.build_requests(windows, run.base_url)
        )
        responses = fetch_with_retries(requests_df, run.source, pass_path).withColumns(
            {
                "run_id": lit(run.run_id),
                "fetched_at": lit(run.started_at),
                # Response IDs restart on each pass; offset them so later passes get higher IDs.
                "response_id": col("response_id") + (len(pass_results) << 56),
            }
        )
        parsed_df = parse_and_quarantine_responses(
            warehouse, RESPONSES.conform(responses)
        )
        period_starts = transform(
            "readings.period_from", lambda start: unix_seconds(start)
        )
        span_seconds = (array_max(period_starts) - array_min(period_starts)).alias(
            "spanned"
        )
        windows_to_split = materialize(
            parsed_df.filter(is_full_page())
            .select("response_id", span_seconds)
            .join(responses.select("response_id", *windows.columns), "response_id")
            .filter(requests.can_be_split())
        )
        reason = when(is_full_page(), FULL_PAGE).otherwise(col("reason"))
        pass_results.append(
            parsed_df.join(windows_to_split, "response_id", "left_anti").withColumn(
                "reason", reason
            )
        )
        windows = requests.split_windows(windows_to_split)
    return reduce(DataFrame.union, pass_results)


def _landing_path(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.root}/landing/{run_id}"


def _execute_live_run(
    warehouse: Warehouse, run: LiveRun, open_runs: DataFrame
) -> MergeResult:
    reader = warehouse.spark.read.schema(_WINDOWS_SCHEMA)
    windows = reader.parquet(
        f"{_landing_path(warehouse, run.run_id)}/windows"
    ).distinct()
    with _track_runs(warehouse, open_runs):
        return _finish(
            warehouse, open_runs, _fetch_with_window_splitting(warehouse, run, windows)
        )


def _start_live_run(
    warehouse: Warehouse,
    run: LiveRun,
    windows: DataFrame,
    start: datetime,
    end: datetime,
) -> MergeResult:
    """Start a run, persisting its request windows before its ledger entry so that it can be resumed."""
    log.info(
        "Run %s, started at %s, covers %s to %s.",
        run.run_id,
        run.started_at,
        start,
        end,
    )
    writer = windows.select("sensor_id", "datetime_from", "datetime_to").write.mode(
        "append"
    )
    writer.parquet(f"{_landing_path(warehouse, run.run_id)}/windows")
    open_runs = ledger.build_new_run(
        warehouse.spark, run.run_id, run.started_at, start, end
    )
    return _execute_live_run(warehouse, run, open_runs)


def _collect_timestamps(rows: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect timestamp aggregates as UTC datetimes. Collecting them directly would drop the time zone."""
    epoch = datetime.fromtimestamp(0, timezone.utc)
    epoch_micros = rows.agg(*map(unix_micros, aggregates)).first()
    return [
        None if micros is None else epoch + timedelta(microseconds=micros)
        for micros in epoch_micros
    ]


def resume_run(warehouse: Warehouse, run: LiveRun) -> MergeResult:
    """Resume the interrupted live run ``run.run_id``, fetching only responses that have not landed.

    The run keeps its original start time, request windows and ledger row.
    """
    warehouse.recover(RUNS)
    open_runs = materialize(warehouse.read(RUNS).filter(col("run_id") == run.run_id))
    (started_at,) = _collect_timestamps(open_runs, F.min("fetched_at"))
    if started_at is None or not files.exists(
        warehouse.spark, _landing_path(warehouse, run.run_id)
    ):
        raise ValueError(f"No live run {run.run_id} has been started here.")
    return _execute_live_run(warehouse, replace(run, started_at=started_at), open_runs)


def ingest_recent(
    warehouse: Warehouse, run: LiveRun, days: int = requests.RELOAD_DAYS
) -> MergeResult:
    """Fetch, land and load the last ``days`` days of readings for every sensor."""
    warehouse.recover(SENSORS)
    end = run.started_at.astimezone(timezone.utc)
    requests_df = requests.build_trailing_requests(
        warehouse.read(SENSORS), end, run.base_url, days
    )
    return _start_live_run(warehouse, run, requests_df, end - timedelta(days=days), end)


def ingest_history(
    warehouse: Warehouse, run: LiveRun, start: datetime, end: datetime
) -> MergeResult:
    """Backfill a historical time range, fetching only the windows that have missing hours."""
    warehouse.recover(SENSORS, READINGS)
    weeks = get_week_partitions_between(
        *(bound.astimezone(timezone.utc).date() for bound in (start, end))
    )
    sensors = warehouse.read(SENSORS)
    existing_readings = warehouse.read(READINGS, weeks)
    windows = requests.find_missing_windows(sensors, existing_readings, start, end)
    return _start_live_run(warehouse, run, windows, start, end)


def ingest_owed(warehouse: Warehouse, run: LiveRun) -> MergeResult:
    """Fetch, land and load the refetch windows stored by ``plan_refetch``."""
    windows = warehouse.read(REFETCH_WINDOWS)
    start, end = _collect_timestamps(
        windows, F.min("datetime_from"), F.max("datetime_to")
    )
    return _start_live_run(
        warehouse, run, windows, start or run.started_at, end or run.started_at
    )
