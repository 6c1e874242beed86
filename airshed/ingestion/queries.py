"""Entry points that run each ingestion step on a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from airshed.ingestion import deliveries, ledger, log, refetch, requests, responses
from airshed.plans import ingest
from airshed.plans.setup import create_sandbox
from airshed.sources.api import (
    RecordedSource,
    fetch_with_retries,
    summarize_fetch_outcomes,
)
from airshed.sources.folder import TableFolder
from airshed.sources.landing import land_responses, read_responses
from airshed.sources.scratch import materialize, new_scratch_path
from airshed.tables import READINGS, RESPONSES, RUNS, SENSORS, quarantine_of

BASE_URL = "https://air.example/v3"
AS_OF = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
HISTORY_START = datetime(2025, 10, 1, tzinfo=timezone.utc)
HISTORY_END = datetime(2026, 1, 3, tzinfo=timezone.utc)


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Build one request per sensor for the seven days up to ``as_of``."""
    return requests.build_trailing_requests(
        TableFolder(spark, data_dir).sensors, as_of, base_url
    )


def history_backfill_requests(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Split a historical backfill into page-sized windows, skipping those already complete."""
    data = TableFolder(spark, data_dir)
    return requests.find_missing_windows(data.sensors, data.readings, start, end)


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every sensor with retries, replaying recorded responses instead of calling the API."""
    data = TableFolder(spark, data_dir)
    sensor_requests = requests.with_source_url(backfill_requests(spark, data_dir))
    fetched = fetch_with_retries(
        sensor_requests, RecordedSource(data.read(RESPONSES)), new_scratch_path(spark)
    )
    return summarize_fetch_outcomes(data.sensors, fetched)


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines and parse the files into typed readings with lineage."""
    data = TableFolder(spark, data_dir)
    landing_path = new_scratch_path(spark)
    land_responses(data.responses, landing_path)
    parsed = materialize(
        responses.parse_responses(read_responses(spark, landing_path), data.sensors)
    )
    return responses.flatten(parsed.dropDuplicates(list(RESPONSES.key)))


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that a load quarantines, with their rejection reasons."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS])
    ingest.parse_and_quarantine_responses(warehouse, data.responses)
    quarantine = warehouse.read(quarantine_of(RESPONSES))
    return quarantine.select("response_id", "run_id", "sensor_id", "reason")


def truncated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that hit the page limit, each with the next window to request."""
    return responses.truncated_responses(TableFolder(spark, data_dir).responses)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and return the updated staging table."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS], copy=[READINGS])
    ingest.ingest_responses(warehouse, data.responses)
    return warehouse.read(READINGS)


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and return the ledger after their runs are opened and closed."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS], copy=[RUNS])
    ingest.ingest_responses(warehouse, data.responses)
    return warehouse.read(RUNS)


def ingest_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and summarize each run per sensor from the delivery log and quarantine."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS], copy=[READINGS])
    warehouse.declare(log.DELIVERY_LOG)
    ingest.ingest_responses(warehouse, data.responses)
    rejected = warehouse.read(quarantine_of(RESPONSES))
    delivery_log = warehouse.read(log.DELIVERY_LOG)
    return log.loads_per_sensor(
        data.read(RESPONSES), rejected, delivery_log, data.readings
    )


def refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the windows to refetch after rejected, missing or truncated responses."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS, RUNS])
    ingest.plan_refetch(warehouse, data.responses)
    return warehouse.read(refetch.REFETCH_WINDOWS)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries and return the staging table with latest content and first run ID."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data, link=[SENSORS], copy=[READINGS])
    ingest.merge_deliveries(warehouse, data.deliveries)
    return warehouse.read(READINGS)


def latest_run_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings added by the latest successful run, used by the data quality checks."""
    data = TableFolder(spark, data_dir)
    return ledger.latest_run_readings(data.readings, data.runs)


def run_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's delivered rows per sensor and in total; sensors without data get zero."""
    data = TableFolder(spark, data_dir)
    return deliveries.run_load_counts(data.deliveries, data.sensors)


def compact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivery log and return the stored version history of each reading."""
    data = TableFolder(spark, data_dir)
    warehouse = create_sandbox(data)
    ingest.store_reading_versions(warehouse, data.deliveries)
    return warehouse.read(deliveries.VERSIONS)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per sensor, how pending deliveries would change the stored readings."""
    data = TableFolder(spark, data_dir)
    return deliveries.revision_audit(data.deliveries, data.readings)


def approx_redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each reading is delivered, to help size the reload window."""
    return deliveries.redelivery_rate(TableFolder(spark, data_dir).deliveries)
