"""Tests for streaming jobs: state across micro-batches, restarts and out-of-order input."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from airshed.plans.stored_report import EXCEEDANCE_REPORT, rebuild_report
from airshed.plans.transform import transform
from airshed.sources import landing
from airshed.streaming import runner
from airshed.streaming.alerts import ALERTS, update_alerts
from airshed.streaming.freshness import SENSOR_STATUS, update_freshness
from airshed.streaming.index import HOURLY_INDEX, revise_index
from airshed.streaming.readings import revise_report, stage_responses
from airshed.streaming.replay import replay_deliveries
from airshed.tables import DELIVERIES, READINGS, RESPONSES, TEST_RESULTS, quarantine_of
from tests.network import SEED_TABLES, delivery
from tests.rows import FETCHED_AT, HOUR, at, result_element, make_df, response, values

NOON = "2026-05-31 12:00"
SEED_TABLES_WITHOUT_READINGS = {**SEED_TABLES, READINGS: []}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that lands deliveries and runs a streaming job until they are processed.

    Each call restarts the query from the same checkpoint.
    """

    def land_and_process(job, warehouse, *deliveries):
        landing_dir = str(tmp_path / "landed")
        landing.land_deliveries(make_df(spark, DELIVERIES, deliveries), landing_dir)
        stream_df = landing.stream_deliveries(spark, landing_dir)
        runner.start(
            job, warehouse, stream_df, str(tmp_path / "progress")
        ).awaitTermination()

    return land_and_process


def test_replay_processes_each_row_exactly_once_across_batches(spark, warehouse_of):
    log_df = make_df(
        spark, DELIVERIES, [delivery(n, "no2", NOON, n) for n in range(30)]
    )
    batches = []
    replay_deliveries(
        lambda _, df: batches.append(values(df, "value")), warehouse_of({}), log_df
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(30))


def test_batches_run_with_adaptive_execution(spark, warehouse_of):
    aqe_settings = []

    def record_aqe_setting(_, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    log_df = make_df(spark, DELIVERIES, [delivery(1, "no2", NOON, 1)])
    replay_deliveries(record_aqe_setting, warehouse_of({}), log_df, batches=1)
    assert aqe_settings == ["true"]


def test_batch_retry_is_idempotent_when_failure_follows_write(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(SEED_TABLES_WITHOUT_READINGS)
    landing_dir = str(tmp_path / "landed")

    def land_rows(*rows):
        landing.land_responses(make_df(spark, RESPONSES, rows), landing_dir)

    def run_stream(job):
        stream_df = landing.stream_responses(spark, landing_dir)
        runner.start(
            job, warehouse, stream_df, str(tmp_path / "progress")
        ).awaitTermination()

    def write_then_fail(*args):
        stage_responses(*args)
        raise ConnectionError("the cluster went away")

    land_rows(
        response(5, "no2", [result_element(at(NOON), 2)]), response(6, "stranger", [])
    )
    with pytest.raises(StreamingQueryException):
        run_stream(write_then_fail)
    land_rows(
        response(4, "no2", [result_element(at(NOON), 1)]),
        response(
            9,
            "no2",
            [result_element(at(NOON), 0)],
            run_id="earliest",
            fetched_at=FETCHED_AT,
        ),
    )
    run_stream(stage_responses)
    assert values(warehouse.read(READINGS), "run_id", "value") == [("earliest", 2)]
    assert values(warehouse.read(quarantine_of(RESPONSES)), "reason") == [
        "unknown_sensor"
    ]


def test_revision_lowers_exceedance_count_and_failed_check_is_non_blocking(
    feed, warehouse_of
):
    warehouse = warehouse_of(SEED_TABLES)
    transform(warehouse)
    rebuild_report(warehouse)

    def get_counts_and_failed_checks():
        no2_df = warehouse.read(EXCEEDANCE_REPORT).filter("parameter_name = 'no2'")
        failed_df = warehouse.read(TEST_RESULTS).filter("status = 'failed'")
        return values(no2_df, "year", "no_of_exceedances"), values(
            failed_df, "test_name"
        )

    feed(revise_report, warehouse, delivery(1, "no2", "2026-05-10 20:00", -5))
    assert get_counts_and_failed_checks() == (
        [(2026, 0)],
        ["concentrations_reasonable"],
    )
    feed(
        revise_report,
        warehouse,
        delivery(2, "no2", "2026-05-10 20:00", 201, hours_later=2),
        delivery(3, "no2", "2019-12-31 23:00", 201, hours_later=2),
    )
    assert get_counts_and_failed_checks() == ([(2019, 1), (2026, 1)], [])


def test_alert_is_raised_once_and_tracks_latest_version(feed, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES_WITHOUT_READINGS)

    def process_and_get_alerts(*deliveries):
        feed(update_alerts, warehouse, *deliveries)
        return values(warehouse.read(ALERTS), "raised_at", "latest_value", "state")

    assert process_and_get_alerts(delivery(3, "no2", NOON, 200, hours_later=3)) == []
    assert process_and_get_alerts(delivery(2, "no2", NOON, 300, hours_later=2)) == [
        (FETCHED_AT + 2 * HOUR, 200, "withdrawn")
    ]
    assert process_and_get_alerts(
        delivery(1, "no2", NOON, 300), delivery(4, "no2", NOON, 201, hours_later=4)
    ) == [(FETCHED_AT + HOUR, 201, "active")]


def test_late_arriving_load_moves_advanced_at_earlier(feed, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES_WITHOUT_READINGS)

    def process_and_get_status(*deliveries):
        feed(update_freshness, warehouse, *deliveries)
        status_df = warehouse.read(SENSOR_STATUS)
        return values(status_df, "sensor_id", "advanced_at", "idle_loads", "stale")

    event_time = "2026-05-31 20:00"
    assert process_and_get_status(delivery(1, "no2", event_time, 1, hours_later=6)) == [
        ("no2", FETCHED_AT + 6 * HOUR, 0, False),
        ("pm10", None, 0, True),
    ]
    assert process_and_get_status(delivery(2, "no2", event_time, 1, hours_later=-2))[
        0
    ] == (
        "no2",
        FETCHED_AT - 2 * HOUR,
        1,
        False,
    )
    assert process_and_get_status(
        delivery(3, "pm10", "2026-06-01 05:00", 1, hours_later=7)
    ) == [
        ("no2", FETCHED_AT - 2 * HOUR, 1, True),
        ("pm10", FETCHED_AT + 7 * HOUR, 0, False),
    ]


def test_hour_is_removed_from_index_when_its_only_reading_is_flagged(
    feed, warehouse_of
):
    warehouse = warehouse_of(SEED_TABLES_WITHOUT_READINGS)
    feed(revise_index, warehouse, delivery(1, "no2", NOON, 60))
    assert values(warehouse.read(HOURLY_INDEX), "hour_start", "index_level") == [
        (at(NOON), 3)
    ]
    feed(revise_index, warehouse, delivery(2, "no2", NOON, 60, has_flags=True))
    assert warehouse.read(HOURLY_INDEX).isEmpty()
