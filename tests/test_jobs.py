"""Tests for the warehouse batch jobs: idempotency, failure recovery and end-to-end runs."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from airshed import tables
from airshed.ingestion.deliveries import VERSIONS, compact
from airshed.ingestion.log import DELIVERY_LOG
from airshed.plans import ingest, scheduled
from airshed.plans.backlog import BACKLOG, get_stale_weeks
from airshed.plans.dimensions import load_dimensions, summarize_dimension_loads
from airshed.plans.quality import (
    QualityGateError,
    enforce_quality_gate,
    store_pending_run_results,
    run_checks,
    validate_and_route_inputs,
)
from airshed.plans.reset import reset
from airshed.plans.setup import EXCEEDANCE_VIEW, build_inventory
from airshed.plans.stored_report import EXCEEDANCE_REPORT, rebuild_report
from airshed.plans.transform import rebuild_fact, refresh_marts, relabel_fact, transform
from airshed.quality.checks import RUN_RESULTS
from airshed.sources.folder import TableFolder
from airshed.sources.warehouse import Warehouse
from airshed.tables import (
    DAILY,
    DELIVERIES,
    FACT,
    LIMIT_UPDATES,
    LIMITS,
    LOCATION_UPDATES,
    READINGS,
    RESPONSES,
    RUNS,
    SENSOR_UPDATES,
    SENSORS,
    TEST_RESULTS,
    accepted_of,
    quarantine_of,
)
from tests.network import SEED_TABLES, delivery, snapshot_tables
from tests.rows import (
    FETCHED_AT,
    HOUR,
    at,
    result_element,
    make_df,
    location,
    numbered,
    response,
    rule,
    sensor,
    values,
)


def stop(*_, **__):
    raise ConnectionError("the cluster went away")


def responses(spark):
    revision = [
        result_element(at("2026-05-10 20:00"), 20),
        result_element(at("2026-05-12 08:00"), 300),
    ]
    return make_df(
        spark, RESPONSES, [response(1, "no2", revision), response(2, "pm10", "")] * 2
    )


def make_sensor_relocation_update(spark):
    return make_df(
        spark, SENSOR_UPDATES, [sensor("no2", location_id="harbour", update_id=1)]
    )


def test_load_dimensions_is_idempotent_for_dimension_and_quarantine_tables(
    spark, warehouse_of, awkward_dir
):
    warehouse = warehouse_of(SEED_TABLES)
    updates = TableFolder(spark, awkward_dir).updates
    output_tables = (*tables.DIMENSIONS, *map(quarantine_of, tables.UPDATES))
    load_dimensions(warehouse, updates)
    first_snapshot = snapshot_tables(warehouse, *output_tables)
    summary_df = summarize_dimension_loads(
        warehouse, load_dimensions(warehouse, updates)
    )
    assert values(summary_df, "inserted", "changed") == [(0, 0)] * 4
    assert snapshot_tables(warehouse, *output_tables) == first_snapshot and all(
        first_snapshot.values()
    )
    limit_ids = values(warehouse.read(LIMITS), "limit_id")
    assert len(limit_ids) > 2 and limit_ids == list(range(1, len(limit_ids) + 1))


def test_merge_preserves_original_run_id_and_is_idempotent(spark, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)
    deliveries = [
        delivery(1, "no2", "2026-05-10 20:00", -1),
        delivery(2, "no2", "2026-05-10 21:00", 99, hours_later=-1),
        delivery(3, "pm10", "2026-04-01 10:00", None, hours_later=0),
        delivery(4, "no2", None, 1),
        delivery(5, "stranger", "2026-05-10 20:00", 1),
    ]
    for _ in range(2):
        ingest.merge_deliveries(warehouse, make_df(spark, DELIVERIES, deliveries))
        assert values(warehouse.read(READINGS), "value", "run_id", "fetched_at") == [
            (None, "run-a", FETCHED_AT),
            (-1, "run-a", FETCHED_AT + HOUR),
            (30, "run-a", FETCHED_AT),
        ]
        assert values(
            warehouse.read(quarantine_of(DELIVERIES)), "delivery_id", "reason"
        ) == [
            (4, "period_from missing, period_to missing"),
            (5, "sensor_id unknown"),
        ]


def test_ingestion_tracks_run_status_and_resumes_after_failure(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(SEED_TABLES)
    statuses_during_load = []

    def get_run_record(*columns):
        return values(warehouse.read(RUNS).filter("run_id = 'run-b'"), *columns)

    def capture_status_and_fail(*_):
        statuses_during_load.extend(get_run_record("status"))
        stop()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest, "merge_responses", capture_status_and_fail)
        ingest.ingest_responses(warehouse, responses(spark))
    assert statuses_during_load == ["running"]
    assert get_run_record("status", "message") == [
        ("error", "ConnectionError: the cluster went away")
    ]

    ingest.ingest_responses(warehouse, responses(spark))
    assert get_run_record("message") == [
        "Sensors: 2. Rows loaded: 2. Responses refused: 1, the first for not_json_object."
    ]
    assert values(warehouse.read(READINGS), "value") == [20, 30, 60, 300]
    assert values(warehouse.read(quarantine_of(RESPONSES)), "response_id", "body") == [
        (2, "")
    ]


def test_refresh_updates_only_affected_days_and_matches_full_rebuild(
    spark, warehouse_of
):
    warehouse = warehouse_of(SEED_TABLES)
    transform(warehouse)
    computed_at_before = dict(
        values(warehouse.read(DAILY), "measure_date", "computed_at")
    )
    deliveries = [
        delivery(1, "no2", "2026-05-10 19:00", 50),
        delivery(2, "no2", "2026-05-10 21:00", 30, has_flags=True),
    ]
    merge_result = ingest.merge_deliveries(
        warehouse, make_df(spark, DELIVERIES, deliveries)
    )
    assert values(
        refresh_marts(warehouse, merge_result), "measure_date", "avg_value", "action"
    ) == [
        (date(2026, 5, 10), 150, "updated"),
        (date(2026, 5, 11), None, "deleted"),
    ]
    computed_at_after = dict(
        values(warehouse.read(DAILY), "measure_date", "computed_at")
    )
    assert computed_at_after[date(2026, 4, 1)] == computed_at_before[date(2026, 4, 1)]
    assert computed_at_after[date(2026, 5, 10)] > computed_at_before[date(2026, 5, 10)]

    refreshed_snapshot = snapshot_tables(warehouse, FACT, DAILY)
    transform(warehouse)
    assert snapshot_tables(warehouse, FACT, DAILY) == refreshed_snapshot


def test_sensor_correction_is_applied_to_historical_rows(spark, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)
    scheduled.catch_up(warehouse)
    load_dimensions(warehouse, {SENSOR_UPDATES: make_sensor_relocation_update(spark)})
    assert get_stale_weeks(warehouse) == [date(2026, 5, 4)]
    scheduled.catch_up(warehouse)
    assert values(warehouse.read(DAILY), "location_id", "measurement_count") == [
        ("harbour", 2),
        ("town", 1),
    ]
    corrected_snapshot = snapshot_tables(warehouse, FACT, DAILY)
    transform(warehouse)
    assert snapshot_tables(warehouse, FACT, DAILY) == corrected_snapshot


def test_relabel_fact_matches_rebuild_with_updated_sensors(spark, warehouse_of):
    updated_sensors = [sensor("no2", location_id="harbour"), sensor("pm10")]
    relabelled = warehouse_of(SEED_TABLES)
    rebuilt = warehouse_of({**SEED_TABLES, SENSORS: updated_sensors})
    for warehouse in (relabelled, rebuilt):
        rebuild_fact(warehouse)
    relabel_fact(relabelled, make_df(spark, SENSORS, updated_sensors))
    assert snapshot_tables(relabelled, FACT) == snapshot_tables(rebuilt, FACT)


def test_exceedance_view_reflects_current_fact_and_limits(spark, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)

    def get_exceedance_counts():
        return values(
            warehouse.view(EXCEEDANCE_VIEW), "limit_value", "no_of_exceedances"
        )

    assert get_exceedance_counts() == []
    transform(warehouse)
    assert get_exceedance_counts() == [(50, 1), (200, 1)]
    warehouse.overwrite(
        LIMITS, make_df(spark, LIMITS, [rule("no2", "1_hour", 10, limit_id=1)])
    )
    assert get_exceedance_counts() == [(10, 2)]


def failed_checks(warehouse) -> dict[str, int]:
    failed_df = warehouse.read(TEST_RESULTS).filter("status = 'failed'")
    return dict(values(failed_df, "test_name", "failed_rows"))


def test_empty_warehouse_fails_all_has_rows_checks(warehouse_of):
    warehouse = warehouse_of({})
    with pytest.raises(QualityGateError, match="No check results"):
        enforce_quality_gate(warehouse)
    run_checks(warehouse)
    table_names = [*(table.name for table in tables.DIMENSIONS), "parameter_values_raw"]
    assert failed_checks(warehouse) == {
        f"{table_name}_has_rows": 1 for table_name in table_names
    }


def test_invalid_data_fails_duplicate_range_and_null_checks(spark, warehouse_of):
    negative_reading = {**SEED_TABLES[READINGS][0], "value": -1}
    daily_row = {
        "location_id": "town",
        "parameter_name": "no2",
        "measure_date": date(2026, 5, 1),
    }
    warehouse = warehouse_of(
        {**SEED_TABLES, READINGS: [negative_reading] * 3, DAILY: [daily_row]}
    )
    for _ in range(2):
        run_checks(
            warehouse,
            report=make_df(
                spark, EXCEEDANCE_REPORT, [{}, {}, {"no_of_exceedances": 0}]
            ),
        )
    assert warehouse.read(TEST_RESULTS).count() == 9
    assert failed_checks(warehouse) == {
        "check_for_duplicates": 1,
        "concentrations_reasonable": 3,
        "max_min_not_null": 1,
        "no_of_exceedances_not_null": 2,
    }
    with pytest.raises(QualityGateError, match=r"concentrations_reasonable \(3\)"):
        enforce_quality_gate(warehouse)


def test_every_input_row_is_either_accepted_or_quarantined(
    spark, warehouse_of, awkward_dir
):
    warehouse = warehouse_of({})
    data = TableFolder(spark, awkward_dir)
    inputs = {DELIVERIES: data.deliveries, **data.updates}
    for _ in range(2):
        validate_and_route_inputs(warehouse, inputs)
    for table, input_df in inputs.items():
        quarantined_df = warehouse.read(quarantine_of(table)).drop("reason")
        assert values(
            warehouse.read(accepted_of(table)).union(quarantined_df)
        ) == values(input_df)


def test_accepted_rows_accumulate_across_batches_without_duplicates(
    spark, warehouse_of
):
    warehouse = warehouse_of({})
    for sensor_id in ("first", "second", "first"):
        inputs = {
            SENSOR_UPDATES: [sensor(sensor_id, update_id=1)],
            DELIVERIES: [delivery(1, sensor_id, "2026-05-10 20:00", 5)],
        }
        validate_and_route_inputs(
            warehouse, {t: make_df(spark, t, rows) for t, rows in inputs.items()}
        )
    for table in inputs:
        assert values(warehouse.read(accepted_of(table)), "sensor_id") == [
            "first",
            "second",
        ]


def test_rechecking_a_run_overwrites_its_result(spark, warehouse_of):
    warehouse = warehouse_of({})
    deliveries = [
        delivery(n, "no2", "2026-05-10 20:00", 5, hours_later=min(n, 2))
        for n in (1, 2, 3)
    ]
    store_pending_run_results(warehouse, make_df(spark, DELIVERIES, deliveries[:2]))
    store_pending_run_results(warehouse, make_df(spark, DELIVERIES, deliveries[1:]))
    results = values(warehouse.read(RUN_RESULTS), "run_id", "passed")
    assert results == [("run-1", True), ("run-2", False)]


def test_compaction_result_is_unchanged_when_hot_keys_are_split(spark, awkward_dir):
    deliveries_df = TableFolder(spark, awkward_dir).deliveries
    assert values(compact(deliveries_df, rows_per_task=2)) == values(
        compact(deliveries_df)
    )


def test_compaction_preserves_versions_of_unaffected_readings(spark, warehouse_of):
    warehouse = warehouse_of({})
    for period_from in ("2026-04-01 10:00", "2026-04-01 11:00", "2026-05-01 10:00"):
        deliveries = [
            delivery(n, "no2", period_from, value, n)
            for n, value in enumerate([5, 5, None, 5])
        ]
        ingest.store_reading_versions(warehouse, make_df(spark, DELIVERIES, deliveries))
    assert values(
        warehouse.read(VERSIONS), "version", "value", "times_delivered"
    ) == sorted([(1, 5, 2), (2, None, 1), (3, 5, 1)] * 3)


def test_incremental_compaction_matches_full_compaction(
    spark, warehouse_of, awkward_dir
):
    warehouse = warehouse_of({})
    deliveries_df = TableFolder(spark, awkward_dir).deliveries
    fetch_times = sorted(values(deliveries_df, "fetched_at"))
    earlier_df = deliveries_df.filter(
        deliveries_df.fetched_at <= fetch_times[len(fetch_times) // 2]
    )
    later_df = deliveries_df.exceptAll(earlier_df)
    assert not later_df.isEmpty()
    expected = values(compact(deliveries_df), *VERSIONS.columns)
    ingest.store_reading_versions(warehouse, earlier_df)
    for batch_df in (later_df, deliveries_df):
        ingest.store_reading_versions(warehouse, batch_df)
        assert values(warehouse.read(VERSIONS)) == expected


def test_late_arriving_revision_splits_existing_version(spark, warehouse_of):
    warehouse = warehouse_of({})
    deliveries = [
        delivery(n, "no2", "2026-04-01 10:00", v, n)
        for n, v in enumerate([5, 5, 6, 5, 7])
    ]
    for batch in (
        [deliveries[0], deliveries[1], deliveries[3]],
        [deliveries[2], deliveries[4]],
    ):
        ingest.store_reading_versions(warehouse, make_df(spark, DELIVERIES, batch))
    assert values(
        warehouse.read(VERSIONS), "version", "value", "run_id", "times_delivered"
    ) == [
        (1, 5, "run-0", 2),
        (2, 6, "run-2", 1),
        (3, 5, "run-3", 1),
        (4, 7, "run-4", 1),
    ]


def test_retry_after_partial_append_logs_each_delivery_exactly_once(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(SEED_TABLES)
    original_append = Warehouse.append
    parsed = ingest.parse_and_quarantine_responses(warehouse, responses(spark))

    def append_partially_and_fail(self, table, df):
        original_append(
            self, table, df.filter("pos = 0") if table is DELIVERY_LOG else df
        )
        if table is DELIVERY_LOG:
            stop()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "append", append_partially_and_fail)
        ingest.append_to_delivery_log(warehouse, parsed)
    for _ in range(2):
        ingest.append_to_delivery_log(warehouse, parsed)
        assert values(warehouse.read(DELIVERY_LOG), "delivery_id", "value") == [
            (1, 20),
            (3, 300),
        ]


def test_reset_keeps_only_dimensions_and_allows_reingestion(spark, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)
    transform(warehouse)
    rebuild_report(warehouse)
    for _ in range(2):
        reset(warehouse)
    non_empty_tables = values(
        build_inventory(warehouse).filter("row_count > 0"), "relation"
    )
    assert non_empty_tables == sorted(table.name for table in tables.DIMENSIONS)
    assert warehouse.read(EXCEEDANCE_REPORT).isEmpty()
    ingest.ingest_responses(warehouse, responses(spark))
    assert values(warehouse.read(READINGS), "value") == [20, 300]


def test_step_failure_skips_downstream_steps_and_rerun_recovers(
    spark, warehouse_of, monkeypatch
):
    updates = {SENSOR_UPDATES: make_sensor_relocation_update(spark)}
    load = partial(ingest.ingest_responses, responses=responses(spark))
    baseline = warehouse_of(SEED_TABLES)
    interrupted = warehouse_of(SEED_TABLES)
    with pytest.raises(ingest.LoadError):
        scheduled.run_all(baseline, updates, load)

    steps = [
        (ingest, "merge_responses"),
        (scheduled, "transform"),
        (scheduled, "run_checks"),
    ]
    for module, step in steps:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(module, step, stop)
            scheduled.run_all(interrupted, updates, load)
        assert interrupted.read(TEST_RESULTS).isEmpty()
    with pytest.raises(ingest.LoadError, match="run-b .* not_json_object"):
        scheduled.run_all(interrupted, updates, load)

    tables_to_compare = (*tables.CORE_TABLES, quarantine_of(RESPONSES), DELIVERY_LOG)
    assert snapshot_tables(interrupted, *tables_to_compare) == snapshot_tables(
        baseline, *tables_to_compare
    )


def test_only_first_incremental_run_triggers_full_rebuild(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(SEED_TABLES)
    rebuilds = []
    monkeypatch.setattr(scheduled, "transform", lambda w: rebuilds.append(transform(w)))

    def make_loader(month: int):
        deliveries = [delivery(month, "no2", f"2026-0{month}-20 10:00", 300, month)]
        return partial(
            ingest.merge_deliveries, deliveries=make_df(spark, DELIVERIES, deliveries)
        )

    def run_and_count_rebuilds(month: int, updates) -> int:
        scheduled.run_increment(warehouse, updates, make_loader(month))
        stored_report = values(warehouse.read(EXCEEDANCE_REPORT))
        assert stored_report == values(
            warehouse.view(EXCEEDANCE_VIEW), *EXCEEDANCE_REPORT.columns
        )
        assert values(warehouse.read(EXCEEDANCE_REPORT), "no_of_exceedances") == [
            1,
            1 + month,
        ]
        assert sum(values(warehouse.read(DAILY), "measurement_count")) == 3 + month
        return len(rebuilds)

    location_updates = numbered(
        [location(location_name="New Town"), location("village")], "update_id"
    )
    new_sensors = [sensor("new", "no2", "village", update_id=1)]
    non_invalidating_updates = {
        LOCATION_UPDATES: make_df(spark, LOCATION_UPDATES, location_updates),
        SENSOR_UPDATES: make_df(spark, SENSOR_UPDATES, new_sensors),
    }
    assert run_and_count_rebuilds(1, {}) == 1
    assert (
        run_and_count_rebuilds(
            2, {SENSOR_UPDATES: make_sensor_relocation_update(spark)}
        )
        == 1
    )

    # The next run catches up on both a failed run and a load made outside any scheduled run.
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(scheduled, "refresh_report", stop)
        run_and_count_rebuilds(3, {})
    make_loader(4)(warehouse)
    assert run_and_count_rebuilds(5, non_invalidating_updates) == 1


@pytest.mark.parametrize(
    "source, update, behind",
    [
        (LOCATION_UPDATES, location(location_name="New Town"), []),
        (LOCATION_UPDATES, location(zone="UTC"), [date(2026, 3, 30), date(2026, 5, 4)]),
        (LIMIT_UPDATES, rule("pm10", "1_hour", 5), None),
    ],
)
def test_backlog_tracks_weeks_affected_by_dimension_update(
    spark, warehouse_of, source, update, behind
):
    warehouse = warehouse_of(SEED_TABLES)
    warehouse.truncate(BACKLOG)
    load_dimensions(
        warehouse, {source: make_df(spark, source, numbered([update], "update_id"))}
    )
    assert get_stale_weeks(warehouse) == behind
