"""Tests for partition sizing and for writes that avoid a sort. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from airshed import tables
from airshed.ingestion.deliveries import compact
from airshed.ingestion.log import DELIVERY_LOG
from airshed.ingestion.versions import (
    group_by_reading,
    merge_versions,
    deliveries_to_versions,
)
from airshed.operators.joins import MAX_BROADCAST_BYTES_CONF
from airshed.operators.tasks import ROWS_PER_TASK_CONF
from airshed.plans import ingest
from airshed.plans.increments import get_run_responses
from airshed.plans.setup import create_sandbox
from airshed.plans.transform import rebuild_fact, overwrite_fact_weeks
from airshed.session import default_setting
from airshed.sources.folder import TableFolder
from airshed.sources.warehouse import Warehouse
from tests.rows import (
    HOUR,
    at,
    result_element,
    make_df,
    hourly,
    numbered,
    response,
    sensor,
    values,
    write_input_tables,
)

SENSOR_IDS = [f"sensor-{n:03}" for n in range(200)]
SENSOR_TABLES = {tables.SENSORS: [sensor(sensor_id) for sensor_id in SENSOR_IDS]}
MAX_ROWS_PER_TASK = 200
# In reverse key order, so that an unintended sort is detectable.
REVERSED_READINGS = hourly(SENSOR_IDS[0], "2026-05-05", [1, 2, 3])[::-1]


@pytest.fixture(autouse=True)
def _small_tasks(configure):
    configure({ROWS_PER_TASK_CONF: str(MAX_ROWS_PER_TASK)})


def readings(value: int) -> list[dict]:
    return [
        row
        for sensor_id in SENSOR_IDS
        for row in hourly(sensor_id, "2026-05-05", [value] * 5)
    ]


def deliveries(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, tables.DELIVERIES, numbered(rows, "delivery_id"))


def max_group_size(df: DataFrame, *group_cols) -> int:
    return max(values(df.groupBy(*group_cols).count(), "count"))


def test_compaction_scales_partition_count_with_log_size(spark):
    versions_df = compact(deliveries(spark, readings(1) + readings(2)))
    rows = values(
        versions_df.withColumn("task", spark_partition_id()), "task", "version", "value"
    )
    partition_ids = [partition_id for partition_id, *_ in rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= 2 * MAX_ROWS_PER_TASK
    assert sorted(row[1:] for row in rows) == [(1, 1)] * 1000 + [(2, 2)] * 1000


def test_default_setting_is_scoped_and_does_not_override_explicit_config(
    spark, configure
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_setting(spark, key, "7"):
        with default_setting(spark, key, "7"):
            pass
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
    configure({key: "3"})
    with default_setting(spark, key, "7"):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == "3"


def test_single_partition_run_is_repartitioned_across_all_cores(spark):
    rows = [response(n, "no2", [], run_id=f"run-{n // 2000}") for n in range(4000)]
    run_df = get_run_responses(
        make_df(spark, tables.RESPONSES, rows).coalesce(1), "run-1"
    )
    assert values(run_df, "response_id") == list(range(2000, 4000))
    assert (
        max_group_size(run_df, spark_partition_id())
        < 4000 / spark.sparkContext.defaultParallelism
    )


def collect_values_in_order(df: DataFrame) -> list:
    return [row.value for row in df.select("value").collect()]


@pytest.fixture
def staged_backwards(spark, warehouse_of):
    warehouse = warehouse_of(SENSOR_TABLES)
    df = make_df(spark, tables.READINGS, REVERSED_READINGS)
    warehouse.overwrite(tables.READINGS, df.coalesce(1), is_by_week=True)
    return warehouse


def test_fact_rebuild_does_not_sort(staged_backwards):
    rebuild_fact(staged_backwards)
    assert collect_values_in_order(staged_backwards.read(tables.FACT)) == [3, 2, 1]


def capture_merged_rows_by_task(
    monkeypatch, warehouse: Warehouse, log_df: DataFrame
) -> DataFrame:
    """Return the rows a streaming merge would write, with their partition ID in ``task``."""
    captured_dfs = []
    monkeypatch.setattr(
        Warehouse, "_replace_safely", lambda *args: captured_dfs.append(args[2])
    )
    ingest.merge_deliveries(warehouse, log_df, streaming=True)
    return captured_dfs[0].withColumn("task", spark_partition_id()).localCheckpoint()


def test_merge_balances_partitions_and_colocates_sensor_rows(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of({**SENSOR_TABLES, tables.READINGS: readings(1)})
    merged_df = capture_merged_rows_by_task(
        monkeypatch, warehouse, deliveries(spark, readings(2))
    )
    assert values(merged_df, "value") == [2] * 1000
    assert max_group_size(merged_df, "task") <= MAX_ROWS_PER_TASK
    assert (
        max_group_size(merged_df.select("sensor_id", "task").distinct(), "sensor_id")
        == 1
    )


def test_fact_partition_overwrite_does_not_sort(staged_backwards):
    overwrite_fact_weeks(
        staged_backwards, [date(2026, 5, 4)], staged_backwards.read(tables.SENSORS)
    )
    assert collect_values_in_order(staged_backwards.read(tables.FACT)) == [3, 2, 1]


def test_append_does_not_sort(spark, warehouse_of):
    warehouse = warehouse_of({})
    warehouse.append(
        tables.READINGS, make_df(spark, tables.READINGS, REVERSED_READINGS).coalesce(1)
    )
    assert collect_values_in_order(warehouse.read(tables.READINGS)) == [3, 2, 1]


def test_delivery_ids_are_sequential_across_partitions(spark, warehouse_of):
    warehouse = warehouse_of(SENSOR_TABLES)
    start = at("2026-05-05")
    rows = [
        response(
            n,
            sensor_id,
            [result_element(start + pos * HOUR, 5 * n + pos + 1) for pos in range(5)],
        )
        for n, sensor_id in enumerate(SENSOR_IDS)
    ]
    parsed = ingest.parse_and_quarantine_responses(
        warehouse, make_df(spark, tables.RESPONSES, rows * 2)
    )
    ingest.append_to_delivery_log(warehouse, parsed)
    log_rows = values(warehouse.read(DELIVERY_LOG), "delivery_id", "value")
    assert log_rows == [(n, n) for n in range(1, 1001)]


def test_history_import_does_not_sort(spark, tmp_path):
    source = TableFolder(
        spark, write_input_tables(tmp_path, {tables.READINGS: REVERSED_READINGS})
    )
    assert collect_values_in_order(
        create_sandbox(source, copy=[tables.READINGS]).read(tables.READINGS)
    ) == [3, 2, 1]


def test_history_import_handles_more_weeks_than_concurrent_writers(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "2"})
    mondays = [date(2026, 5, day) for day in (4, 11, 18, 25)]
    rows = [
        hourly(sensor_id, str(day), [day.day])[0]
        for sensor_id in SENSOR_IDS
        for day in mondays
    ]
    source = TableFolder(spark, write_input_tables(tmp_path, {tables.READINGS: rows}))
    warehouse = create_sandbox(source, copy=[tables.READINGS])
    for monday in mondays:
        assert (
            values(warehouse.read(tables.READINGS, [monday]), "value")
            == [monday.day] * 200
        )


def test_incoming_versions_are_deduplicated_in_bounded_partitions(spark, warehouse_of):
    log_df = deliveries(spark, readings(1) + readings(2))
    incoming_df = ingest.merge_deliveries(warehouse_of(SENSOR_TABLES), log_df).arrived
    assert values(incoming_df, "value") == [2] * 1000
    assert max_group_size(incoming_df, input_file_name()) <= MAX_ROWS_PER_TASK


def test_skewed_reading_key_is_partially_aggregated_before_shuffle(spark):
    log_df = deliveries(spark, hourly(SENSOR_IDS[0], "2026-05-05", [1]) * 1000)
    counts_df = group_by_reading(log_df, "delivery_id").count()
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan.split("Exchange")[1]
    assert values(counts_df, "count") == [1000]


def test_merge_splits_skewed_sensor_across_partitions(spark, warehouse_of, monkeypatch):
    start = at("2026-05-05")
    skewed_rows = [
        hourly(SENSOR_IDS[0], str(start + n * HOUR / 60), [1])[0] for n in range(1000)
    ]
    warehouse = warehouse_of({**SENSOR_TABLES, tables.READINGS: skewed_rows})
    updates_df = deliveries(spark, [{**row, "value": 2} for row in skewed_rows])
    merged_df = capture_merged_rows_by_task(monkeypatch, warehouse, updates_df)
    assert values(merged_df, "value") == [2] * 1000
    assert max_group_size(merged_df, "task") <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize(("broadcast_bytes", "shuffled"), [(200, 25), (0, 48)])
def test_large_merge_does_not_shuffle_unchanged_days(
    spark, configure, warehouse_of, broadcast_bytes, shuffled
):
    warehouse = warehouse_of(
        {tables.READINGS: hourly(SENSOR_IDS[0], "2026-05-04", [1] * 168)}
    )
    late_rows = hourly(SENSOR_IDS[0], "2026-05-04", [2])
    recent_rows = hourly(SENSOR_IDS[0], "2026-05-10", [3] * 24)
    group_counts = []

    def count_and_merge(grouped):
        group_counts.append(grouped.count().count())
        return merge_versions(grouped)

    configure({MAX_BROADCAST_BYTES_CONF: str(broadcast_bytes)})
    warehouse.merge(
        tables.READINGS,
        deliveries_to_versions(deliveries(spark, late_rows + recent_rows)),
        count_and_merge,
    )
    assert (
        values(warehouse.read(tables.READINGS), "value") == [1] * 143 + [2] + [3] * 24
    )
    assert group_counts == [shuffled]
