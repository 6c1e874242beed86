"""Tests for warehouse tables: which files each write changes, and recovery from failed writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from airshed.cli import main
from airshed.operators.joins import MAX_BROADCAST_BYTES_CONF
from airshed.plans.ingest import merge_deliveries
from airshed.plans.setup import EXCEEDANCE_VIEW, create_warehouse, create_sandbox
from airshed.plans.transform import rebuild_fact
from airshed.session import run_concurrently
from airshed.sources.folder import TableFolder
from airshed.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from airshed.sources.warehouse import (
    UnfinishedUpdateError,
    Warehouse,
    get_week_partitions_between,
)
from airshed.tables import DELIVERIES, FACT, READINGS, SENSORS
from tests.rows import (
    DAY,
    FETCHED_AT,
    at,
    make_df,
    hourly,
    numbered,
    reading,
    sensor,
    values,
    write_input_tables,
)

MONDAYS = [date(2026, 5, 4), date(2026, 5, 11), date(2026, 5, 18)]
THREE_WEEK_TABLES = {
    SENSORS: [sensor()],
    READINGS: [reading("no2", at("2026-05-04") + n * 7 * DAY, n) for n in range(3)],
}


def make_late_delivery(spark):
    late_row = reading(
        "no2", at("2026-05-19"), 9, run_id="run-b", fetched_at=FETCHED_AT + DAY
    )
    return make_df(spark, DELIVERIES, numbered([late_row], "delivery_id"))


def test_weeks_start_on_monday():
    assert get_week_partitions_between(date(2026, 5, 10), date(2026, 5, 18)) == MONDAYS


def test_new_catalog_discovers_existing_files(spark, warehouse_of):
    warehouse = warehouse_of(THREE_WEEK_TABLES)
    reopened = create_warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    assert values(reopened.read(READINGS), "value") == [0, 1, 2]
    assert values(reopened.read(READINGS, MONDAYS[1:2]), "value") == [1]


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    configure, warehouse_of
):
    def write_and_get_codecs() -> set[str]:
        readings_df = warehouse_of(THREE_WEEK_TABLES).read(READINGS)
        return {path.split(".")[-2] for path in readings_df.inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs() == {"snappy"}


def test_conflicting_or_invalid_warehouse_name_is_rejected(
    spark, warehouse_of, tmp_path
):
    with pytest.raises(ValueError, match="another root"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse_of({}).name)
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), "no; way")


def test_create_warehouse_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        create_warehouse(spark, str(tmp_path), "intruder")


def test_root_path_supports_special_characters(spark, tmp_path):
    warehouse = create_warehouse(spark, str(tmp_path / "o'hare 100% väli"), "odd_root")
    for table, rows in THREE_WEEK_TABLES.items():
        warehouse.overwrite(table, make_df(spark, table, rows))
    merge_deliveries(warehouse, make_late_delivery(spark))
    assert values(warehouse.read(READINGS), "value") == [0, 1, 2, 9]
    assert [path.name for path in tmp_path.iterdir()] == ["o'hare 100% väli"]


def test_linked_tables_are_read_only(spark, awkward_dir):
    warehouse = create_sandbox(TableFolder(spark, awkward_dir), link=[SENSORS])
    with pytest.raises(PermissionError):
        warehouse.truncate(SENSORS)
    assert not warehouse.read(SENSORS).isEmpty()


def test_scope_exit_drops_sandbox_and_preserves_source_files(spark, tmp_path):
    source = TableFolder(spark, write_input_tables(tmp_path, THREE_WEEK_TABLES))
    with scratch_scope():
        warehouse = create_sandbox(source, link=[SENSORS], copy=[READINGS])
    assert not spark.catalog.databaseExists(warehouse.database("mart"))
    assert not Path(urlsplit(warehouse.root).path).exists()
    assert (source.sensors.count(), source.readings.count()) == (1, 3)


def test_merge_rewrites_only_affected_partitions_and_removes_pending_files(
    spark, warehouse_of
):
    warehouse = warehouse_of(THREE_WEEK_TABLES)
    files_before = set(warehouse.read(READINGS).inputFiles())
    assert merge_deliveries(warehouse, make_late_delivery(spark)).weeks == MONDAYS[2:]
    replaced_files = files_before - set(warehouse.read(READINGS).inputFiles())
    assert replaced_files and all("week=2026-05-18" in path for path in replaced_files)
    assert not list(Path(urlsplit(warehouse.root).path).glob("pending/*/*"))


def test_late_reading_rewrites_one_bucket_of_its_week_partition(spark, tmp_path):
    root = str(tmp_path / "large")
    sensor_ids = ["no2", *(f"other-{n}" for n in range(39))]
    initial_warehouse = create_warehouse(spark, root, "large", buckets=8)
    rows = [
        reading(sensor_id, at(f"{monday} 12:00"), 1)
        for sensor_id in sensor_ids
        for monday in MONDAYS
    ]
    initial_warehouse.overwrite(
        SENSORS, make_df(spark, SENSORS, map(sensor, sensor_ids))
    )
    initial_warehouse.overwrite(READINGS, make_df(spark, READINGS, rows))

    warehouse = create_warehouse(spark, root, "large_again")
    files_before = set(warehouse.read(READINGS).inputFiles())
    merge_deliveries(warehouse, make_late_delivery(spark))
    assert (
        len(files_before),
        len(files_before - set(warehouse.read(READINGS).inputFiles())),
    ) == (24, 1)
    assert values(TableFolder(spark, root).readings, "value") == [1] * 120 + [9]

    warehouse.update(READINGS, lambda df: df.filter("value = 9"), MONDAYS[2:])
    assert values(warehouse.read(READINGS), "value") == [1] * 80 + [9]
    with pytest.raises(ValueError, match="8 buckets"):
        create_warehouse(spark, root, "large", buckets=2)


def test_merge_can_broadcast_some_weeks_and_shuffle_others(
    spark, configure, warehouse_of
):
    warehouse = warehouse_of(THREE_WEEK_TABLES)
    log_rows = hourly("no2", "2026-05-04 01:00", [7]) + hourly(
        "no2", "2026-05-18", [8] * 30
    )
    configure({MAX_BROADCAST_BYTES_CONF: "200"})
    merge_deliveries(
        warehouse, make_df(spark, DELIVERIES, numbered(log_rows, "delivery_id"))
    )
    assert values(warehouse.read(READINGS), "value") == [0, 1, 7] + [8] * 30


def test_update_can_empty_partition_and_overwrite_drops_old_partitions(
    spark, warehouse_of
):
    warehouse = warehouse_of(THREE_WEEK_TABLES)
    warehouse.update(READINGS, lambda df: df.filter("value <> 1"), MONDAYS[:2])
    assert values(warehouse.read(READINGS), "value") == [0, 2]
    warehouse.overwrite(
        READINGS, make_df(spark, READINGS, THREE_WEEK_TABLES[READINGS][1:2])
    )
    assert values(warehouse.read(READINGS), "value") == [1]


@pytest.fixture
def stopped_midway(spark, warehouse_of, monkeypatch) -> Warehouse:
    """Return a warehouse whose merge failed after deleting a week partition's old files."""
    warehouse = warehouse_of(THREE_WEEK_TABLES)

    def clear_partition_then_fail(self, table, *_):
        self._clear(table, week=MONDAYS[2])
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_insert", clear_partition_then_fail)
        merge_deliveries(warehouse, make_late_delivery(spark))
    assert values(spark.table(warehouse.identifier(READINGS)), "value") == [0, 1]
    return create_warehouse(spark, warehouse.root, f"{warehouse.name}_again")


def test_partially_written_table_is_unreadable_until_recovered(spark, stopped_midway):
    warehouse_args = [stopped_midway.root, "--name", stopped_midway.name]
    for reader in (stopped_midway, TableFolder(spark, stopped_midway.root)):
        with pytest.raises(UnfinishedUpdateError, match="raw_readings"):
            reader.read(READINGS)
    assert main(["query", "measurement_kpis", stopped_midway.root], spark) == 1
    assert main(["recover", *warehouse_args], spark) == 0
    assert values(TableFolder(spark, stopped_midway.root).readings, "value") == [
        0,
        1,
        2,
        9,
    ]


def test_rerun_after_failed_merge_preserves_existing_rows(spark, stopped_midway):
    merge_deliveries(stopped_midway, make_late_delivery(spark))
    assert values(stopped_midway.read(READINGS), "value") == [0, 1, 2, 9]


def test_truncate_discards_pending_update(stopped_midway):
    stopped_midway.truncate(READINGS)
    stopped_midway.recover(READINGS)
    assert stopped_midway.read(READINGS).isEmpty()


@pytest.mark.parametrize(
    ("remedy", "left"),
    [(rebuild_fact, [0, 1, 2]), (lambda warehouse: warehouse.truncate(FACT), [])],
)
def test_partially_rebuilt_mart_is_unreadable(
    spark, warehouse_of, monkeypatch, remedy, left
):
    warehouse = warehouse_of(THREE_WEEK_TABLES)

    def fail_insert(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_insert", fail_insert)
        rebuild_fact(warehouse)
    for reader in (warehouse, TableFolder(spark, warehouse.root)):
        with pytest.raises(UnfinishedUpdateError, match="rebuild of fact_measurement"):
            reader.read(FACT)
    with pytest.raises(UnfinishedUpdateError):
        warehouse.view(EXCEEDANCE_VIEW)
    remedy(warehouse)
    assert values(warehouse.read(FACT), "value") == left


def test_scratch_scope_cleans_up_only_its_own_files(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_DIR: str(tmp_path)})
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert len(list(tmp_path.glob("airshed/*"))) == 2
    assert len(list(tmp_path.glob("airshed/*"))) == 1
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
