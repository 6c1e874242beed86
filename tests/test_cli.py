"""End-to-end CLI tests, from warehouse creation to reporting."""

from __future__ import annotations

import pytest

from airshed.cli import API_KEY_VARIABLE, API_URL_VARIABLE, main, discover_queries
from airshed.dashboard.figures import SUMMARY
from airshed.ingestion.deliveries import VERSIONS
from airshed.ingestion.refetch import REFETCH_WINDOWS
from airshed.plans.publish import FORECAST
from airshed.sources import files, landing
from airshed.sources.folder import TableFolder
from airshed.sources.warehouse import table_location
from airshed.streaming.alerts import ALERTS
from airshed.tables import DELIVERIES, FACT, RESPONSES, RUNS, SENSORS, TEST_RESULTS
from tests.network import SEED_TABLES, delivery
from tests.rows import at, result_element, make_df, response, run, sensor, values

TARTU_NO2_SENSOR_ID = "35307"


def test_warehouse_lifecycle(spark, tmp_path, capsys):
    responses_dir, deliveries_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "log", "progress")
    )

    def run_cli(command: str, *args: str) -> int:
        return main(
            [command, str(tmp_path / "warehouse"), *args, "--name", "by_hand"], spark
        )

    def collect_table(name: str, *columns: str) -> list:
        return values(spark.table(f"by_hand_{name}"), *columns)

    assert run_cli("create") == 0
    assert run_cli("dimensions", "--starter") == 0
    assert run_cli("test") == 1

    valid_response = response(
        1, TARTU_NO2_SENSOR_ID, [result_element(at("2026-05-01 10:00"), 250)]
    )
    landing.land_responses(make_df(spark, RESPONSES, [valid_response]), responses_dir)
    assert run_cli("run-all", "--starter", "--responses", responses_dir) == 0
    assert (
        len(collect_table("mart.dim_sensor")) == 15
        and len(collect_table("mart.dim_parameter_limits")) == 8
    )
    capsys.readouterr()
    assert run_cli("check") == 0
    assert "annual_mean_exceeded" in capsys.readouterr().out

    revision = delivery(1, TARTU_NO2_SENSOR_ID, "2026-05-01 10:00", 25, hours_later=2)
    landing.land_deliveries(make_df(spark, DELIVERIES, [revision]), deliveries_dir)
    assert run_cli("stream", "report", deliveries_dir, checkpoint_dir) == 0
    assert collect_table("mart.limit_exceedances", "result") == ["within_limits"] * 2
    assert collect_table("mart.v_parameter_min_max", "location_name", "avg_value") == [
        ("Tartu", 25)
    ]

    assert run_cli("reset") == 0
    assert run_cli("ingest", "--deliveries", deliveries_dir) == 0
    assert run_cli("transform", "--incremental") == 0
    assert collect_table("mart.fact_measurement", "run_id") == ["run-2"]


def test_error_response_fails_job_but_valid_data_reaches_streams(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(SEED_TABLES)
    responses_dir = str(tmp_path / "in")
    warehouse_args = [warehouse.root, "--name", warehouse.name]
    valid_response = response(
        1,
        "no2",
        [
            result_element(at("2026-05-12 10:00"), 250),
            result_element(at("2026-05-12"), 9),
        ],
    )
    error_response = response(2, "pm10", None, error="HTTP 401: Unauthorized")
    landing.land_responses(
        make_df(spark, RESPONSES, [valid_response, error_response]), responses_dir
    )

    assert main(["run-all", *warehouse_args, "--responses", responses_dir], spark) == 1
    assert values(warehouse.read(TEST_RESULTS), "status") == ["passed"] * 9
    assert values(warehouse.read(FACT), "value") == [9, 30, 60, 250, 250]
    assert main(["ingest", *warehouse_args, "--responses", responses_dir], spark) == 1

    deliveries_dir = table_location(warehouse.root, DELIVERIES)
    checkpoint_dir = str(tmp_path / "progress")
    assert (
        main(
            [
                "stream",
                warehouse.root,
                "alerts",
                deliveries_dir,
                checkpoint_dir,
                *warehouse_args[1:],
            ],
            spark,
        )
        == 0
    )
    assert values(warehouse.read(ALERTS), "latest_value", "state") == [(250, "active")]
    counts = discover_queries()["run_load_counts"](spark, warehouse.root)
    assert values(counts, "sensor_id", "delivered") == [("no2", 2), ("pm10", 0)]
    assert (
        main(["compact", warehouse.root, deliveries_dir, *warehouse_args[1:]], spark)
        == 0
    )
    assert values(warehouse.read(VERSIONS), "value", "times_delivered") == [
        (9, 1),
        (250, 1),
    ]

    assert (
        main(
            ["plan-refetch", warehouse.root, responses_dir, *warehouse_args[1:]], spark
        )
        == 0
    )
    assert values(warehouse.read(REFETCH_WINDOWS), "sensor_id", "reason") == [
        ("pm10", "refused")
    ]


def test_check_job_writes_all_listings_without_truncation(
    spark, warehouse_of, tmp_path
):
    sensor_ids = sorted(str(n) for n in range(120))
    tied_runs = [run(f"run-{n}") for n in range(7)]
    warehouse = warehouse_of(
        {SENSORS: [sensor(sensor_id) for sensor_id in sensor_ids], RUNS: tied_runs}
    )
    output = tmp_path / "listings"
    options = ["--name", warehouse.name, "--output", str(output)]
    assert main(["check", warehouse.root, *options], spark) == 0
    listings = {path.name: spark.read.parquet(str(path)) for path in output.iterdir()}
    assert set(listings) == {
        "runs",
        "sensors",
        "locations",
        "daily",
        "exceedances",
        "checks",
    }
    assert values(listings["sensors"], "position", "sensor_id") == list(
        enumerate(sensor_ids, 1)
    )
    assert listings["runs"].columns == ["position", *RUNS.columns]
    latest_runs = [(n, f"run-{7 - n}") for n in range(1, 6)]
    assert values(listings["runs"], "position", "run_id") == latest_runs


def test_warehouse_reports_and_forecast(spark, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)
    warehouse_args = [warehouse.root, "--name", warehouse.name]
    queries = discover_queries()
    report = queries["limit_exceedances"](spark, warehouse.root)
    assert values(report, "no_of_exceedances") == [1, 1]
    assert values(queries["daily_stats"](spark, warehouse.root), "avg_value") == [
        30,
        60,
        250,
    ]

    assert main(["summarise", *warehouse_args], spark) == 0
    assert max(values(warehouse.read(SUMMARY), "readings")) == 2

    for _ in range(2):
        assert main(["outlook", *warehouse_args, "2026-04-02"], spark) == 0
    ((pollutant, predicted, probability),) = values(
        warehouse.read(FORECAST), "parameter_name", "predicted", "probability"
    )
    assert (pollutant, predicted, probability) == (
        "pm10",
        pytest.approx(60),
        pytest.approx(0.5),
    )
    assert len(files.list_names(spark, f"{warehouse.root}/models")) == 1


def test_reads_dimension_updates_from_csv(spark, tmp_path):
    csv_path = tmp_path / "location_updates.csv"
    with pytest.raises(FileNotFoundError):
        dict(TableFolder(spark, str(tmp_path)).updates)

    header = (
        "update_id,location_id,location_name,latitude,longitude,country_code,timezone\n"
    )
    row = '1,07,"Väike ""Park"", west",58.5,26,XA,UTC\n'
    csv_path.write_text(header + row, encoding="utf-8")
    (updates,) = TableFolder(spark, str(tmp_path)).updates.values()
    assert values(updates) == [(1, "07", 'Väike "Park", west', 58.5, 26, "XA", "UTC")]

    csv_path.write_text(
        header.replace("latitude,longitude", "longitude,latitude") + row, "utf-8"
    )
    (updates,) = TableFolder(spark, str(tmp_path)).updates.values()
    with pytest.raises(Exception, match="CSV header does not conform"):
        updates.collect()


def test_query_writes_parquet_output(spark, tmp_path, awkward_dir):
    output = str(tmp_path / "result")
    assert (
        main(["query", "measurement_kpis", awkward_dir, "--output", output], spark) == 0
    )
    assert spark.read.parquet(output).count() == 1


def test_live_ingest_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(API_URL_VARIABLE, "https://air.example/v3")
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        main(["ingest", str(tmp_path), "--name", "keyless"], spark)
