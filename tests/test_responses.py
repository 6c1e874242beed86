"""Tests for building requests, fetching and parsing.

The API key is fake, and some response bodies are intentionally malformed.
"""

from __future__ import annotations

import io
import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from uuid import uuid4

import pytest

from airshed import cli
from airshed.ingestion.refetch import REFETCH_WINDOWS
from airshed.ingestion.requests import (
    find_missing_windows,
    build_trailing_requests,
    with_source_url,
)
from airshed.ingestion.responses import flatten, parse_responses
from airshed.plans.dimensions import fetch_catalogue, load_catalogue
from airshed.plans.ingest import (
    LiveRun,
    LoadError,
    ingest_history,
    ingest_owed,
    ingest_recent,
)
from airshed.sources import api, landing
from airshed.sources.api import HttpSource, fetch_with_retries, summarize_fetch_outcomes
from airshed.tables import (
    LOCATION_UPDATES,
    LOCATIONS,
    PARAMETERS,
    READINGS,
    RESPONSES,
    RUNS,
    SENSOR_UPDATES,
    SENSORS,
    quarantine_of,
)
from tests.rows import (
    DAY,
    MICROSECOND,
    UNIT,
    at,
    result_element,
    make_df,
    hourly,
    parameter,
    response,
    sensor,
    values,
)

BASE_URL = "https://air.example/v3"
API_KEY = "made-up-key"
NOW = at("2026-05-08 12:00")


def one_element(value: str) -> str:
    """Build a response body with a single result, inserting ``value`` as raw JSON text."""
    return json.dumps({"results": [result_element(NOW, "@")]}).replace('"@"', value)


def parsed(spark, bodies):
    rows = [
        response(response_id, "no2", body) for response_id, body in enumerate(bodies)
    ]
    return parse_responses(
        make_df(spark, RESPONSES, rows), make_df(spark, SENSORS, [sensor()])
    )


def test_parse_assigns_expected_rejection_reasons(spark):
    reason_by_body = {
        "{}": None,
        '{"results": null}': None,
        one_element("null"): None,
        one_element("1e5"): None,
        one_element("1") + " and more": "not_json_object",
        one_element("1") + ',"end of text"] <html>': "not_json_object",
        one_element("NaN"): "not_json_object",
        '[{"results": []}]': "not_json_object",
        '{"results": {"0": 1}}': "bad_results",
        '{"results": [{"value": "n/a"}]}': "bad_period",
        one_element('"12.5"'): "bad_field",
        one_element("1000000"): "bad_field",
        one_element("1e999"): "bad_field",
        one_element("1e99999999"): "bad_field",
        one_element('"1e0", "other": 1e0'): "bad_field",
    }
    actual = values(parsed(spark, reason_by_body), "response_id", "reason")
    assert actual == list(enumerate(reason_by_body.values()))


def test_numbers_are_rounded_without_floating_point_error(spark):
    rounded_by_literal = {
        "1.2345675": "1.234568",
        "-1.2345675": "-1.234568",
        "1.23456749999999999999999": "1.234567",
        "12345675e-7": "1.234568",
        "1.00000049999999999999e0": "1.000000",
        "-1.0000005E+0": "-1.000001",
        "999999.99999949999999999e0": "999999.999999",
        "1.0000004" + "9" * 40: "1.000000",
        "1e-99999999": "0",
        "7": "7",
    }
    readings_df = flatten(parsed(spark, map(one_element, rounded_by_literal)))
    expected = list(enumerate(map(Decimal, rounded_by_literal.values())))
    assert values(readings_df, "response_id", "value") == expected


def test_duplicate_json_key_uses_last_value_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    bodies = [
        '{"meta": {"a": 1, "a": 2}, ' + one_element("3")[1:],
        one_element('4, "value": 5'),
    ]
    assert values(flatten(parsed(session, bodies)), "response_id", "value") == [
        (0, 3),
        (1, 5),
    ]


def test_one_invalid_element_rejects_entire_response(spark):
    assert flatten(
        parsed(spark, [[result_element(NOW), result_element(NOW + DAY, "n/a")]])
    ).isEmpty()


def test_landed_responses_round_trip_unchanged(spark, tmp_path):
    bodies = ['{\r\n"µ": "\\u2082\u2028"}', "", None]
    fetched_at = at("2026-05-08 12:00:00.123456")
    rows = [
        response(n, " 07", body, fetched_at=fetched_at) for n, body in enumerate(bodies)
    ]
    landing.land_responses(make_df(spark, RESPONSES, rows), str(tmp_path))
    assert values(landing.read_responses(spark, str(tmp_path))) == values(
        make_df(spark, RESPONSES, rows)
    )


def test_long_window_is_split_into_page_sized_requests(spark):
    requests_df = build_trailing_requests(
        make_df(spark, SENSORS, [sensor()]), NOW, BASE_URL, days=61
    )
    bounds = [NOW - 61 * DAY, NOW - 31 * DAY, NOW - DAY, NOW]
    assert values(requests_df, "datetime_from", "datetime_to") == list(
        zip(bounds, bounds[1:])
    )
    assert values(with_source_url(requests_df), "source_url")[-1] == (
        f"{BASE_URL}/sensors/no2/measurements"
        "?datetime_from=2026-05-07T12:00:00Z&datetime_to=2026-05-08T12:00:00Z&limit=1000"
    )


def test_invalid_settings_are_rejected(spark):
    sensors_df = make_df(spark, SENSORS, [])
    with pytest.raises(ValueError, match="no time zone"):
        build_trailing_requests(sensors_df, NOW.replace(tzinfo=None), BASE_URL)
    with pytest.raises(ValueError, match="full UTC hour"):
        find_missing_windows(
            sensors_df, make_df(spark, READINGS, []), NOW, NOW.replace(minute=30)
        )
    with pytest.raises(ValueError, match="API key"):
        HttpSource("")
    assert API_KEY not in repr(HttpSource(API_KEY))


def fake_source(calls_dir: Path, handler) -> HttpSource:
    """Build an offline ``HttpSource`` that records each request as a file in ``calls_dir``.

    ``handler(url, prior_calls)`` returns either a response body or an HTTP error status.
    """

    def open_url(request, timeout):
        assert request.get_header("X-api-key") == API_KEY and timeout == 30
        prior_calls = [path.read_text() for path in calls_dir.iterdir()].count(
            request.full_url
        )
        (calls_dir / uuid4().hex).write_text(request.full_url)
        result = handler(request.full_url, prior_calls)
        if isinstance(result, int):
            raise HTTPError(request.full_url, result, "try later", {}, None)
        return io.BytesIO(json.dumps(result).encode())

    calls_dir.mkdir()
    return HttpSource(API_KEY, connections=2, retry_pause_seconds=0, open_url=open_url)


def test_fetch_retries_transient_failures_and_skips_landed_responses(spark, tmp_path):
    def handle_request(url, prior_calls):
        if "/dead/" in url:
            raise TimeoutError("timed out")
        if "/gone/" in url:
            return 404
        return 503 if "/flaky%20/" in url and not prior_calls else {"results": []}

    sensors_df = make_df(
        spark, SENSORS, map(sensor, ["sound", "flaky ", "dead", "gone"])
    )
    requests_df = with_source_url(build_trailing_requests(sensors_df, NOW, BASE_URL))
    source = fake_source(tmp_path / "calls", handle_request)
    for _ in range(2):
        responses_df = fetch_with_retries(requests_df, source, str(tmp_path / "landed"))
        assert values(
            summarize_fetch_outcomes(sensors_df, responses_df),
            "sensor_id",
            "attempts",
            "error",
        ) == [
            ("dead", 3, "TimeoutError: timed out"),
            ("flaky ", 2, None),
            ("gone", 1, "HTTP 404: try later"),
            ("sound", 1, None),
        ]
        assert len(set(values(responses_df, "response_id"))) == 7
        assert len(list((tmp_path / "calls").iterdir())) == 7


@pytest.mark.parametrize(
    "header, seconds",
    [
        ("7", 7),
        ("86400", 120),
        ("Fri, 01 Jan 2100 00:00:00 GMT", 120),
        ("soon", 0),
        ("", 0),
    ],
)
def test_retry_after_header_is_honored_up_to_max_delay(monkeypatch, header, seconds):
    def open_url(request, timeout):
        raise HTTPError(
            request.full_url, 429, "slow down", {"Retry-After": header}, None
        )

    delays = []
    monkeypatch.setattr(
        api, "time", SimpleNamespace(sleep=delays.append, time=NOW.timestamp)
    )
    assert HttpSource(API_KEY, open_url=open_url)._get(BASE_URL) == (
        None,
        "HTTP 429: slow down",
    )
    assert delays == [seconds]


def test_live_ingest_loads_successful_sensors_on_partial_failure(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of({SENSORS: [sensor("no2"), sensor("so2")]})
    body = {"results": [result_element(NOW - DAY, 12.5)]}
    source = fake_source(
        tmp_path / "calls", lambda url, _: body if "/no2/" in url else 429
    )
    ingest_recent(warehouse, LiveRun(source, BASE_URL, "live", NOW), days=2)
    assert values(
        warehouse.read(READINGS), "run_id", "sensor_id", "value", "fetched_at"
    ) == [("live", "no2", 12.5, NOW)]
    assert values(
        warehouse.read(RUNS), "datetime_from", "status", "sensors", "rows_loaded"
    ) == [(NOW - 2 * DAY, "error", 2, 1)]


def make_paginated_handler(readings: list[dict]):
    """Build a handler that, like the API, returns the requested window's first 1,000 readings."""

    def handle_request(url, _):
        query = parse_qs(urlsplit(url).query)
        start, end = (
            datetime.fromisoformat(query[f"datetime_{bound}"][0])
            for bound in ("from", "to")
        )
        start_times = (
            datetime.fromisoformat(r["period"]["datetimeFrom"]["utc"]) for r in readings
        )
        return {
            "results": [r for r, t in zip(readings, start_times) if start <= t < end][
                :1_000
            ]
        }

    return handle_request


def test_sensor_exceeding_page_limit_is_fully_fetched(warehouse_of, tmp_path):
    minute = timedelta(minutes=1)
    readings = [
        result_element(NOW - 7 * DAY + n * 5 * minute, length=5 * minute)
        for n in range(1_152)
    ]
    readings += [
        result_element(NOW - 3 * DAY + n * minute, length=minute) for n in range(4_320)
    ]
    warehouse = warehouse_of({SENSORS: [sensor()]})
    source = fake_source(tmp_path / "calls", make_paginated_handler(readings))
    ingest_recent(warehouse, LiveRun(source, BASE_URL, started_at=NOW))
    assert warehouse.read(READINGS).count() == len(readings)
    assert values(warehouse.read(RUNS), "status", "rows_loaded") == [
        ("success", len(readings))
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["oldest first", "newest first"])
def test_overlapping_periods_are_fully_fetched_in_any_order(
    warehouse_of, tmp_path, step
):
    minute = timedelta(minutes=1)
    readings = [
        result_element(NOW - DAY + n * minute, length=10 * minute) for n in range(1_440)
    ]
    warehouse = warehouse_of({SENSORS: [sensor()]})
    source = fake_source(tmp_path / "calls", make_paginated_handler(readings[::step]))
    ingest_recent(warehouse, LiveRun(source, BASE_URL, started_at=NOW), days=1)
    assert warehouse.read(READINGS).count() == 1_440
    assert values(warehouse.read(RUNS), "status", "rows_loaded") == [("success", 1_440)]


def test_unsplittable_full_page_fails_run(warehouse_of, tmp_path):
    burst = [result_element(NOW + n * MICROSECOND) for n in range(1_001)]
    window = {"datetime_from": NOW, "datetime_to": NOW + timedelta(seconds=3)}
    warehouse = warehouse_of(
        {SENSORS: [sensor()], REFETCH_WINDOWS: [{"sensor_id": "no2", **window}]}
    )
    result = ingest_owed(
        warehouse,
        LiveRun(
            fake_source(tmp_path / "calls", make_paginated_handler(burst)), BASE_URL
        ),
    )
    assert values(warehouse.read(RUNS), "datetime_from", "status") == [(NOW, "error")]
    assert warehouse.read(READINGS).count() == 1_000
    with pytest.raises(LoadError, match="full_page"):
        result.require_success()


def command(
    warehouse, monkeypatch, source: HttpSource, subcommand: str, *options: str
) -> int:
    monkeypatch.setattr(cli, "_live_source", lambda _: (source, BASE_URL))
    return cli.main(
        [subcommand, warehouse.root, "--name", warehouse.name, *options],
        warehouse.spark,
    )


def test_interrupted_live_run_resumes_with_same_run_record(
    warehouse_of, tmp_path, monkeypatch
):
    warehouse = warehouse_of({SENSORS: [sensor()]})
    source = fake_source(
        tmp_path / "calls", lambda *_: {"results": [result_element(NOW)]}
    )

    def simulate_exit(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr("airshed.plans.ingest._finish", simulate_exit)
        command(warehouse, patch, source, "ingest", "--days", "2")
    ((run_id, status, started_at),) = values(
        warehouse.read(RUNS), "run_id", "status", "fetched_at"
    )
    assert status == "running"

    assert command(warehouse, monkeypatch, source, "ingest", "--resume", run_id) == 0
    runs = values(warehouse.read(RUNS), "run_id", "status", "datetime_from")
    assert runs == [(run_id, "success", started_at - 2 * DAY)]
    assert values(warehouse.read(READINGS), "run_id", "fetched_at") == [
        (run_id, started_at)
    ]
    assert len(list((tmp_path / "calls").iterdir())) == 1
    with pytest.raises(ValueError, match="No live run"):
        command(warehouse, monkeypatch, source, "ingest", "--resume", "unheard-of")


def test_catalogue_command_fails_when_page_fetch_fails(
    warehouse_of, tmp_path, monkeypatch
):
    geo_fields = {
        "country": {"code": "XA"},
        "coordinates": {"latitude": 1, "longitude": 2},
    }
    pages = {
        "1": {"results": [{"id": 1, "name": "A", "timezone": "UTC", **geo_fields}]},
        "2": 403,
    }
    source = fake_source(
        tmp_path / "calls", lambda url, _: pages.get(url[-1], {"results": []})
    )
    warehouse = warehouse_of({})
    assert command(warehouse, monkeypatch, source, "catalogue") == 1
    assert values(warehouse.read(LOCATIONS), "location_id") == ["1"]


def test_backfill_requests_only_incomplete_windows(warehouse_of, tmp_path):
    start, end = at("2026-01-01"), at("2026-02-01")
    existing_rows = hourly("no2", "2026-01-01", [1] * 725)
    warehouse = warehouse_of({SENSORS: [sensor()], READINGS: existing_rows})
    api_readings = [result_element(start + timedelta(hours=n)) for n in range(31 * 24)]
    source = fake_source(tmp_path / "calls", make_paginated_handler(api_readings))
    for _ in range(2):
        ingest_history(warehouse, LiveRun(source, BASE_URL), start, end)
    assert len(list((tmp_path / "calls").iterdir())) == 1
    assert warehouse.read(READINGS).count() == len(api_readings)
    assert values(warehouse.read(RUNS), "datetime_from", "status", "rows_loaded") == [
        (start, "success", 0),
        (start, "success", 24),
    ]


def test_all_catalogue_pages_are_fetched_and_validated(spark, warehouse_of, tmp_path):
    def make_entry(location_id, timezone="Europe/Oslo"):
        pollutants = [{"name": name, "units": UNIT} for name in ("no2", "radon")]
        return {
            "id": location_id,
            "name": f"Station {location_id}",
            "timezone": timezone,
            "country": {"code": "XA"},
            "coordinates": {"latitude": 59.12345, "longitude": 10},
            "sensors": [
                {"id": 10 * location_id + n, "parameter": p}
                for n, p in enumerate(pollutants)
            ],
        }

    pages = {
        1: [make_entry(1), make_entry(2, "Mars/Olympus")],
        2: [make_entry(3)],
        3: [make_entry(1, "UTC")],
    }

    def handle_request(url, _):
        return {"results": pages.get(int(parse_qs(urlsplit(url).query)["page"][0]), [])}

    warehouse = warehouse_of({PARAMETERS: [parameter("no2")]})
    source = fake_source(tmp_path / "calls", handle_request)
    landed_pages = fetch_catalogue(
        spark, source, BASE_URL, str(tmp_path / "landed"), first_pages=2
    )
    load_catalogue(warehouse, landed_pages)

    assert values(warehouse.read(LOCATIONS), "location_id", "timezone", "latitude") == [
        ("1", "UTC", Decimal("59.1235")),
        ("3", "Europe/Oslo", Decimal("59.1235")),
    ]
    assert values(warehouse.read(SENSORS), "sensor_id", "location_id") == [
        ("10", "1"),
        ("30", "3"),
    ]
    assert values(warehouse.read(quarantine_of(LOCATION_UPDATES)), "reason") == [
        "timezone not_allowed"
    ]
    assert ("21", "location_id unknown, parameter_name unknown") in values(
        warehouse.read(quarantine_of(SENSOR_UPDATES)), "sensor_id", "reason"
    )
