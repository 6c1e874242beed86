"""A small synthetic sensor network of edge cases that satisfy the key and not-null constraints.

It covers values exactly at limits and type bounds, ids that differ only in spaces or zeros,
overlapping and reversed periods, orphaned foreign keys, and many kinds of malformed response
body.
"""

from __future__ import annotations

import json
from datetime import date, timedelta, timezone
from random import Random

from airshed import tables
from airshed.tables import Table
from tests.rows import (
    DAY,
    HOUR,
    MICROSECOND,
    at,
    result_element,
    location,
    numbered,
    parameter,
    reading,
    response,
    rule,
    run,
    sensor,
)

START = at("2025-12-21 00:00")
READING_VALUES = [
    None,
    0,
    "0.000001",
    -1,
    5,
    15,
    50,
    50,
    "50.000001",
    60,
    120,
    200,
    201,
    350.5,
    -999,
]
EXTREME_VALUES = ["999999.999999", "-999999.999999"]

LOCATIONS = [
    location(
        "7", "Pacific/Kiritimati", latitude=1.9, longitude=179.95, location_name=" Ås"
    ),
    location(
        "07", "Pacific/Pago_Pago", latitude=1.9, longitude=-179.9, location_name="ås "
    ),
    location(
        "7 ", "Asia/Kathmandu", latitude=1.9, longitude=-179.7, location_name="ås"
    ),
    location("", "Australia/Lord_Howe", latitude=-90, longitude=0, location_name=""),
    location(
        "\U0001f32b",
        "America/St_Johns",
        latitude=-89.9,
        longitude=120,
        country_code="XB",
    ),
    location("Ａ", "UTC", latitude=0, longitude=0, country_code="XB", location_name=""),
    location("offset", "+02:00", latitude=0, longitude=0.2248),
    location("short", "PST", latitude=0, longitude=-0.2249),
    location("case", "europe/oslo", country_code=""),
    location("unused", ""),
]
POLLUTANTS = ["no2", "o3", "pm10", "pm25", "so2"]

RULES = [
    *[rule("no2", "1_hour", 200, 3)] * 2,
    rule(
        "no2", "1_hour", 50, None, limit_type="target", valid_until=date(2025, 12, 31)
    ),
    rule("no2", "1_hour", 50, 0, unit="ppb", valid_from=date(2026, 1, 1)),
    rule("no2", "8_hours_max", 50, None),
    rule("no2", "1_year", 40),
    rule("o3", "8_hours_max", 60, 2),
    rule("o3", "8_hours_max", 60, -1),
    rule("o3", "1_year", 0, 1),
    rule("pm10", "24_hours", 50, 2),
    rule("pm10", "24_hours", 50, 2, notes="The same numbers under another note"),
    rule("pm10", "24_hours", 15, 2**31 - 1, valid_until=date(2009, 1, 1)),
    rule("pm25", "24_hours", -1, -1),
    rule("pm25", "24_hours", 60, None),
    rule("so2", "3_hours", 5, 0),
    rule("so2", "1_HOUR", 5, 0),
    rule("radon", "24_hours", 5, 1),
    rule("radon", "1_hour", "999999.9999", 1),
]


def _generate_sensors(rng: Random) -> list[dict]:
    location_ids = [row["location_id"] for row in LOCATIONS[:-1]] + ["nowhere"]
    sensor_ids = ["1", "01", "1 ", "", "\U0001f32b", "Ａ", *map(str, range(2, 60))]
    return [
        sensor(
            sensor_id,
            rng.choice([*POLLUTANTS, "pm10", "no2", "radon"]),
            rng.choice(location_ids + location_ids[:3]),
            unit=rng.choice(["µg/m³"] * 3 + ["ppb"]),
        )
        for sensor_id in sensor_ids
    ] + [sensor("year-long", "no2", "7 "), sensor("ancient", "pm10", "\U0001f32b")]


def _runs(rng: Random) -> list[dict]:
    statuses = ["success"] * 3 + ["error", "running", "Success"]
    return [
        run(f"run-{i}", START + rng.randrange(40) * 9 * HOUR, rng.choice(statuses))
        for i in range(60)
    ]


def _generate_reading(
    rng: Random, sensor_id: str, start, value, load_runs: list[dict]
) -> dict:
    load_run = rng.choice(load_runs)
    return reading(
        sensor_id,
        start,
        value,
        period_to=start
        + rng.choice([HOUR] * 12 + [0 * HOUR, -HOUR, 30 * HOUR, MICROSECOND]),
        period_interval=rng.choice(["01:00:00"] * 8 + [None, ""]),
        has_flags=rng.choice([False] * 8 + [True, None]),
        percent_complete=rng.choice([100] * 12 + [None, 75, 74.99, 200]),
        run_id=load_run["run_id"],
        fetched_at=load_run["fetched_at"],
    )


def _generate_readings(
    rng: Random, sensors: list[dict], runs: list[dict]
) -> list[dict]:
    latest_success = max(
        (r for r in runs if r["status"] == "success"), key=lambda r: r["fetched_at"]
    )
    load_runs = [*runs[:12], latest_success, run("run-unknown", START)]
    rows = []
    for sensor_id in [row["sensor_id"] for row in sensors[:-5]] + ["stranger"]:
        timestamp = START + rng.randrange(300) * HOUR
        value = rng.choice(READING_VALUES)
        change_probability = rng.choice([0.05, 0.5, 1])
        for _ in range(rng.choice([1, 2, 30, 90, 150])):
            if rng.random() < change_probability:
                value = rng.choice(READING_VALUES * 30 + EXTREME_VALUES)
            rows.append(_generate_reading(rng, sensor_id, timestamp, value, load_runs))
            timestamp += rng.choice(
                [HOUR] * 40 + [MICROSECOND, HOUR / 4, 2 * HOUR, 7 * HOUR, DAY]
            )
    for hour in range(6_600):
        start = at("2025-03-31 00:00") + hour * HOUR
        rows.append(
            reading(
                "year-long", start, 35 + hour % 12, run_id="run-1", fetched_at=START
            )
        )
    for timestamp in ("1969-12-31 23:59:59.5", "1970-01-01 00:30", "2040-07-01 02:15"):
        rows.append(_generate_reading(rng, "ancient", at(timestamp), 60, load_runs))
    return rows


def _generate_deliveries(
    rng: Random, readings: list[dict], runs: list[dict]
) -> list[dict]:
    load_runs = [*runs[6:16], run("run-new", START + 20 * DAY)]
    rows = []
    for existing in rng.sample(
        [row for row in readings if row["sensor_id"] != "year-long"], 400
    ):
        start = existing["period_from"] + rng.choice([0, 0, 0, 1, 6]) * DAY
        variants = [
            _generate_reading(rng, existing["sensor_id"], start, value, load_runs)
            for value in (existing["value"], rng.choice(READING_VALUES))
        ]
        for load_run in rng.choices(load_runs, k=rng.choice([1, 1, 3, 8])):
            run_metadata = {
                "run_id": load_run["run_id"],
                "fetched_at": load_run["fetched_at"],
            }
            null_overrides = rng.choice(
                [{}] * 20 + [{"period_from": None}, {"period_to": None}]
            )
            rows.append({**rng.choice(variants), **run_metadata, **null_overrides})
    rows.append(
        reading("stranger", START, 1, run_id="run-of-strangers", fetched_at=START)
    )
    rng.shuffle(rows)
    rows = numbered(rows, "delivery_id", start=-100)
    return rows + rng.choices(rows, k=100)


def _generate_response_bodies(rng: Random) -> list:
    def make_valid_results(count: int) -> list[dict]:
        tz = timezone(timedelta(minutes=rng.choice([0, 345, -210])))
        return [
            result_element(
                (START + rng.randrange(250, 330) * HOUR).astimezone(tz),
                rng.choice([None, 1.2345675, -0.0000005, 250, -3.5, 999999.9999994]),
                flagInfo=rng.choice(
                    [None, {}, "none", {"hasFlags": True}, {"hasFlags": None}]
                ),
                coverage=rng.choice([None, [], {"percentComplete": 99.995}]),
            )
            for _ in range(count)
        ]

    invalid_overrides = [
        {"value": "12.5"},
        {"value": True},
        {"value": [1]},
        {"value": 999999.9999995},
        {"flagInfo": {"hasFlags": "false"}},
        {"flagInfo": {"hasFlags": 0}},
        {"coverage": {"percentComplete": 999.995}},
        {"period": None},
        {"period": "today", "value": "n/a"},
        *(
            {"period": {"datetimeFrom": {"utc": text}, "datetimeTo": {"utc": text}}}
            for text in (
                "2026-02-30T00:00:00Z",
                "2026-01-01T00:00:00",
                "2026-01-01",
                "now",
                5,
            )
        ),
    ]
    return [
        *(make_valid_results(rng.choice([1, 20, 40])) for _ in range(60)),
        *(
            [*make_valid_results(2), {**result_element(START), **override}]
            for override in invalid_overrides
        ),
        *(
            make_valid_results(999),
            make_valid_results(1_000),
            [7] * 1_000,
            [None],
            [],
            [[]],
        ),
        json.dumps(
            {"meta": {"results": 1}, "results": make_valid_results(3)}, indent=2
        ),
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "[{}]",
            "7",
            '"text"',
            "<html></html>",
            '{"results": [',
        ),
        *("{}", ' \n{"results": null}\n', "{} {}", "{}]", "{'results': []}"),
        *('{"results": {}}', '{"results": ""}', '{"results": "[]"}', '{"results": 0}'),
    ]


def _generate_responses(
    rng: Random, sensors: list[dict], runs: list[dict]
) -> list[dict]:
    late_fetch_time = START + 16 * DAY + MICROSECOND
    load_runs = [
        runs[0],
        runs[1],
        run("run-y", late_fetch_time),
        *[run("run-z", late_fetch_time)] * 3,
    ]
    requested_sensor_ids = [row["sensor_id"] for row in sensors[:14]] + [
        "stranger",
        "added",
    ]
    rows = []
    for body in _generate_response_bodies(rng):
        load_run = rng.choice(load_runs)
        error = rng.choice([None] * 4 + ["HTTP 503", ""])
        run_metadata = {
            "run_id": load_run["run_id"],
            "fetched_at": load_run["fetched_at"],
        }
        rows.append(
            response(
                0, rng.choice(requested_sensor_ids), body, error=error, **run_metadata
            )
        )
        if error is not None:
            rows.append(response(0, rows[-1]["sensor_id"], body, **run_metadata))
    rows.append(
        response(
            0,
            "1",
            [result_element(late_fetch_time, -2)],
            run_id="run-clean",
            fetched_at=late_fetch_time - HOUR,
        )
    )
    rows = numbered(rows, "response_id", start=-5)
    return rows + rng.choices(rows, k=20)


def _generate_updates(
    rng: Random, existing_rows: list[dict], changes: list[dict]
) -> list[dict]:
    """Generate updates from existing rows: unchanged, modified, or with one column set to null."""
    null_overrides = [{column: None} for column in existing_rows[0]]
    rows = [
        {**rng.choice(existing_rows), **change}
        for change in [{}] * 6 + changes * 2 + null_overrides
    ]
    rng.shuffle(rows)
    return numbered(rows, "update_id", start=-3)


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    sensors, runs = _generate_sensors(rng), _runs(rng)
    readings = _generate_readings(rng, sensors, runs)
    parameters = [parameter(name) for name in [*POLLUTANTS, "nh3"]]
    location_changes = [
        {"location_id": "new", "timezone": "Europe/Oslo"},
        {"location_id": "case", "timezone": "Europe/Oslo"},
        {"location_name": ""},
        {"timezone": "UTC "},
    ]
    sensor_changes = [
        {"sensor_id": "stranger", "location_id": "7", "parameter_name": "no2"},
        {"sensor_id": "added", "location_id": "new", "parameter_name": "NO2"},
        {"location_id": "07"},
        {"location_id": "new"},
        {"parameter_name": "pm10"},
        {"parameter_name": "no2 "},
        {"unit": ""},
    ]
    rule_changes = [
        {"valid_from": date(2030, 1, 1)},
        {
            "parameter_name": "NO2",
            "averaging_period": "1_hour",
            "valid_from": date(2030, 1, 1),
        },
        {"limit_value": 1},
        {"limit_type": "Limit"},
    ]
    parameter_changes = [{"parameter_name": "NO2"}, {"description": ""}]
    return {
        tables.LOCATIONS: LOCATIONS,
        tables.PARAMETERS: parameters,
        tables.SENSORS: sensors,
        tables.LIMITS: numbered(RULES, "limit_id", start=-2),
        tables.RUNS: runs,
        tables.READINGS: readings,
        tables.DELIVERIES: _generate_deliveries(rng, readings, runs),
        tables.RESPONSES: _generate_responses(rng, sensors, runs),
        tables.LOCATION_UPDATES: _generate_updates(rng, LOCATIONS, location_changes),
        tables.PARAMETER_UPDATES: _generate_updates(rng, parameters, parameter_changes),
        tables.SENSOR_UPDATES: _generate_updates(rng, sensors, sensor_changes),
        tables.LIMIT_UPDATES: _generate_updates(rng, RULES, rule_changes),
    }
