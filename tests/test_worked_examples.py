"""Query tests on small synthetic edge cases with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from airshed.cli import main, discover_queries
from airshed.compliance.exceedances import aggregate_fact_daily, evaluate_compliance
from airshed.marts.units import HARMONISED
from airshed.tables import (
    DELIVERIES,
    LIMITS,
    LOCATIONS,
    PARAMETERS,
    READINGS,
    RESPONSES,
    RUNS,
    SENSORS,
)
from tests.network import delivery
from tests.rows import (
    DAY,
    FETCHED_AT,
    HOUR,
    MICROSECOND,
    UNIT,
    at,
    result_element,
    hourly,
    location,
    numbered,
    parameter,
    reading,
    response,
    rule,
    run,
    sensor,
    values,
    write_input_tables,
)

POLLUTANTS = ["no2", "pm10", "pm25"]
DIMENSION_ROWS = {
    LOCATIONS: [location()],
    PARAMETERS: [parameter(name) for name in POLLUTANTS],
    SENSORS: [sensor(name) for name in POLLUTANTS],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables plus default dimensions and return the selected columns."""

    def run_query(query_name: str, tables: dict, *columns: str) -> list:
        rules = numbered(tables.get(LIMITS, []), "limit_id")
        input_dir = write_input_tables(
            tmp_path, {**DIMENSION_ROWS, **tables, LIMITS: rules}
        )
        return values(discover_queries()[query_name](spark, input_dir), *columns)

    return run_query


def test_daily_coverage_requires_18_valid_hours(answer):
    readings = [
        *hourly("pm10", "2026-05-01 00:00", [60] * 17),
        reading("pm10", at("2026-05-01 16:30"), 60),
        reading("pm10", at("2026-05-01 17:00"), 60, percent_complete="74.99"),
        reading("pm10", at("2026-05-01 18:00"), 60, has_flags=True),
        *hourly("pm25", "2026-05-01 00:00", [60] * 17),
        reading("pm25", at("2026-05-01 17:00"), 60, percent_complete=75),
    ]
    limits = [rule(name, "24_hours", 50, 0) for name in ("pm10", "pm25")]
    columns = ("parameter_name", "periods_judged", "no_of_exceedances", "result")
    actual = answer(
        "coverage_checked_exceedances", {READINGS: readings, LIMITS: limits}, *columns
    )
    assert actual == [("pm10", 0, 0, "insufficient_data"), ("pm25", 1, 1, "breached")]


def test_annual_coverage_requires_6570_valid_hours(answer):
    readings = [
        *hourly("no2", "2025-01-01", [41] * 6_569),
        *hourly("pm10", "2025-01-01", [41] * 6_570),
        *hourly("pm25", "2025-01-01", [40] * 6_570),
    ]
    tables = {
        READINGS: readings,
        LIMITS: [rule(name, "1_year", 40) for name in POLLUTANTS],
    }
    assert answer(
        "coverage_checked_exceedances", tables, "parameter_name", "result"
    ) == [
        ("no2", "insufficient_data"),
        ("pm10", "breached"),
        ("pm25", "within_limits"),
    ]


def test_rule_validity_range_is_inclusive_in_local_dates(answer):
    # In May, local midnight at the test location is 21:00 UTC.
    start = at("2026-05-01 21:00")
    end = at("2026-05-03 21:00")
    timestamps = [start - MICROSECOND, start, end - MICROSECOND, end]
    limits = [
        rule(
            "no2",
            "1_hour",
            200,
            2,
            valid_from=date(2026, 5, 2),
            valid_until=date(2026, 5, 3),
        ),
        rule("no2", "1_hour", 200, 2, valid_from=date(2026, 5, 2)),
        rule("no2", "1_hour", 200, 2, valid_until=date(2026, 4, 30)),
        rule("no2", "1_hour", 100, 2, unit="ppb"),
    ]
    tables = {READINGS: [reading("no2", ts, 201) for ts in timestamps], LIMITS: limits}
    actual = answer(
        "exceedances_in_force", tables, "limit_id", "no_of_exceedances", "breached"
    )
    assert actual == [(1, 2, False), (2, 3, True)]


def test_breach_occurs_at_first_exceedance_over_allowance(answer):
    readings = hourly("no2", "2026-05-01 00:00", [200, 201, 5, 300, 250])
    limits = [rule("no2", "1_hour", 200, allowed) for allowed in (0, 2, 3, 5, None)]
    columns = ("allowed_exceedances_per_year", "used", "remaining", "breached_at")
    assert answer(
        "allowance_exhaustion", {READINGS: readings, LIMITS: limits}, *columns
    ) == [
        (0, 3, 0, at("2026-05-01 01:00")),
        (2, 3, 0, at("2026-05-01 04:00")),
        (3, 3, 0, None),
        (5, 3, 2, None),
    ]


def test_revisions_change_counts_but_not_always_verdicts(answer):
    tables = {
        READINGS: hourly("no2", "2026-05-01 00:00", [250, 250, 10]),
        DELIVERIES: [
            delivery(1, "no2", "2026-05-01 00:00", 200, hours_later=0),
            delivery(2, "no2", "2026-05-01 02:00", 999, hours_later=-1),
            delivery(3, "no2", "2025-12-31 23:00", 201),
        ],
        LIMITS: [rule("no2", "1_hour", 200, allowed) for allowed in (0, 1)],
    }
    columns = ("count_before", "count_after", "verdict_changed")
    assert answer(
        "verdict_changes", tables, "year", "allowed_exceedances_per_year", *columns
    ) == [
        (2025, 0, None, 1, True),
        (2025, 1, None, 1, False),
        (2026, 0, 2, 1, False),
        (2026, 1, 2, 1, True),
    ]


def test_source_lag_uses_nearest_rank_percentiles_and_first_run(answer):
    first_fetch = at("2026-05-20")
    lags = [-1, *range(1, 18), 32_400, 32_401]
    starts = [
        first_fetch - HOUR - timedelta(seconds=lag, milliseconds=500) for lag in lags
    ]
    readings = [reading("no2", start, None) for start in starts]
    readings.append(reading("pm10", at("2026-05-01"), 1, run_id="unknown"))
    tables = {READINGS: readings, RUNS: [run(fetched_at=first_fetch)]}
    columns = ("readings", "median_lag", "p95_lag", "max_lag", "over_9_hours")
    assert answer("source_lag", tables, *columns) == [(20, 9, 32_400, 32_401, 1)]


def test_sustained_exceedance_requires_three_consecutive_hours(answer):
    readings = hourly(
        "no2", "2026-05-01 16:00", [201, 201, 200, 201, 201, None, 201, 260, 201]
    )
    tables = {
        READINGS: readings,
        LIMITS: [rule("no2", "1_hour", limit) for limit in (200, 400)],
    }
    actual = answer("sustained_exceedances", tables, "started_at", "hours", "peak_mean")
    assert actual == [(at("2026-05-01 22:00"), 3, 260)]


def test_bias_compares_sensors_with_same_unit_on_overlapping_days(answer):
    sensors = [*(sensor(name, "no2") for name in "abc"), sensor("d", "no2", unit="ppb")]
    readings = [
        *hourly("a", "2026-05-01 22:00", [5, 15, 50]),
        *hourly("b", "2026-05-01 23:00", [20, 20]),
        *hourly("c", "2026-04-30 23:00", [99, 60]),
        *hourly("d", "2026-05-01 00:00", [7]),
    ]
    columns = ("sensor_id", "days_compared", "bias", "mean_abs_difference")
    actual = answer(
        "colocated_sensor_bias", {SENSORS: sensors, READINGS: readings}, *columns
    )
    assert actual == [("a", 2, 0, 30), ("b", 2, -22.5, 22.5), ("c", 1, 45, 45)]


def test_inversion_requires_both_means_and_pm25_strictly_above_pm10(answer):
    readings = [
        *hourly("pm10", "2026-05-01 00:00", [10, 10, 10, 10, None]),
        *hourly("pm25", "2026-05-01 00:00", [10, "10.000001", 15, 3, 99]),
        reading("pm25", at("2026-05-01 02:30"), 5),
    ]
    columns = ("hours_compared", "hours_inverted", "share")
    assert answer("particle_inversions", {READINGS: readings}, *columns) == [
        (4, 1, 0.25)
    ]


def test_window_needs_refetch_until_covered_by_complete_response(answer):
    def make_response(sensor_id: str, days_later: int, body) -> dict:
        run_metadata = {
            "run_id": f"day-{days_later}",
            "fetched_at": FETCHED_AT + days_later * DAY,
        }
        return response(0, sensor_id, body, **run_metadata)

    responses = [
        make_response("no2", 0, "{}"),
        make_response("no2", 2, "<html>"),
        make_response("no2", 20, "<html>"),
        make_response("no2", 20, [result_element(FETCHED_AT)] * 999),
        make_response("pm10", 0, "<html>"),
        make_response("pm10", 2, [result_element(FETCHED_AT)] * 1_000),
        make_response("pm10", 20, []),
    ]
    one_day_run = {
        **run("day-20", FETCHED_AT + 20 * DAY),
        "datetime_from": FETCHED_AT + 19 * DAY,
    }
    tables = {RESPONSES: numbered(responses, "response_id"), RUNS: [one_day_run]}
    assert answer("refetch_windows", tables) == [
        ("no2", FETCHED_AT, FETCHED_AT + 2 * DAY, "refused"),
        ("pm10", FETCHED_AT - 7 * DAY, FETCHED_AT + 2 * DAY, "full_page"),
        ("pm25", FETCHED_AT - 7 * DAY, FETCHED_AT + 2 * DAY, "unanswered"),
        ("pm25", FETCHED_AT + 19 * DAY, FETCHED_AT + 20 * DAY, "unanswered"),
    ]


MIXED_UNIT_TABLES = {
    SENSORS: [
        sensor("no2", unit="ppb"),
        sensor("pm10", unit="ug/m3"),
        sensor("pm25", unit="ppb"),
    ],
    READINGS: [
        *hourly("no2", "2026-05-01", [None, "-0.00004", 110, 600_000]),
        *hourly("pm10", "2026-05-01", [7]),
        *hourly("pm25", "2026-05-01", [7]),
    ],
}


def test_values_are_converted_exactly_or_marked_unconvertible(answer):
    columns = ("sensor_id", "source_value", "value", "conversion")
    assert answer("harmonise_units", MIXED_UNIT_TABLES, *columns) == [
        ("no2", None, None, "converted"),
        ("no2", Decimal("-0.00004"), Decimal("-0.000077"), "converted"),
        ("no2", 110, Decimal("210.375"), "converted"),
        ("no2", 600_000, None, "unconvertible"),
        ("pm10", 7, 7, "converted"),
        ("pm25", 7, None, "unconvertible"),
    ]


def test_evaluates_compliance_on_readings_converted_with_custom_factors(
    spark, warehouse_of, tmp_path
):
    limits = numbered(
        [rule("no2", "1_hour", 200, 0), rule("pm25", "1_hour", 20, 0)], "limit_id"
    )
    warehouse = warehouse_of({**DIMENSION_ROWS, **MIXED_UNIT_TABLES, LIMITS: limits})
    factors_path = tmp_path / "f.csv"
    lines = [
        "parameter_name,source_unit,unit,factor",
        f",ppb,{UNIT},3",
        f"no2,ppb,{UNIT},0.0001",
    ]
    factors_path.write_text("\n".join(lines), encoding="utf-8")
    options = ["--name", warehouse.name, "--factors", str(factors_path)]
    assert main(["harmonise", warehouse.root, *options], spark) == 0
    rules_df = warehouse.read(LIMITS)
    compliance_df = evaluate_compliance(
        aggregate_fact_daily(warehouse.read(HARMONISED), rules_df), rules_df
    )
    assert values(compliance_df, "parameter_name", "no_of_exceedances") == [
        ("no2", 0),
        ("pm25", 1),
    ]
