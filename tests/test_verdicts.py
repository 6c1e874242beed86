"""Example-based tests for daily statistics and compliance verdicts under the European limits."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from airshed.compliance import evidence, exceedances, rolling
from airshed.dimensions.starter import build_starter_updates
from airshed.marts.daily import daily_stats
from airshed.marts.fact import measurement_fact
from airshed.operators.local_time import localise_fact
from airshed.tables import LIMIT_UPDATES, LIMITS, LOCATIONS, READINGS, SENSORS
from tests.rows import (
    HOUR,
    MICROSECOND,
    at,
    make_df,
    hourly,
    location,
    reading,
    rule,
    sensor,
    values,
)

SENSOR_ROWS = [
    *map(sensor, ["no2", "o3", "pm10", "pm25", "so2"]),
    sensor("west", "no2", "harbour"),
]
WITHIN = "within_limits"
TOO_MANY = "too_many_exceedances"
MEAN_EXCEEDED = "annual_mean_exceeded"


def make_fact_df(spark, readings):
    return measurement_fact(
        make_df(spark, READINGS, readings), make_df(spark, SENSORS, SENSOR_ROWS)
    )


def days(spark, readings, *columns):
    locations_df = make_df(
        spark, LOCATIONS, [location(), location("harbour", "America/New_York")]
    )
    localised_df = localise_fact(make_fact_df(spark, readings), locations_df)
    return values(daily_stats(localised_df), "measure_date", *columns)


def verdicts(spark, readings, *columns, copies_of_rules=1):
    limits_df = base_limits_df = build_starter_updates(spark)[LIMIT_UPDATES]
    for _ in range(1, copies_of_rules):
        limits_df = limits_df.union(base_limits_df)
    readings_df = make_df(spark, READINGS, readings)
    sensors_df = make_df(spark, SENSORS, SENSOR_ROWS)
    verdicts_df = exceedances.verdicts(readings_df, sensors_df, limits_df)
    return values(
        verdicts_df, *(columns or ("averaging_period", "no_of_exceedances", "result"))
    )


def test_flagged_readings_are_excluded_from_daily_stats_but_not_verdicts(spark):
    readings = hourly("no2", "2026-05-01 20:00", [10, 20, 40, 500, None])
    readings[1]["has_flags"], readings[3]["has_flags"] = None, True
    assert days(
        spark, readings, "min_value", "max_value", "avg_value", "measurement_count"
    ) == [
        (date(2026, 5, 1), 10, 10, 10, 1),
        (date(2026, 5, 2), 20, 40, 30, 2),
    ]
    assert verdicts(spark, readings) == [
        ("1_hour", 1, WITHIN),
        ("1_year", 1, MEAN_EXCEEDED),
    ]


@pytest.mark.parametrize(
    "last, verdict", [(200, (18, WITHIN)), ("200.000001", (19, TOO_MANY))]
)
def test_limit_and_allowed_exceedances_are_inclusive(spark, last, verdict):
    readings = hourly("no2", "2026-05-01 00:00", [201] * 18 + [last])
    assert verdicts(spark, readings)[0] == ("1_hour", *verdict)


def test_daily_limit_applies_to_daily_mean(spark):
    readings = [
        row
        for day, second_value in enumerate([160, 160, 160, 160, 150], start=1)
        for row in hourly("so2", f"2026-05-0{day} 10:00", [100, second_value])
    ]
    assert verdicts(spark, readings) == [
        ("1_hour", 0, WITHIN),
        ("24_hours", 4, TOO_MANY),
    ]


def test_daily_stats_use_local_dates_and_verdicts_use_utc_years(spark):
    readings = hourly("no2", "2025-12-31 22:00", [250]) + hourly(
        "west", "2026-01-01 02:00", [1]
    )
    assert days(spark, readings, "location_id") == [
        (date(2025, 12, 31), "harbour"),
        (date(2026, 1, 1), "town"),
    ]
    assert set(verdicts(spark, readings, "location_id", "year")) == {
        ("town", 2025),
        ("harbour", 2026),
    }


def test_dst_transitions_produce_23_and_25_hour_days(spark):
    readings = hourly("no2", "2026-02-28 22:00", [1] * 24 * 245)
    transition_days = [
        day for day in days(spark, readings, "measurement_count") if day[1] != 24
    ]
    assert transition_days == [(date(2026, 3, 29), 23), (date(2026, 10, 25), 25)]


def test_all_null_year_is_within_limits_and_ozone_has_no_verdict(spark):
    readings = hourly("pm10", "2026-05-01 00:00", [None]) + hourly(
        "o3", "2026-05-01 00:00", [300]
    )
    assert days(spark, readings, "parameter_name") == [(date(2026, 5, 1), "o3")]
    assert verdicts(spark, readings) == [("1_year", 0, WITHIN), ("24_hours", 0, WITHIN)]


def test_annual_mean_averages_readings_not_daily_means(spark):
    readings = hourly("pm25", "2026-05-01 21:00", [10, 10, 10, 60])
    assert verdicts(spark, readings) == [("1_year", 0, WITHIN)]


def test_annual_mean_is_compared_without_precision_loss(spark):
    readings = [
        reading("no2", at("2026-01-01") + n * HOUR / 3, 40) for n in range(26_280)
    ]
    readings[0]["value"] = "40.000001"
    assert verdicts(spark, readings)[1] == ("1_year", 1, MEAN_EXCEEDED)


def test_duplicate_rules_do_not_inflate_counts(spark):
    readings = hourly("no2", "2026-05-01 00:00", [201] * 7)
    assert verdicts(spark, readings, copies_of_rules=3)[0] == ("1_hour", 7, WITHIN)


def test_rolling_window_looks_back_exactly_seven_hours_across_year_boundary(spark):
    start = at("2025-12-31 17:00")
    timestamps = [start, start + 7 * HOUR, start + 7 * HOUR + MICROSECOND]
    readings = [reading("o3", ts, value) for ts, value in zip(timestamps, [100, 20, 3])]
    windows_df = rolling.rolling_totals(make_fact_df(spark, readings))
    assert values(windows_df, "period_from", "total", "n") == list(
        zip(timestamps, [100, 120, 23], [1, 2, 2])
    )


@pytest.mark.parametrize("rows_per_task", [5, 1_000])
def test_rolling_windows_are_independent_of_partitioning(spark, rows_per_task):
    offsets = [
        n * MICROSECOND for n in (-1_000_000, -1, 0, 1, 500_000, 999_999, 1_000_000)
    ]
    timestamps = [
        at("2025-12-31 10:00") + n * HOUR + offset
        for n in (0, 3, 7, 14)
        for offset in offsets
    ]
    readings = [reading("o3", ts, n * n) for n, ts in enumerate(timestamps)]
    expected = [("no2", timestamps[0], 1, 1)]
    for end in timestamps:
        window_values = [
            n * n for n, ts in enumerate(timestamps) if end - 7 * HOUR <= ts <= end
        ]
        expected.append(("o3", end, sum(window_values), len(window_values)))
    fact_df = make_fact_df(spark, [*readings, reading("no2", timestamps[0], 1)])
    windows_df = rolling.rolling_totals(fact_df, rows_per_task)
    assert values(windows_df, "parameter_name", "period_from", "total", "n") == expected


def test_daily_peak_ties_resolve_to_earliest_window(spark):
    readings = hourly("o3", "2026-05-01 00:00", ["0.1"] * 12)
    peaks_df = rolling.daily_peaks(make_fact_df(spark, readings))
    assert values(peaks_df, "peak_at", "window_readings") == [
        (at("2026-05-01 00:00"), 1)
    ]


@pytest.mark.parametrize("allowed", [2, 1_100])
def test_deciding_value_for_small_and_large_exceedance_allowances(spark, allowed):
    concentrations = [Decimal(n * 7 % 500) / 4 for n in range(1_200)]
    result_df = evidence.deciding_values(
        make_df(spark, READINGS, hourly("no2", "2026-01-01 00:00", concentrations)),
        make_df(spark, SENSORS, SENSOR_ROWS),
        make_df(spark, LIMITS, [rule("no2", "1_hour", 100, allowed)]),
    )
    expected_value = sorted(concentrations, reverse=True)[allowed]
    assert values(result_df, "candidates", "deciding_value", "breached") == [
        (1_200, expected_value, expected_value > 100)
    ]
