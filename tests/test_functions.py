"""Tests for column expressions against Python's datetime and decimal arithmetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit

from airshed.functions import clock
from airshed.functions.json_values import as_timestamp
from airshed.functions.means import is_mean_above, millionths, rounded_mean
from airshed.functions.zones import is_known_zone
from tests.rows import at, values


def evaluate_expression(spark, schema: str, inputs: list, expression) -> list:
    """Evaluate the expression for each input and return the results in input order."""
    rows = [
        (n, *(row if isinstance(row, tuple) else (row,)))
        for n, row in enumerate(inputs)
    ]
    result_df = spark.createDataFrame(rows, f"place int, {schema}").withColumn(
        "result", expression
    )
    return [result for _, result in values(result_df, "place", "result")]


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    texts = ["1969-12-31 23:59:59.999999", "1970-01-01 00:00", "2026-01-01 01:07:09.5"]
    timestamps = [at(text) for text in texts]

    def evaluate(expression) -> list:
        return evaluate_expression(spark, "t timestamp", timestamps, expression)

    assert evaluate(clock.utc_date("t")) == [ts.date() for ts in timestamps]
    assert evaluate(clock.hour_of_day("t")) == [23, 0, 1]
    assert evaluate(clock.utc_month("t")) == [
        date(1969, 12, 1),
        date(1970, 1, 1),
        date(2026, 1, 1),
    ]
    assert evaluate(clock.format_iso_timestamp("t")) == [
        ts.strftime("%Y-%m-%dT%H:%M:%SZ") for ts in timestamps
    ]
    assert evaluate(clock.add_hours("t", -2_400)) == [
        ts - timedelta(days=100) for ts in timestamps
    ]


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-7, -6, 0, 2**62 + 1]
    actual = evaluate_expression(
        spark, "n bigint", numbers, clock.floor_div(col("n"), 3)
    )
    assert actual == [number // 3 for number in numbers]


def test_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [("0.000001", 2), ("-0.000001", 2), ("499999.999999", 10**12), (None, 0)]
    totals = [(total and Decimal(total), n) for total, n in cases]
    actual = evaluate_expression(
        spark, "total decimal(32,6), n bigint", totals, rounded_mean()
    )
    assert actual == [Decimal("0.000001"), Decimal("-0.000001"), 0, None]


def test_is_mean_above_detects_smallest_exceedance(spark):
    count = 10**12
    totals = [
        (Decimal(40 * count), count),
        (40 * count + Decimal("0.000001"), count),
        (None, 0),
    ]
    is_above = is_mean_above(lit(40).cast("decimal(10,4)"))
    actual = evaluate_expression(
        spark, "total decimal(38,6), n bigint", totals, is_above
    )
    assert actual == [False, True, False]


def test_millionths_are_exact(spark):
    rng = Random(1)
    expected = [
        10**12 - 1,
        1 - 10**12,
        *(rng.randrange(-(10**12), 10**12) for _ in range(500)),
    ]
    inputs = [Decimal(number).scaleb(-6) for number in expected]
    assert (
        evaluate_expression(spark, "v decimal(12,6)", inputs, millionths(col("v")))
        == expected
    )


def test_is_known_zone_accepts_only_exact_iana_names(spark):
    valid_zones = ["UTC", "Europe/Tallinn", "Asia/Calcutta", "Etc/GMT+3"]
    invalid_zones = [
        "",
        "utc",
        "Europe/Tallinn ",
        "+02:00",
        "UTC+2",
        "PST",
        "SystemV/EST5",
        "localtime",
    ]
    actual = evaluate_expression(
        spark, "timezone string", valid_zones + invalid_zones, is_known_zone()
    )
    assert actual == [True] * len(valid_zones) + [False] * len(invalid_zones)


def test_as_timestamp_parses_iso_8601_formats(spark):
    cases = {
        "2026-01-01T02:00:00Z": at("2026-01-01 02:00"),
        "2026-01-01T02:00:00.1234567+05:45": at("2025-12-31 20:15:00.123456"),
        "2026-01-01T02:00Z": at("2026-01-01 02:00"),
        "2026-01-01T02:00:00,5-03": at("2026-01-01 05:00:00.5"),
        "20260101T020000+0100": at("2026-01-01 01:00"),
        "2025-12-31T24:00:00Z": at("2026-01-01 00:00"),
        "2025-12-31T24:00:01Z": None,
        "2026-01-01T02:00:00": None,
        "2026-01-01": None,
        "2026-02-30T00:00:00Z": None,
        "2026-01-01T02:00:00Z\n": None,
    }
    actual = evaluate_expression(
        spark, "text string", list(cases), as_timestamp(col("text"))
    )
    assert actual == list(cases.values())
