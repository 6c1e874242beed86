"""Tests for the approximate queries against exact counts and ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from airshed.dashboard.queries import approx_concentration_percentiles
from airshed.ingestion.queries import approx_redelivery_rate
from airshed.marts.plain_sql import VALID, labelled_readings_sql
from tests.comparison import run_sql
from tests.rows import values

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def collect_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return list(zip(*run_sql(statement, data_dir).to_pydict().values()))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_percentiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    valid_readings_sql = f"SELECT parameter_name, utc::DATE, value FROM {labelled_readings_sql()} WHERE {VALID} ORDER BY 3"
    for pollutant, day, value in collect_sql_rows(valid_readings_sql, data_dir):
        groups[pollutant, day.replace(day=1)].append(value)
        groups[pollutant, None].append(value)

    actual = values(approx_concentration_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for pollutant, month, count, *percentiles in actual:
        group = groups[pollutant, month]
        assert count == len(group) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(group, value) + 1
            max_rank = bisect_right(group, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", [*DATA_DIR_FIXTURES, "large_dir"])
def test_approx_distinct_count_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    deliveries_sql = "SELECT sensor_id, period_from FROM reading_deliveries WHERE period_from IS NOT NULL"
    for key in collect_sql_rows(deliveries_sql, data_dir):
        groups[key[1].date()].append(key)
        groups[None].append(key)

    actual = values(approx_redelivery_rate(spark, data_dir))
    assert len(actual) == len(groups)
    for day, delivery_count, approx_count, rate in actual:
        exact_count = len(set(groups[day]))
        assert (
            delivery_count == len(groups[day]) and rate == delivery_count / approx_count
        )
        assert abs(approx_count - exact_count) <= max(0.03 * exact_count, 2)
