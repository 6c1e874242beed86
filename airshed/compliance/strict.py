"""Compliance reports that interpret the regulations more strictly than the main report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, count_if, when, year

from airshed.compliance.exceedances import (
    count_exceedances,
    aggregate_values,
    with_exceeded_limit,
)
from airshed.compliance.rules import (
    ANNUAL,
    DAILY,
    HOURLY,
    RULE_COLUMNS,
    VERDICT_KEY,
    beyond_allowance,
    is_period,
    get_distinct_rules,
)
from airshed.functions.clock import hour_bit, utc_date
from airshed.functions.means import is_mean_above
from airshed.functions.measures import Measure, merge_aggregates, sum_and_count
from airshed.functions.readings import has_value, is_usable
from airshed.operators.joins import broadcast_if_small
from airshed.operators.local_time import localise_readings
from airshed.operators.series import SERIES, aggregate_readings
from airshed.tables import LIMITS

# Minimum data coverage: 75% of the hours in a day and in a year.
MIN_HOURS_PER_DAY = 18
MIN_HOURS_PER_YEAR = 6_570


def _aggregate_usable_daily(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Aggregate usable readings per series, rule and UTC day: sum, count, hours and exceedances."""
    value = col("value")
    masked_readings = with_exceeded_limit(
        readings.withColumn("value", when(is_usable(), value)), limits
    )
    measures = {
        **sum_and_count(value),
        "hours": Measure(
            bit_or, when(has_value(), hour_bit("period_from")).otherwise(0)
        ),
    }
    exceeded_limit = col("exceeded_limit")
    count_above_limit = when(exceeded_limit >= col("limit_value"), col("n")).otherwise(
        0
    )
    group_cols = {"day": utc_date("period_from"), "exceeded_limit": exceeded_limit}
    return (
        aggregate_readings(masked_readings, sensors, measures, **group_cols)
        .join(get_distinct_rules(limits, HOURLY, DAILY, ANNUAL), "parameter_name")
        .groupBy(*SERIES, *RULE_COLUMNS, "day")
        .agg(F.sum(count_above_limit).alias("n_above"), *merge_aggregates(measures))
        .withColumns({"hours": bit_count("hours"), "year": year("day")})
    )


def _switch_on_period(hourly: Column, daily: Column, annual: Column) -> Column:
    return (
        when(is_period(HOURLY), hourly).when(is_period(DAILY), daily).otherwise(annual)
    )


def coverage_checked_exceedances(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compute verdicts from usable readings only, excluding means with insufficient coverage.

    ``periods_judged`` counts the qualifying readings, days or years. If none qualify,
    the result is ``insufficient_data`` rather than ``within_limits``.
    """
    exceeds_limit = is_mean_above(col("limit_value"))
    has_daily_coverage = col("hours") >= MIN_HOURS_PER_DAY
    has_annual_coverage = col("hours") >= MIN_HOURS_PER_YEAR
    annual_aggregates = (
        _aggregate_usable_daily(readings, sensors, limits)
        .groupBy(*VERDICT_KEY)
        .agg(
            count_if(has_daily_coverage).alias("days"),
            count_if(has_daily_coverage & exceeds_limit).alias("days_above"),
            *(F.sum(name).alias(name) for name in ("total", "n", "n_above", "hours")),
        )
    )
    period_count = _switch_on_period(
        col("n"), col("days"), has_annual_coverage.cast("bigint")
    )
    exceedance_count = _switch_on_period(
        col("n_above"),
        col("days_above"),
        (has_annual_coverage & exceeds_limit).cast("bigint"),
    )
    verdict = (
        when(period_count == 0, "insufficient_data")
        .when(beyond_allowance(exceedance_count), "breached")
        .otherwise("within_limits")
    )
    return annual_aggregates.select(
        *VERDICT_KEY,
        period_count.alias("periods_judged"),
        exceedance_count.alias("no_of_exceedances"),
        verdict.alias("result"),
    )


def exceedances_in_force(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame, limits: DataFrame
) -> DataFrame:
    """Count exceedances per local year for rules in force on the day and in the sensor's unit.

    Rules that differ only in ``limit_id`` are deduplicated, keeping the lowest id.
    """
    rules = (
        limits.filter(col("averaging_period").isin(HOURLY, DAILY, ANNUAL))
        .groupBy(*(name for name in LIMITS.columns if name != "limit_id"))
        .agg(F.min("limit_id").alias("limit_id"))
    )
    local_readings = localise_readings(readings, sensors, locations).select(
        *SERIES, "unit", col("local_date").alias("day"), "value"
    )
    day = col("day")
    aggregates_with_rules = (
        aggregate_values(local_readings, limits)
        .join(broadcast_if_small(rules), ["parameter_name", "unit"])
        .filter(day.between(col("valid_from"), coalesce("valid_until", day)))
        .select(
            *SERIES, "limit_id", *RULE_COLUMNS, "day", "exceeded_limit", "total", "n"
        )
    )
    return count_exceedances(aggregates_with_rules).select(
        "location_id",
        "limit_id",
        "year",
        "parameter_name",
        "averaging_period",
        "limit_value",
        "no_of_exceedances",
        beyond_allowance(col("no_of_exceedances")).alias("breached"),
    )
