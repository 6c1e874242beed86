"""Limit rule lookups and predicates shared by the compliance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airshed.operators.joins import broadcast_if_small
from airshed.operators.series import SERIES

HOURLY = "1_hour"
DAILY = "24_hours"
ANNUAL = "1_year"
EIGHT_HOURS = "8_hours_max"

ALLOWANCE = "allowed_exceedances_per_year"
RULE_COLUMNS = ["averaging_period", "limit_value", ALLOWANCE]

# Verdict grain: one row per series, year and rule.
VERDICT_KEY = [*SERIES, "year", *RULE_COLUMNS]


def get_distinct_rules(limits: DataFrame, *periods: str) -> DataFrame:
    """Return the distinct rules for the given averaging periods, ignoring type, unit and dates.

    Rules are deduplicated so that duplicates cannot fan out joins and inflate counts.
    """
    period_limits = limits.filter(col("averaging_period").isin(*periods))
    return broadcast_if_small(
        period_limits.select("parameter_name", *RULE_COLUMNS).distinct()
    )


def get_strictest_limits(limits: DataFrame, period: str) -> DataFrame:
    """Return each pollutant's lowest ``limit_value`` for an averaging period."""
    period_limits = limits.filter(is_period(period))
    min_limits = period_limits.groupBy("parameter_name").agg(
        F.min("limit_value").alias("limit_value")
    )
    return broadcast_if_small(min_limits)


def is_period(period: str) -> Column:
    """Return whether the row's rule has the given averaging period."""
    return col("averaging_period") == period


def beyond_allowance(exceedance_count: Column) -> Column:
    """Return whether ``exceedance_count`` is above the allowance, treating null as zero allowed."""
    return exceedance_count > coalesce(ALLOWANCE, lit(0))
