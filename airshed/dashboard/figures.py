"""Metrics for the dashboard's tiles and charts.

Flagged and negative values are included unless stated otherwise. ``local_readings`` parameters
expect the output of ``localise_fact`` or ``localise_readings``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    trunc,
    when,
)

from airshed.compliance.rules import ANNUAL, DAILY, HOURLY, is_period
from airshed.functions.clock import utc_date, utc_month
from airshed.functions.means import CONCENTRATION_TYPE, float_mean, rounded_mean
from airshed.functions.measures import (
    Measure,
    merge_aggregates,
    count_where,
    measured,
    sum_and_count,
)
from airshed.functions.readings import has_value, is_flagged, is_valid
from airshed.marts.daily import local_day_totals
from airshed.operators.ordering import with_running_count
from airshed.operators.series import SERIES, aggregate_readings, with_series
from airshed.sources.scratch import materialize
from airshed.tables import MART, Table

TRAFFIC_POLLUTANT = "no2"
SEASONS = ("winter", "spring", "summer", "autumn")

SUMMARY = Table(
    MART,
    "dashboard_summary",
    {
        "parameter_name": "string",
        "country_code": "string",
        "location_id": "string",
        "month": "date",
        "readings": "bigint",
        "flagged": "bigint",
        "sensors": "bigint",
        "min_value": CONCENTRATION_TYPE,
        "max_value": CONCENTRATION_TYPE,
        "mean_value": "double",
    },
    key=("parameter_name", "country_code", "location_id", "month"),
    optional=(
        "country_code",
        "location_id",
        "month",
        "min_value",
        "max_value",
        "mean_value",
    ),
)

# The rank error of an approximate percentile is at most the value count divided by this.
_PERCENTILE_ACCURACY = 5_000


def measurement_kpis(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one row with the measurement count, mean value and time range."""
    measures = {
        "measurements": count_where(),
        **sum_and_count(col("value")),
        "first_at": Measure(F.min, "period_from"),
        "last_at": Measure(F.max, "period_from"),
    }
    return aggregate_readings(readings, sensors, measures, by=[]).select(
        coalesce("measurements", lit(0)).alias("measurements"),
        float_mean().alias("mean_value"),
        "first_at",
        "last_at",
    )


def exceedance_total(report: DataFrame) -> DataFrame:
    """Sum the compliance report's exceedances into one row, overall and by averaging period."""
    period_filters = {
        "total": lit(True),
        "hourly": is_period(HOURLY),
        "daily": is_period(DAILY),
        "annual": is_period(ANNUAL),
    }
    return report.agg(
        *(
            coalesce(F.sum(when(condition, col("no_of_exceedances"))), lit(0)).alias(
                name
            )
            for name, condition in period_filters.items()
        )
    )


def pollutant_trend(
    readings: DataFrame,
    sensors: DataFrame,
    grains: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Compute each pollutant's mean across locations per UTC ``bucket``, for each of ``grains``."""
    measures = sum_and_count(col("value"))
    daily_totals = aggregate_readings(
        readings, sensors, measures, by=["parameter_name"], day=utc_date("period_from")
    )
    buckets = (
        struct(
            lit(grain).alias("grain"),
            (col("day") if grain == "day" else trunc("day", grain)).alias("bucket"),
        )
        for grain in grains
    )
    return (
        daily_totals.select("*", inline(array(*buckets)))
        .groupBy("grain", "bucket", "parameter_name")
        .agg(*merge_aggregates(measures))
        .withColumns({"mean_value": float_mean(), "value_count": col("n")})
        .drop(*measures)
    )


def city_comparison(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame
) -> DataFrame:
    """Rank locations by descending mean value for each pollutant; ties share a rank."""
    location_means = materialize(
        aggregate_readings(
            readings.filter(has_value()), sensors, sum_and_count(col("value"))
        )
        .join(locations, "location_id")
        .select(
            "location_id",
            "location_name",
            "parameter_name",
            rounded_mean().alias("mean_value"),
            col("n").alias("value_count"),
        )
    )
    rank_keys = ["parameter_name", "mean_value"]
    running_counts = with_running_count(
        location_means.groupBy(*rank_keys).count(),
        keys=["parameter_name"],
        order=[desc("mean_value")],
        slice_by=-floor("mean_value"),
        weight=col("count"),
    )
    rank = col("running") - col("count") + 1
    return location_means.join(running_counts, rank_keys).select(
        *location_means.columns, rank.alias("pollution_rank")
    )


def local_hour_totals(local_readings: DataFrame, parameter: str) -> DataFrame:
    """Compute a pollutant's sum (``total``) and count (``n``) per location and local hour."""
    return (
        local_readings.filter((col("parameter_name") == parameter) & has_value())
        .groupBy("location_id", "local_hour")
        .agg(*measured(sum_and_count(col("value"))))
    )


def intraday_profile(
    local_readings: DataFrame, locations: DataFrame, parameter: str = TRAFFIC_POLLUTANT
) -> DataFrame:
    """Compute a pollutant's mean per location and local hour of day."""
    return (
        local_hour_totals(local_readings, parameter)
        .join(locations, "location_id")
        .select(
            "location_id",
            "location_name",
            "local_hour",
            float_mean().alias("mean_value"),
            col("n").alias("value_count"),
        )
    )


def seasonal_means(local_readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Average the daily mean and daily range of valid readings by hemisphere-adjusted season."""
    hemisphere_offset = when(col("latitude") < 0, 2).otherwise(0)
    season = lit(list(SEASONS))[
        (floor(month("measure_date") / 3) + hemisphere_offset) % 4
    ]
    return (
        local_day_totals(local_readings)
        .join(locations, "location_id")
        .groupBy(*SERIES, season.alias("season"))
        .agg(
            count("*").alias("days"),
            avg(float_mean()).alias("mean_level"),
            avg((col("max_value") - col("min_value")).cast("double")).alias(
                "mean_range"
            ),
        )
    )


def summary_cube(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up each pollutant's metrics by geography and time; a null key means "all".

    The geographic levels are location, country and network; the time levels are UTC month and all
    time. Time is rolled up per sensor first, leaving one row per sensor and time bucket, so a row
    count gives the distinct sensor count at any geographic level.
    """
    measures = {
        "readings": count_where(),
        "flagged": count_where(is_flagged()),
        "min_value": Measure(F.min, "value"),
        "max_value": Measure(F.max, "value"),
        **sum_and_count(col("value")),
    }
    sensor_rollup = (
        readings.groupBy("sensor_id", utc_month("period_from").alias("month"))
        .agg(*measured(measures))
        .groupingSets([["sensor_id", "month"], ["sensor_id"]], "sensor_id", "month")
        .agg(*merge_aggregates(measures))
    )
    geo_levels = (["country_code", "location_id"], ["country_code"], [])
    return (
        with_series(sensor_rollup, sensors)
        .join(locations.select("location_id", "country_code"), "location_id")
        .groupingSets(
            [["parameter_name", *geo_cols, "month"] for geo_cols in geo_levels],
            *SUMMARY.key,
        )
        .agg(count("*").alias("sensors"), *merge_aggregates(measures))
        .withColumn("mean_value", float_mean())
        .select(SUMMARY.columns)
    )


def concentration_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of valid readings per pollutant, by UTC month and overall.

    Each task shuffles one small sketch per group, so pollutant skew does not add to the merge cost.
    """
    approx_percentiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    group_cols = ["parameter_name", "month"]
    return (
        fact.filter(is_valid())
        .withColumn("month", utc_month("period_from"))
        .groupingSets([group_cols, ["parameter_name"]], *group_cols)
        .agg(count("*").alias("value_count"), approx_percentiles.alias("found"))
        .select(
            *group_cols,
            "value_count",
            *(col("found")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )
