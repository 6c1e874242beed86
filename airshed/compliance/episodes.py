"""Detect pollution episodes: exceedances in consecutive hours or days, or at nearby locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
)

from airshed.compliance.rules import DAILY, HOURLY, get_strictest_limits
from airshed.functions.clock import SECONDS_PER_HOUR, epoch_hour
from airshed.functions.means import is_mean_above, precise_mean
from airshed.functions.measures import measured, sum_and_count
from airshed.functions.readings import is_valid
from airshed.operators.components import with_component
from airshed.operators.proximity import link_nearby
from airshed.operators.series import SERIES, daily_totals
from airshed.sources.scratch import materialize

NEIGHBOUR_KM = 25.0


def sustained_exceedances(
    fact: DataFrame, limits: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Return streaks of at least ``min_hours`` hours above the pollutant's lowest hourly limit.

    Public alerts require three consecutive hours above a threshold, not a single spike. Each clock
    hour is evaluated on the mean of its valid readings. An hour without any ends the streak.
    """
    # Gaps and islands: the window has one row per exceedance hour.
    streak_id = col("hour") - row_number().over(
        Window.partitionBy(*SERIES).orderBy("hour")
    )
    return (
        fact.filter(is_valid())
        .join(get_strictest_limits(limits, HOURLY), "parameter_name")
        .groupBy(*SERIES, "limit_value", epoch_hour("period_from").alias("hour"))
        .agg(*measured(sum_and_count(col("value"))))
        .filter(is_mean_above(col("limit_value")))
        .withColumn("stretch", streak_id)
        .groupBy(*SERIES, "limit_value", "stretch")
        .agg(
            timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("started_at"),
            count("*").cast("int").alias("hours"),
            F.max(precise_mean()).cast("double").alias("peak_mean"),
        )
        .filter(col("hours") >= min_hours)
        .drop("stretch")
    )


def exceedance_episodes(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return maximal streaks of UTC days whose mean exceeds the pollutant's lowest daily limit."""
    # Gaps and islands: with one row per day, date minus row number is constant within a streak.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy(*SERIES).orderBy("day")
    )
    return (
        daily_totals(readings, sensors)
        .join(get_strictest_limits(limits, DAILY), "parameter_name")
        .filter(is_mean_above(col("limit_value")))
        .withColumns({"stretch": streak_id, "mean": precise_mean()})
        .groupBy(*SERIES, "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.min("limit_value").alias("limit_value"),
            F.max("mean").cast("double").alias("peak_mean"),
            min_by("day", struct(-col("mean"), "day")).alias("peak_day"),
        )
        .drop("stretch")
    )


def regional_episodes(
    episodes: DataFrame, locations: DataFrame, distance_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Merge a pollutant's local episodes that share a day and are at most ``distance_km`` apart.

    Regional episodes are connected components, so one can extend across a country. ``hits`` is
    the number of exceedance days summed over all its locations.
    """
    geocoded_episodes = episodes.join(
        locations.select("location_id", "latitude", "longitude"), "location_id"
    )
    vertices = materialize(
        geocoded_episodes.withColumn("vertex", monotonically_increasing_id())
    )
    days = sequence(unix_date("first_day"), unix_date("last_day"))
    edges = link_nearby(
        vertices.withColumn("day", explode(days)),
        ["parameter_name", "day"],
        distance_km,
    )
    return (
        with_component(vertices, edges)
        .groupBy("component", *SERIES)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("days").alias("hits"),
            F.max("peak_mean").alias("peak_mean"),
        )
        .groupBy("component", "parameter_name")
        .agg(
            F.min("first_day").alias("first_day"),
            F.min(struct("first_day", "location_id"))["location_id"].alias(
                "first_location_id"
            ),
            F.max("last_day").alias("last_day"),
            F.sum("hits").alias("hits"),
            count("*").alias("locations"),
            F.max("peak_mean").alias("peak_mean"),
        )
        .drop("component")
    )
