"""The air-quality index: six levels, from good to extremely poor, set by the worst pollutant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, when

from airshed.functions.clock import hour_start
from airshed.functions.means import MILLION, millionths
from airshed.functions.readings import is_valid

# European Air Quality Index: upper bounds of levels 1 to 5 in µg/m³, for hourly means.
LEVEL_EDGES = {
    "pm25": (5, 15, 50, 90, 140),
    "pm10": (15, 45, 120, 195, 270),
    "o3": (60, 100, 120, 160, 180),
    "no2": (10, 25, 60, 100, 150),
    "so2": (20, 40, 125, 190, 275),
}
# Ties between pollutants are broken in this order.
POLLUTANTS = sorted(LEVEL_EDGES)


def _compute_hourly_levels(fact: DataFrame) -> DataFrame:
    """Compute one level column per pollutant and the ``index_level``, per location and clock hour.

    Grouping hourly readings by hour barely reduces the row count, so all pollutants are pivoted in
    a single aggregation and shuffle.
    """
    pollutant = col("parameter_name")

    def compute_level(name: str) -> Column:
        pollutant_value = when(pollutant == name, col("millionths"))
        threshold_checks = (
            F.sum(pollutant_value) > count(pollutant_value) * (threshold * MILLION)
            for threshold in LEVEL_EDGES[name]
        )
        return 1 + sum(is_exceeded.cast("int") for is_exceeded in threshold_checks)

    return (
        fact.filter(is_valid() & pollutant.isin(POLLUTANTS))
        .withColumn("millionths", millionths(col("value")))
        .groupBy("location_id", hour_start("period_from").alias("hour_start"))
        .agg(*(compute_level(name).alias(name) for name in POLLUTANTS))
        .withColumn("index_level", greatest(*POLLUTANTS))
    )


def _first_matching_pollutant(target: Column) -> Column:
    return coalesce(*(when(col(name) == target, name) for name in POLLUTANTS))


def air_quality_index(fact: DataFrame) -> DataFrame:
    """Return each location's hourly index from valid readings and the pollutant that sets it."""
    return _compute_hourly_levels(fact).select(
        "location_id",
        "hour_start",
        "index_level",
        _first_matching_pollutant(col("index_level")).alias("deciding_pollutant"),
        sum(col(name).isNotNull().cast("int") for name in POLLUTANTS).alias(
            "pollutants"
        ),
    )


def dominant_pollutant(fact: DataFrame) -> DataFrame:
    """Return the pollutant that most often sets each location's index; tied hours count for all."""
    max_dominant_hours = greatest(*POLLUTANTS)
    return (
        _compute_hourly_levels(fact)
        .groupBy("location_id")
        .agg(
            count("*").alias("hours_rated"),
            *(
                count_if(col(name) == col("index_level")).alias(name)
                for name in POLLUTANTS
            ),
        )
        .select(
            "location_id",
            _first_matching_pollutant(max_dominant_hours).alias("parameter_name"),
            max_dominant_hours.alias("hours_led"),
            "hours_rated",
            (max_dominant_hours / col("hours_rated")).alias("share"),
        )
    )
