"""Consistency checks between co-located sensors, to detect faults that quality flags miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from airshed.functions.clock import hour_start, utc_date, utc_month
from airshed.functions.means import float_mean, millionths
from airshed.functions.measures import measured, sum_and_count
from airshed.functions.readings import is_valid
from airshed.operators.series import SERIES
from airshed.sources.scratch import materialize

FINE, COARSE = "pm25", "pm10"


def colocated_bias(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare each sensor's daily means with those of its peers in the same series and unit.

    A positive ``bias`` means that the sensor reads high. The peer mean is derived by subtracting
    the sensor's own mean from the daily sum over all sensors, which avoids a pairwise self-join.
    """
    group_keys = [*SERIES, "unit", "day"]
    daily_means = materialize(
        readings.filter(is_valid())
        .groupBy("sensor_id", utc_date("period_from").alias("day"))
        .agg(*measured(sum_and_count(col("value"))))
        .join(sensors, "sensor_id")
        .select("sensor_id", *group_keys, float_mean().alias("own"))
    )
    multi_sensor_days = (
        daily_means.groupBy(*group_keys)
        .agg(F.sum("own").alias("all"), count("*").alias("sensors"))
        .filter(col("sensors") > 1)
    )
    peer_mean = (col("all") - col("own")) / (col("sensors") - 1)
    difference = col("own") - peer_mean
    return (
        daily_means.join(multi_sensor_days, group_keys)
        .groupBy("sensor_id", *SERIES)
        .agg(
            count("*").alias("days_compared"),
            avg(peer_mean).alias("others_mean"),
            avg(difference).alias("bias"),
            avg(F.abs(difference)).alias("mean_abs_difference"),
        )
    )


def particle_inversions(fact: DataFrame) -> DataFrame:
    """Count the hours in which mean PM2.5 exceeded mean PM10, per location and UTC month.

    PM2.5 is a subset of PM10, so an inversion means that one of the sensors is wrong.
    """

    def scaled_value(pollutant: str) -> Column:
        return when(col("parameter_name") == pollutant, millionths(col("value")))

    def cross_multiply(pollutant: str, other: str) -> Column:
        return F.sum(scaled_value(pollutant)).cast("decimal(19,0)") * count(
            scaled_value(other)
        )

    hours_compared = count("inverted")
    hours_inverted = count_if("inverted")
    return (
        fact.filter(is_valid() & col("parameter_name").isin(FINE, COARSE))
        .groupBy("location_id", hour_start("period_from").alias("hour_start"))
        .agg(
            (
                cross_multiply(FINE, other=COARSE) > cross_multiply(COARSE, other=FINE)
            ).alias("inverted")
        )
        .filter(col("inverted").isNotNull())
        .groupBy("location_id", utc_month("hour_start").alias("month"))
        .agg(
            hours_compared.alias("hours_compared"),
            hours_inverted.alias("hours_inverted"),
            (hours_inverted / hours_compared).alias("share"),
        )
    )
