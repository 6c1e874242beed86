"""Daily statistics of valid readings, grouped by each location's local date.

``local_readings`` arguments expect the output of ``localise_fact`` or ``localise_readings``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, struct, when

from airshed.functions.clock import utc_midnight
from airshed.functions.means import rounded_mean
from airshed.functions.measures import count_where
from airshed.functions.readings import is_valid
from airshed.operators.local_time import localise_readings
from airshed.operators.series import SERIES, aggregate_readings

DAY_KEY = [*SERIES, "measure_date"]
STAT_COLUMNS = ["min_value", "max_value", "avg_value", "measurement_count"]

# Written in Spark SQL so the warehouse view and ``labelled_daily_stats`` share one definition.
LABELLED_DAILY_STATS = """
SELECT location_id, location_name, parameter_name, display_name AS parameter_display_name,
       default_unit AS unit, measure_date, min_value, max_value, avg_value, measurement_count
FROM {daily}
JOIN {locations} USING (location_id)
JOIN {parameters} USING (parameter_name)
"""


def _with_measure_date(local_readings: DataFrame) -> DataFrame:
    return local_readings.withColumnRenamed("local_date", "measure_date")


def local_day_totals(local_readings: DataFrame) -> DataFrame:
    """Aggregate valid readings to min, max, ``total`` and count ``n`` per series and local date."""
    return (
        _with_measure_date(local_readings.filter(is_valid()))
        .groupBy(*DAY_KEY)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
            count("value").alias("n"),
        )
    )


def daily_stats(local_readings: DataFrame) -> DataFrame:
    """Compute the min, max, mean and count of valid readings per series and local date.

    The mean is unweighted. Days follow the local time zone, so DST days have 23 or 25 hours.
    """
    return local_day_totals(local_readings).select(
        *DAY_KEY,
        "min_value",
        "max_value",
        rounded_mean().alias("avg_value"),
        col("n").cast("int").alias("measurement_count"),
    )


def labelled_daily_stats(
    daily: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Enrich daily statistics with the location name, pollutant display name and default unit."""
    return daily.sparkSession.sql(
        LABELLED_DAILY_STATS, daily=daily, locations=locations, parameters=parameters
    )


def daily_extreme_times(local_readings: DataFrame) -> DataFrame:
    """Return each local day's min and max, with the earliest time at which each was measured."""

    def first_reading_by(sort_key: Column) -> Column:
        return F.min(
            struct(sort_key.alias("rank"), "period_from", "local_hour", "value")
        )

    def flatten_struct(name: str) -> list[Column]:
        suffixes = {"value": "value", "period_from": "at", "local_hour": "hour"}
        return [
            col(name)[field].alias(f"{name}_{suffix}")
            for field, suffix in suffixes.items()
        ]

    value = col("value")
    return (
        _with_measure_date(local_readings.filter(is_valid()))
        .groupBy(*DAY_KEY)
        .agg(
            first_reading_by(value).alias("min"), first_reading_by(-value).alias("max")
        )
        .select(*DAY_KEY, *flatten_struct("min"), *flatten_struct("max"))
    )


def get_affected_day_keys(local_readings: DataFrame) -> DataFrame:
    """Return the distinct keys of the daily rows affected by these readings, valid or not."""
    return _with_measure_date(local_readings).select(*DAY_KEY).distinct()


def diff_daily_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted daily rows with their new values and an ``action``."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.select(*DAY_KEY, struct(*STAT_COLUMNS).alias("old"))
        .join(
            after.select(*DAY_KEY, struct(*STAT_COLUMNS).alias("new")), DAY_KEY, "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(*DAY_KEY, "new.*", action.alias("action"))
    )


def control_totals(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    """Return one row with the fact table row count and the valid reading count for ``today``.

    ``today`` is a local date. ``todays_count`` is null if it has no valid readings.
    """
    # This filter is pushed down to the scan and is wide enough to cover today in any time zone.
    start, end = (utc_midnight(date_add(lit(today), offset)) for offset in (-1, 2))
    recent = readings.filter(col("period_from").between(start, end) & is_valid())
    today_df = localise_readings(recent, sensors, locations).filter(
        col("local_date") == today
    )
    return aggregate_readings(readings, sensors, {"n": count_where()}, by=[]).select(
        coalesce("n", lit(0)).alias("fact_count"),
        today_df.agg(F.sum(lit(1))).scalar().alias("todays_count"),
    )
