"""The date dimension, which lets reports show days without data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from airshed.functions.clock import utc_date
from airshed.sources.scratch import materialize
from airshed.tables import MART, Table

DATES = Table(
    MART,
    "dim_date",
    {
        "calendar_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "iso_week": "int",
        "iso_weekday": "int",
        "is_weekend": "boolean",
        "has_readings": "boolean",
    },
    key=("calendar_date",),
)


def date_dimension(readings: DataFrame) -> DataFrame:
    """Build a row per date in the readings' range, padded a day at each end for local dates."""
    day = col("calendar_date")
    observed_dates = materialize(
        readings.select(utc_date("period_from").alias("calendar_date")).distinct()
    )
    epoch_days = sequence(unix_date(F.min(day)) - 1, unix_date(F.max(day)) + 1)
    iso_weekday = weekday(day) + 1
    return (
        observed_dates.agg(epoch_days.alias("span"))
        .select(explode("span").alias("number"))
        .select(date_from_unix_date("number").alias("calendar_date"))
        .join(observed_dates.withColumn("observed", lit(True)), "calendar_date", "left")
        .select(
            day,
            year(day).alias("year"),
            quarter(day).alias("quarter"),
            month(day).alias("month"),
            weekofyear(day).alias("iso_week"),
            iso_weekday.alias("iso_weekday"),
            (iso_weekday >= 6).alias("is_weekend"),
            col("observed").isNotNull().alias("has_readings"),
        )
    )
