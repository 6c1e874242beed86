"""The measurement fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from airshed.functions.means import float_mean
from airshed.functions.measures import count_where, measured, sum_and_count
from airshed.operators.series import SERIES, label_readings
from airshed.tables import FACT


def measurement_fact(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join readings to their sensor's current location and pollutant, dropping unknown sensors.

    Null, negative and flagged values are kept, as are readings loaded by a run that later failed.
    """
    return label_readings(readings, sensors).select(FACT.columns)


def find_changed_sensors(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the IDs of sensors that are new or whose location or pollutant has changed."""
    return after.join(before, ["sensor_id", *SERIES], "left_anti").select("sensor_id")


def relabelling_effect(
    readings: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare each series' reading count and mean before and after a sensor table update.

    Only series that gain or lose readings are returned.
    """
    measures = {"readings": count_where(), **sum_and_count(col("value"))}
    join_keys = ["sensor_id", *SERIES]
    sensor_mappings = before.select(*join_keys, lit(True).alias("before")).join(
        after.select(*join_keys, lit(True).alias("after")), join_keys, "full"
    )
    sum_exprs = [
        F.sum(when(col(snapshot), col(name)).otherwise(0)).alias(f"{name}_{snapshot}")
        for snapshot in ("before", "after")
        for name in measures
    ]
    mapping_changed = col("before").isNull() | col("after").isNull()
    return (
        readings.groupBy("sensor_id")
        .agg(*measured(measures))
        .join(sensor_mappings, "sensor_id")
        .groupBy(*SERIES)
        .agg(bool_or(mapping_changed).alias("affected"), *sum_exprs)
        .filter("affected")
        .select(
            *SERIES,
            "readings_before",
            "readings_after",
            float_mean("total_before", "n_before").alias("mean_before"),
            float_mean("total_after", "n_after").alias("mean_after"),
        )
    )
