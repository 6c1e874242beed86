"""Data quality checks for entry errors in the manually maintained dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    trim,
    when,
)

from airshed.dimensions.updates import RULE_KEY
from airshed.functions.zones import is_known_zone
from airshed.operators.joins import broadcast_if_small, join_lookup
from airshed.sources.scratch import materialize


def _build_findings(df: DataFrame, key_col: str, **conditions: Column) -> DataFrame:
    findings = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.select(
        explode(array_compact(findings)).alias("finding"),
        col(key_col).alias("item"),
        coalesce("readings", lit(0)).alias("readings"),
    )


def audit_dimensions(
    readings: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    parameters: DataFrame,
    limits: DataFrame,
) -> DataFrame:
    """Return one row per finding and dimension key, with the number of affected readings."""
    reading_counts = readings.groupBy("sensor_id").agg(count("*").alias("readings"))
    sensors = materialize(
        sensors.join(reading_counts, "sensor_id", "left").fillna({"readings": 0})
    )

    def with_reading_count(dimension: DataFrame, join_key: str) -> DataFrame:
        totals = sensors.groupBy(join_key).agg(F.sum("readings").alias("readings"))
        return dimension.join(totals, join_key, "left")

    normalised_locations = locations.withColumn("name", lower(trim("location_name")))
    duplicate_names = (
        normalised_locations.groupBy("name")
        .agg(count("*").alias("namesakes"))
        .filter("namesakes > 1")
    )
    location_findings = _build_findings(
        with_reading_count(
            join_lookup(
                normalised_locations, duplicate_names, "name", "left", "location_id"
            ),
            "location_id",
        ),
        "location_id",
        unknown_zone=~is_known_zone(),
        shared_name=col("namesakes").isNotNull(),
        no_sensors=col("readings").isNull(),
    )

    sensor_findings = _build_findings(
        sensors.join(broadcast_if_small(parameters), "parameter_name"),
        "sensor_id",
        unit_mismatch=col("unit") != col("default_unit"),
    )

    rule_counts = limits.groupBy(*RULE_KEY).count()
    max_rule_counts = rule_counts.groupBy("parameter_name").agg(
        F.max("count").alias("copies")
    )
    parameter_findings = _build_findings(
        with_reading_count(
            parameters.join(max_rule_counts, "parameter_name", "left"), "parameter_name"
        ),
        "parameter_name",
        no_rule=col("copies").isNull(),
        repeated_rule=col("copies") > 1,
    )
    return location_findings.union(sensor_findings).union(parameter_findings)
