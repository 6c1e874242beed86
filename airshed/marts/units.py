"""Convert readings to their pollutant's default unit so sensors in other units can be assessed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from airshed.functions.means import CONCENTRATION_TYPE
from airshed.operators.joins import broadcast_if_small, join_lookup
from airshed.operators.series import SERIES
from airshed.tables import FACT, MART, STAGING, Table

# A factor with a null ``parameter_name`` is the fallback for pollutants without a specific one.
FACTORS = Table(
    STAGING,
    "unit_factors",
    {
        "parameter_name": "string",
        "source_unit": "string",
        "unit": "string",
        "factor": "decimal(24,12)",
    },
    key=("parameter_name", "source_unit", "unit"),
    optional=("parameter_name",),
)

HARMONISED = Table(
    MART,
    "harmonised_measurement",
    {
        **FACT.types_of("sensor_id", "period_from", *SERIES),
        "source_unit": "string",
        "source_value": CONCENTRATION_TYPE,
        "unit": "string",
        **FACT.types_of("value", "has_flags"),
        "conversion": "string",
    },
    key=FACT.key,
    optional=("source_value", "value", "has_flags"),
    weekly_by="period_from",
)

# Conversion factors from ppb to micrograms per cubic metre, at 20 °C and 1013 hPa.
_PER_PPB = {"no2": "1.9125", "o3": "1.9957", "so2": "2.6609", "co": "1.1642"}
_MICROGRAMS = "µg/m³"


def standard_factors(spark: SparkSession) -> DataFrame:
    """Return conversion factors to µg/m³ from ``ug/m3`` and, for four gases, from ppb."""
    rows = [
        (gas, "ppb", _MICROGRAMS, Decimal(factor)) for gas, factor in _PER_PPB.items()
    ]
    return spark.createDataFrame(
        [(None, "ug/m3", _MICROGRAMS, Decimal(1)), *rows], FACTORS.ddl
    )


def _get_sensor_conversions(
    sensors: DataFrame, parameters: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return sensors of known pollutants with source unit, target unit and ``factor``, if any."""
    factors = FACTORS.conform(factors).distinct()
    if not factors.groupBy(*FACTORS.key).count().filter(col("count") > 1).isEmpty():
        raise ValueError("Two factors contradict each other.")
    factors = broadcast_if_small(factors)
    fallback_factors = factors.filter(col("parameter_name").isNull()).select(
        "source_unit", "unit", col("factor").alias("general")
    )
    target_units = parameters.select(
        "parameter_name", col("default_unit").alias("unit")
    )
    identity_factor = when(col("source_unit") == col("unit"), 1)
    return (
        sensors.withColumnRenamed("unit", "source_unit")
        .join(broadcast_if_small(target_units), "parameter_name")
        .join(factors, list(FACTORS.key), "left")
        .join(fallback_factors, ["source_unit", "unit"], "left")
        .withColumn("factor", coalesce(identity_factor, "factor", "general"))
        .drop("general")
    )


def harmonised_readings(
    readings: DataFrame, sensors: DataFrame, parameters: DataFrame, factors: DataFrame
) -> DataFrame:
    """Convert ``value`` to the default unit for readings with a known sensor and pollutant.

    The product is computed exactly, then rounded half away from zero. If there is no factor or
    the result overflows, ``value`` is null and ``conversion`` is ``unconvertible``. Units are
    matched by exact string comparison.
    """
    source_value = col("source_value")
    value = col("value")
    is_unconvertible = col("factor").isNull() | (
        source_value.isNotNull() & value.isNull()
    )
    conversion_status = (
        when(is_unconvertible, "unconvertible")
        .when(col("source_unit") == col("unit"), "same_unit")
        .otherwise("converted")
    )
    return (
        join_lookup(
            readings, _get_sensor_conversions(sensors, parameters, factors), "sensor_id"
        )
        .withColumnRenamed("value", "source_value")
        .withColumn(
            "value", (source_value * col("factor")).try_cast(CONCENTRATION_TYPE)
        )
        .withColumn("conversion", conversion_status)
        .select(HARMONISED.columns)
    )
