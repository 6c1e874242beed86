"""Supporting evidence for verdicts: exceeding readings, margins to the limit and breach times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
    year,
)

from airshed.compliance.rules import (
    ALLOWANCE,
    ANNUAL,
    DAILY,
    HOURLY,
    VERDICT_KEY,
    beyond_allowance,
    is_period,
    get_distinct_rules,
)
from airshed.functions.clock import epoch_hour, utc_midnight, utc_year
from airshed.functions.means import (
    CONCENTRATION_TYPE,
    float_mean,
    is_mean_above,
    precise_mean,
)
from airshed.functions.measures import sum_and_count
from airshed.functions.readings import has_value, is_valid
from airshed.operators.ordering import value_at, with_running_count
from airshed.operators.series import SERIES, daily_totals, label_readings, with_series
from airshed.sources.scratch import materialize

# For rank filters up to this threshold, Spark applies a per-task top-k limit before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def daily_means(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the UTC daily means used for daily limits, plus means excluding flagged values."""
    unflagged_aggs = sum_and_count(
        when(is_valid(), col("value")), "valid_total", "valid_n"
    )
    return daily_totals(readings, sensors, **unflagged_aggs).select(
        *SERIES,
        year("day").alias("year"),
        "day",
        float_mean().alias("daily_value"),
        col("n").alias("value_count"),
        float_mean("valid_total", "valid_n").alias("unflagged_value"),
        col("valid_n").alias("unflagged_count"),
    )


def annual_mean_margins(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Compare each year's mean of readings with each annual limit and report data coverage."""
    limit = col("limit_value")
    annual_limits = (
        get_distinct_rules(limits, ANNUAL)
        .select("parameter_name", "limit_value")
        .distinct()
    )
    return (
        daily_totals(readings, sensors)
        .groupBy(*SERIES, year("day").alias("year"))
        .agg(
            count_if(col("n") > 0).cast("int").alias("days_with_values"),
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
        )
        .join(annual_limits, "parameter_name")
        .select(
            *SERIES,
            "year",
            "limit_value",
            float_mean().alias("annual_mean"),
            col("n").alias("value_count"),
            "days_with_values",
            try_divide(float_mean(), limit.cast("double")).alias("share_of_limit"),
            is_mean_above(limit).alias("exceeded"),
        )
    )


def _readings_above_hourly_limits(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return one row per reading and hourly rule that it exceeds."""
    # Cast to the value column's type so predicate pushdown drops most readings at the scan.
    min_limit = (
        limits.filter(is_period(HOURLY))
        .agg(F.min("limit_value").cast(CONCENTRATION_TYPE))
        .scalar()
    )
    return (
        label_readings(readings.filter(col("value") > min_limit), sensors)
        .join(get_distinct_rules(limits, HOURLY), "parameter_name")
        .filter(col("value") > col("limit_value"))
        .withColumn("year", utc_year("period_from"))
        .select(*VERDICT_KEY, "sensor_id", "period_from", "value", "has_flags")
    )


def hourly_exceedance_readings(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return readings above each hourly limit, numbered chronologically per series and year."""
    numbered_exceedances = with_running_count(
        _readings_above_hourly_limits(readings, sensors, limits),
        keys=VERDICT_KEY,
        order=["period_from", "sensor_id"],
        slice_by=epoch_hour("period_from"),
    )
    return numbered_exceedances.select(
        *SERIES,
        "year",
        "limit_value",
        ALLOWANCE,
        "sensor_id",
        "period_from",
        "value",
        "has_flags",
        col("running").alias("nth"),
        beyond_allowance(col("running")).alias("beyond_allowance"),
    )


def _filter_limits_with_allowance(limits: DataFrame) -> DataFrame:
    return limits.filter(col(ALLOWANCE) >= 0)


def allowance_exhaustion(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the usage of each yearly exceedance allowance and when it was first breached."""
    limits = _filter_limits_with_allowance(limits)
    hourly_exceedances = _readings_above_hourly_limits(
        readings, sensors, limits
    ).select(*VERDICT_KEY, col("period_from").alias("at"))
    daily_exceedances = (
        daily_totals(readings, sensors)
        .join(get_distinct_rules(limits, DAILY), "parameter_name")
        .filter(is_mean_above(col("limit_value")))
        .withColumn("year", year("day"))
        .select(*VERDICT_KEY, utc_midnight("day").alias("at"))
    )
    running_counts = with_running_count(
        hourly_exceedances.unionByName(daily_exceedances)
        .groupBy(*VERDICT_KEY, "at")
        .count(),
        keys=VERDICT_KEY,
        order=["at"],
        slice_by=epoch_hour("at"),
        weight=col("count"),
    )
    allowance = col(ALLOWANCE).cast("bigint")
    used = F.sum("count")
    return running_counts.groupBy(*VERDICT_KEY).agg(
        used.alias("used"),
        greatest(allowance - used, lit(0)).alias("remaining"),
        F.min("at").alias("first_at"),
        value_at(allowance + 1, "at").alias("breached_at"),
    )


def _select_candidate_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Select the top-k readings per sensor and year, which can determine an hourly verdict.

    All readings are returned if k exceeds Spark's window group limit threshold.
    """
    values = readings.select(
        "sensor_id", utc_year("period_from").alias("year"), "value"
    )
    top_k = (limits.filter(is_period(HOURLY)).agg(F.max(ALLOWANCE)).first()[0] or 0) + 1
    if top_k > int(readings.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return values
    rank = row_number().over(
        Window.partitionBy("sensor_id", "year").orderBy(desc("value"))
    )
    return values.withColumn("place", rank).filter(col("place") <= top_k).drop("place")


def deciding_values(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the highest reading or daily mean after excluding the allowed exceedances.

    A rule is breached if and only if this value is above the limit, so it shows the margin by
    which the rule was met or breached.
    """
    readings = readings.filter(has_value())
    limits = _filter_limits_with_allowance(limits)
    rules = get_distinct_rules(limits, HOURLY, DAILY)
    daily_with_rules = (
        materialize(daily_totals(readings, sensors))
        .join(rules, "parameter_name")
        .withColumn("year", year("day"))
    )
    candidate_counts = daily_with_rules.groupBy(*VERDICT_KEY).agg(
        F.sum(when(is_period(HOURLY), col("n")).otherwise(1)).alias("candidates")
    )
    candidates = (
        with_series(_select_candidate_readings(readings, limits), sensors)
        .join(rules.filter(is_period(HOURLY)), "parameter_name")
        .select(*VERDICT_KEY, "value")
        .union(
            daily_with_rules.filter(is_period(DAILY)).select(
                *VERDICT_KEY, precise_mean()
            )
        )
    )
    ranked_values = with_running_count(
        candidates.groupBy(*VERDICT_KEY, "value").count(),
        keys=VERDICT_KEY,
        order=[desc("value")],
        slice_by=-floor("value"),
        weight=col("count"),
    )
    deciding_value = value_at(col(ALLOWANCE).cast("bigint") + 1, "value")
    return (
        ranked_values.groupBy(*VERDICT_KEY)
        .agg(deciding_value.alias("value"))
        .join(candidate_counts, VERDICT_KEY)
        .select(
            *VERDICT_KEY,
            "candidates",
            col("value").cast("double").alias("deciding_value"),
            coalesce(col("value") > col("limit_value"), lit(False)).alias("breached"),
        )
    )
