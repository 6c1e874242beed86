"""Rolling eight-hour means, used to assess ozone and carbon monoxide compliance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
    zeroifnull,
)

from airshed.compliance.rules import (
    ALLOWANCE,
    EIGHT_HOURS,
    beyond_allowance,
    get_distinct_rules,
)
from airshed.functions.clock import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    add_hours,
    utc_date,
)
from airshed.functions.means import float_mean, precise_mean
from airshed.functions.readings import has_value
from airshed.operators.joins import broadcast_if_small
from airshed.operators.series import SERIES
from airshed.operators.slices import ROWS_PER_SLICE
from airshed.sources.scratch import materialize

OZONE = "o3"

# The first and last of eight consecutive hourly periods start seven hours apart.
LOOKBACK_HOURS = 7


def _compute_rolling_sums(
    df: DataFrame, *extra_keys: str, with_ends: bool = True
) -> DataFrame:
    """Replace ``total`` and ``n`` with their rolling sums per series and ``extra_keys``.

    Rows are partitioned by UTC ``day``, with the previous day's lookback rows copied in. Each
    rolling sum is the difference of two cumulative sums, so its cost is independent of window size.
    """
    reading_date = utc_date("period_from")
    last_affected_date = utc_date(add_hours("period_from", LOOKBACK_HOURS))
    window = Window.partitionBy(*SERIES, "day", *extra_keys).orderBy("micros")
    bound_offset = int(not with_ends)
    start_offset = -LOOKBACK_HOURS * MICROS_PER_HOUR
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, -bound_offset)
    expired_frame = window.rangeBetween(
        Window.unboundedPreceding, start_offset + bound_offset - 1
    )

    def rolling_sum(name: str) -> Column:
        return zeroifnull(F.sum(name).over(cumulative_frame)) - zeroifnull(
            F.sum(name).over(expired_frame)
        )

    return (
        df.withColumn("micros", unix_micros("period_from"))
        .withColumn(
            "day", explode(array_distinct(array(reading_date, last_affected_date)))
        )
        .withColumns({"total": rolling_sum("total"), "n": rolling_sum("n")})
        .filter(col("day") == reading_date)
        .drop("micros", *extra_keys)
    )


def _compute_rolling_sums_by_second(df: DataFrame) -> DataFrame:
    """Compute rolling sums for skewed series with too many readings per day for one task.

    A window's first and last second are exactly one lookback apart, so partitioning by epoch second
    modulo the lookback keeps both boundaries together. The whole seconds between them are summed
    from per-second aggregates.
    """
    epoch_second = unix_seconds("period_from")
    per_second_totals = df.groupBy(
        *SERIES, timestamp_seconds(epoch_second).alias("period_from")
    ).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    interior_sums = _compute_rolling_sums(per_second_totals, with_ends=False).select(
        *SERIES, epoch_second.alias("second"), struct("total", "n").alias("between")
    )
    phase = pmod(epoch_second, LOOKBACK_HOURS * SECONDS_PER_HOUR)
    boundary_sums = _compute_rolling_sums(df.withColumn("phase", phase), "phase")
    return (
        boundary_sums.withColumn("second", epoch_second)
        .join(interior_sums, [*SERIES, "second"])
        .withColumns(
            {name: col(name) + col("between")[name] for name in ("total", "n")}
        )
        .withColumn("total", col("total").cast(boundary_sums.schema["total"].dataType))
        .select(boundary_sums.columns)
    )


def rolling_totals(fact: DataFrame, rows_per_task: int = ROWS_PER_SLICE) -> DataFrame:
    """Compute the rolling sum (``total``) and count (``n``) for each non-null reading.

    The window covers the same series from seven hours before ``period_from`` to ``period_from``,
    inclusive. Skewed series, with more than ``rows_per_task`` readings on any day, are detected
    eagerly and split across tasks.
    """
    readings = fact.filter(has_value()).select(
        *SERIES, "period_from", col("value").alias("total"), lit(1).alias("n")
    )
    daily_counts = readings.groupBy(*SERIES, utc_date("period_from")).count()
    skewed_keys = daily_counts.filter(col("count") > rows_per_task).select(SERIES)
    if skewed_keys.isEmpty():
        return _compute_rolling_sums(readings)
    skewed_keys = broadcast_if_small(materialize(skewed_keys.distinct()))
    skewed_sums = _compute_rolling_sums_by_second(
        readings.join(skewed_keys, SERIES, "left_semi")
    )
    return _compute_rolling_sums(readings.join(skewed_keys, SERIES, "left_anti")).union(
        skewed_sums
    )


def daily_peaks(fact: DataFrame, parameter: str = OZONE) -> DataFrame:
    """Return a pollutant's maximum eight-hour mean per UTC day and when it first occurred."""
    peak_sort_key = struct((-precise_mean()).alias("rank"), "period_from", "total", "n")
    return (
        rolling_totals(fact.filter(col("parameter_name") == parameter))
        .groupBy(*SERIES, "day")
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            "location_id",
            "day",
            float_mean("peak.total", "peak.n").alias("max_8h_mean"),
            col("peak.period_from").alias("peak_at"),
            col("peak.n").alias("window_readings"),
        )
    )


def eight_hour_exceedances(fact: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the days with a rolling mean above the limit, per series, year and eight-hour rule."""
    rules = get_distinct_rules(limits, EIGHT_HOURS)
    exceedance_count = count_if("exceeded")
    verdict = when(
        beyond_allowance(exceedance_count), "too_many_exceedances"
    ).otherwise("within_limits")
    return (
        rolling_totals(fact.join(rules, "parameter_name", "left_semi"))
        .groupBy(*SERIES, "day")
        .agg(F.max(precise_mean()).alias("peak"))
        .join(rules, "parameter_name")
        .withColumn("exceeded", col("peak") > col("limit_value"))
        .groupBy(*SERIES, year("day").alias("year"), "limit_value", ALLOWANCE)
        .agg(exceedance_count.alias("no_of_exceedances"), verdict.alias("result"))
    )
