"""Day-ahead forecasts of the mean concentration and the risk of exceeding a daily limit.

Concentrations vary multiplicatively, so both models work on a log scale. Features are relative to
each series' own recent history, which lets one model serve all locations and pollutants.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    expm1,
    greatest,
    lead,
    lit,
    log1p,
    try_divide,
    unix_date,
    weekday,
    when,
)

from airshed.compliance.rules import DAILY, get_strictest_limits
from airshed.functions.clock import hour_of_day
from airshed.functions.means import float_mean, is_mean_above
from airshed.functions.measures import sum_and_count
from airshed.functions.readings import is_valid
from airshed.models.fitting import fit_linear, fit_logistic, probability
from airshed.operators.series import SERIES, daily_totals
from airshed.sources.scratch import materialize

HISTORY_DAYS = 28
# The last hours of a UTC day are the most predictive of the next day.
LATE_HOUR = 21

_CHANGE_FEATURES = ["below_usual", "typical_surplus", "late_surplus", "weekend_step"]
_RISK_FEATURES = ["over_limit", *_CHANGE_FEATURES]


def _log_level(concentration: Column) -> Column:
    return log1p(greatest(concentration.cast("double"), lit(0.0)))


def _is_weekend(day: Column) -> Column:
    return (weekday(day) >= 5).cast("int")


def build_day_ahead_examples(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build an example per series for the day after each UTC day with valid readings.

    Features use only data available before the target day. ``previous`` is the previous day's
    mean. ``total`` and ``n`` give the target day's mean and are null if it has no valid readings,
    as for tomorrow. Each window partition holds only one row per day of a series.
    """
    log_value = when(col("value") >= 0, _log_level(col("value")))
    late_log_value = when(hour_of_day("period_from") >= LATE_HOUR, log_value)
    daily_levels = daily_totals(
        readings.filter(is_valid()),
        sensors,
        **sum_and_count(log_value, "typical_total", "typical_n"),
        **sum_and_count(late_log_value, "late_total", "late_n"),
    ).withColumns(
        {
            "number": unix_date("day"),
            "level": _log_level(float_mean()),
            "typical": try_divide("typical_total", "typical_n"),
            "late": try_divide("late_total", "late_n"),
        }
    )

    window = Window.partitionBy(*SERIES).orderBy("number")
    next_day = date_add("day", 1)
    has_next_day = lead("day").over(window) == next_day

    def anomaly(name: str) -> Column:
        return col(name) - avg(name).over(window.rangeBetween(1 - HISTORY_DAYS, 0))

    def relative_anomaly(name: str) -> Column:
        return coalesce(anomaly(name) - anomaly("level"), lit(0.0)).alias(
            f"{name}_surplus"
        )

    return materialize(
        daily_levels.select(
            *SERIES,
            next_day.alias("day"),
            *(
                when(has_next_day, lead(c).over(window)).alias(c)
                for c in ("total", "n")
            ),
            float_mean().alias("previous"),
            (-anomaly("level")).alias("below_usual"),
            relative_anomaly("typical"),
            relative_anomaly("late"),
            (_is_weekend(next_day) - _is_weekend(col("day"))).alias("weekend_step"),
        )
    )


def _filter_observed(examples: DataFrame) -> DataFrame:
    return examples.filter(col("n").isNotNull())


def split_train_test(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split observed days into a training set (before ``cutoff``) and a test set (the rest)."""
    is_train = col("day") < cutoff
    return _filter_observed(examples).filter(is_train), _filter_observed(
        examples
    ).filter(~is_train)


def train_forecaster(examples: DataFrame) -> PipelineModel:
    """Train a linear model to predict the day-over-day change in log concentration.

    The mean on the log scale approximates the median concentration, which minimises absolute error.
    """
    log_diff = _log_level(float_mean()) - _log_level(col("previous"))
    return fit_linear(
        _filter_observed(examples).withColumn("label", log_diff), _CHANGE_FEATURES
    )


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each day's ``predicted`` mean, along with the ``actual`` mean if known."""
    return model.transform(examples).select(
        *SERIES,
        "day",
        float_mean().alias("actual"),
        "previous",
        expm1(_log_level(col("previous")) + col("prediction")).alias("predicted"),
    )


def _with_exceedance_labels(examples: DataFrame, limits: DataFrame) -> DataFrame:
    limit = col("limit_value")
    return examples.join(
        get_strictest_limits(limits, DAILY), "parameter_name"
    ).withColumns(
        {
            "over_limit": _log_level(col("previous")) - _log_level(limit),
            "label": when(col("n").isNotNull(), is_mean_above(limit)),
        }
    )


def train_exceedance_classifier(
    examples: DataFrame, limits: DataFrame
) -> PipelineModel:
    """Train a classifier for whether a day's mean exceeds its pollutant's strictest daily limit."""
    return fit_logistic(
        _with_exceedance_labels(_filter_observed(examples), limits), _RISK_FEATURES
    )


def predict_exceedances(
    model: PipelineModel, examples: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return each day's exceedance ``probability``, along with the actual outcome if known."""
    return model.transform(_with_exceedance_labels(examples, limits)).select(
        *SERIES, "day", col("label").alias("exceeded"), probability()
    )
