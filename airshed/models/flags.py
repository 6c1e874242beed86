"""A classifier for the source's quality flags, used to score readings whose flag is missing."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, struct, try_divide, when

from airshed.functions.clock import epoch_hour, floor_div
from airshed.functions.readings import has_value
from airshed.models.fitting import fit_logistic, probability
from airshed.operators.joins import join_lookup
from airshed.sources.scratch import materialize

# Data loggers report failures with sentinel values such as -999 and 9999.
LOWEST_PLAUSIBLE, HIGHEST_PLAUSIBLE = -900, 9_900

# Length of the time block in which a reading is compared with others from the same sensor.
BLOCK_HOURS = 6
# Thresholds on how far a log value exceeds the mean of those others; each is a separate feature.
SPIKE_STEPS = (0.5, 0.75, 1.0, 1.5)

_FEATURES = [
    "negative",
    "sentinel",
    "incomplete",
    *(f"spike_{n}" for n in range(len(SPIKE_STEPS))),
]
_READING_COLUMNS = ["sensor_id", "period_from", "value", "has_flags"]


def build_flag_examples(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build boolean features for non-null readings of known sensors, without using the flag."""
    value = col("value")
    log_value = when(value.between(0, HIGHEST_PLAUSIBLE), log1p(value))
    block = struct(
        "sensor_id", floor_div(epoch_hour("period_from"), BLOCK_HOURS).alias("number")
    )
    non_null_readings = readings.filter(has_value()).withColumn("block", block)
    # Unlike a window, aggregating and joining back lets a high-frequency sensor's block be
    # processed by many tasks.
    block_totals = materialize(
        non_null_readings.groupBy("block")
        .agg(F.sum(log_value).alias("total"), count(log_value).alias("n"))
        .join(sensors, col("block.sensor_id") == sensors["sensor_id"], "left_semi")
    )
    leave_one_out_mean = try_divide(col("total") - log_value, col("n") - 1)
    features = [
        value < 0,
        ~value.between(LOWEST_PLAUSIBLE, HIGHEST_PLAUSIBLE),
        col("percent_complete") < 100,
        *(col("spike") > threshold for threshold in SPIKE_STEPS),
    ]
    return materialize(
        join_lookup(non_null_readings, block_totals, "block")
        .withColumn("spike", log_value - leave_one_out_mean)
        .select(
            *_READING_COLUMNS,
            *(
                feature.eqNullSafe(True).alias(name)
                for name, feature in zip(_FEATURES, features)
            ),
        )
    )


def train_flag_classifier(examples: DataFrame) -> PipelineModel:
    """Train the classifier on the examples where ``has_flags`` is not null.

    Examples are pre-aggregated to one weighted row per combination of features and label, so the
    cost of each optimiser iteration is independent of the number of readings.
    """
    weighted_examples = (
        examples.filter(col("has_flags").isNotNull())
        .groupBy(*_FEATURES, col("has_flags").alias("label"))
        .agg(count("*").alias("weight"))
    )
    return fit_logistic(weighted_examples, _FEATURES)


def score_flags(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score each reading with the ``probability`` that the source would flag it."""
    return model.transform(examples).select(*_READING_COLUMNS, probability())
