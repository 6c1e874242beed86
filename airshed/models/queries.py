"""Entry points that train and evaluate each model on a directory of input tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.functions.clock import utc_midnight
from airshed.models import flags, outlook, sites
from airshed.operators.local_time import localise_readings
from airshed.plans.setup import create_sandbox
from airshed.sources.folder import TableFolder
from airshed.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Models are trained on the days before this date and tested on the rest.
HOLDOUT_START = date(2025, 12, 24)


def _save_model(spark: SparkSession, model: PipelineModel, path: str | None) -> None:
    """Save a model for ``PipelineModel.load``, by default in the shared scratch directory."""
    path = path or new_scratch_path(spark)
    model.save(path)
    log.info("Stored the model in %s.", path)


def adjusted_city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's level per pollutant, adjusted for differences in date coverage."""
    data = TableFolder(spark, data_dir)
    return sites.adjusted_levels(data.readings, data.sensors, data.locations)


def cluster_intraday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by intraday nitrogen dioxide profile, which distinguishes traffic sites."""
    data = TableFolder(spark, data_dir)
    profiles = sites.build_intraday_profiles(
        localise_readings(data.readings, data.sensors, data.locations)
    )
    clustered = sites.cluster_profiles(profiles)
    warehouse = create_sandbox(data)
    warehouse.overwrite(sites.CENTRES, sites.cluster_centres(clustered))
    return sites.with_distance(clustered, warehouse.read(sites.CENTRES))


def forecast_daily_mean(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Return day-ahead forecasts and actuals of each series' mean from ``cutoff`` onwards."""
    data = TableFolder(spark, data_dir)
    examples = outlook.build_day_ahead_examples(data.readings, data.sensors)
    training, holdout = outlook.split_train_test(examples, cutoff)
    model = outlook.train_forecaster(training)
    _save_model(spark, model, model_path)
    return outlook.forecast(model, holdout)


def predict_exceedance_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Return day-ahead exceedance probabilities and actual outcomes from ``cutoff`` onwards."""
    data = TableFolder(spark, data_dir)
    examples = outlook.build_day_ahead_examples(data.readings, data.sensors)
    training, holdout = outlook.split_train_test(examples, cutoff)
    model = outlook.train_exceedance_classifier(training, data.limits)
    _save_model(spark, model, model_path)
    return outlook.predict_exceedances(model, holdout, data.limits)


def predict_reading_flags(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Predict flag probabilities from ``cutoff`` onwards and for earlier rows with a null flag."""
    data = TableFolder(spark, data_dir)
    examples = flags.build_flag_examples(data.readings, data.sensors)
    is_before_cutoff = col("period_from") < utc_midnight(lit(cutoff))
    is_training = is_before_cutoff & col("has_flags").isNotNull()
    model = flags.train_flag_classifier(examples.filter(is_training))
    _save_model(spark, model, model_path)
    return flags.score_flags(model, examples.filter(~is_training))
