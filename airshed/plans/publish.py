"""Jobs that publish the additional tables the dashboard needs beyond the core marts."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from airshed.dashboard.figures import SUMMARY, summary_cube
from airshed.marts.dates import DATES, date_dimension
from airshed.models import outlook
from airshed.operators.series import SERIES
from airshed.sources import files
from airshed.sources.warehouse import Warehouse, get_week_partitions_between
from airshed.tables import FACT, LIMITS, LOCATIONS, MART, READINGS, SENSORS, Table

FORECAST = Table(
    MART,
    "outlook",
    {
        **FACT.types_of(*SERIES),
        "day": "date",
        "predicted": "double",
        "probability": "double",
    },
    key=(*SERIES, "day"),
    optional=("probability",),
)

_FINISHED = "_FINISHED"


def rebuild_date_dimension(warehouse: Warehouse) -> None:
    """Rebuild the date dimension from the stored readings."""
    warehouse.overwrite(DATES, date_dimension(warehouse.read(READINGS)))


def rebuild_monthly_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary cube by pollutant, location and month."""
    warehouse.overwrite(
        SUMMARY, summary_cube(*map(warehouse.read, (READINGS, SENSORS, LOCATIONS)))
    )


def train_forecast_models(warehouse: Warehouse) -> str:
    """Train both day-ahead models on the full history, save them to a new folder and return its path."""
    examples = outlook.build_day_ahead_examples(
        warehouse.read(READINGS), warehouse.read(SENSORS)
    )
    model_path = f"{warehouse.root}/models/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    outlook.train_forecaster(examples).save(f"{model_path}/forecaster")
    outlook.train_exceedance_classifier(examples, warehouse.read(LIMITS)).save(
        f"{model_path}/warner"
    )
    files.touch(warehouse.spark, f"{model_path}/{_FINISHED}")
    return model_path


def _find_latest_model_path(warehouse: Warehouse) -> str | None:
    models_root = f"{warehouse.root}/models"
    model_paths = (
        f"{models_root}/{name}"
        for name in files.list_names(warehouse.spark, models_root)
    )
    completed_paths = (
        path
        for path in model_paths
        if files.exists(warehouse.spark, f"{path}/{_FINISHED}")
    )
    return max(completed_paths, default=None)


def store_forecast(warehouse: Warehouse, day: date) -> None:
    """Store each series' predicted mean and exceedance probability for ``day``.

    Features come from the preceding weeks. Uses the latest saved models, or trains them if none exist.
    """
    model_path = _find_latest_model_path(warehouse) or train_forecast_models(warehouse)
    weeks = get_week_partitions_between(day - timedelta(days=outlook.HISTORY_DAYS), day)
    recent_examples = outlook.build_day_ahead_examples(
        warehouse.read(READINGS, weeks), warehouse.read(SENSORS)
    )
    examples = recent_examples.filter(col("day") == day)
    predicted_means = outlook.forecast(
        PipelineModel.load(f"{model_path}/forecaster"), examples
    )
    probabilities = outlook.predict_exceedances(
        PipelineModel.load(f"{model_path}/warner"), examples, warehouse.read(LIMITS)
    )
    warehouse.overwrite(
        FORECAST, predicted_means.join(probabilities, list(FORECAST.key), "left")
    )
