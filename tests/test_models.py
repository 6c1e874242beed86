"""Tests for the ML models: holdout accuracy, data leakage and model persistence."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from airshed.models import outlook, queries, sites
from airshed.sources.folder import TableFolder
from airshed.tables import LIMITS, READINGS, SENSORS
from tests.rows import at, hourly, rule, sensor, values, write_input_tables

LAST_DAY = at("2025-12-27")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool).to_numpy()
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    assert min(positives, negatives) >= 100
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_outperforms_persistence_baseline(spark, request, folder):
    forecasts = queries.forecast_daily_mean(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert np.isfinite(forecasts.predicted).all()
    assert (forecasts.predicted - forecasts.actual).abs().mean() < (
        forecasts.previous - forecasts.actual
    ).abs().mean()


def test_exceedance_classifier_meets_auc_threshold(spark, large_dir):
    predictions = queries.predict_exceedance_days(spark, large_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions.exceeded, predictions.probability) > 0.9


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_flag_classifier_meets_auc_threshold(spark, request, folder):
    scored_df = queries.predict_reading_flags(spark, request.getfixturevalue(folder))
    labelled = (
        scored_df.select("has_flags", "probability")
        .dropna(subset="has_flags")
        .toPandas()
    )
    assert labelled.probability.between(0, 1).all()
    assert area_under_roc(labelled.has_flags, labelled.probability) > 0.85


def test_clusters_are_compact_and_profiles_are_assigned_to_nearest_centroid(
    spark, large_dir
):
    clustered = queries.cluster_intraday_profiles(spark, large_dir).toPandas()
    profiles = np.stack(clustered.profile)
    labels = clustered.cluster.to_numpy()
    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered.distance, distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert (clustered.distance**2).sum() < 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    flat, peaked = [1.0] * 24, [0.5] * 12 + [1.5] * 12
    profiles_df = spark.createDataFrame(
        [("a", flat), ("b", flat), ("c", peaked)],
        "location_id string, profile array<double>",
    )
    cluster_by_location = dict(
        values(sites.cluster_profiles(profiles_df), "location_id", "cluster")
    )
    assert (
        cluster_by_location["a"] == cluster_by_location["b"] != cluster_by_location["c"]
    )


def write_december_dataset(folder, transform_row=lambda row: row) -> str:
    """Write synthetic hourly data for one sensor through ``LAST_DAY`` and return the path."""
    random = Random(0)
    concentrations = [
        int(40 * math.exp(math.sin(n / 30) + random.gauss(0, 0.3)))
        for n in range(27 * 24)
    ]
    rows = hourly("pm10", "2025-12-01 00:00", concentrations)
    folder.mkdir()
    rows_by_table = {
        READINGS: [
            transform_row({**row, "has_flags": random.random() < 0.05}) for row in rows
        ],
        SENSORS: [sensor("pm10")],
        LIMITS: [rule("pm10", "24_hours", 50, limit_id=1)],
    }
    return write_input_tables(folder, rows_by_table)


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.forecast_daily_mean, "predicted"),
        (queries.predict_exceedance_days, "probability"),
    ],
)
def test_day_ahead_predictions_do_not_leak_target_day(spark, tmp_path, query, column):
    def perturb_last_day(row):
        return {**row, "value": 900} if row["period_from"] >= LAST_DAY else row

    baseline, perturbed = (
        dict(
            values(
                query(spark, write_december_dataset(tmp_path / name, *transform_args)),
                "day",
                column,
            )
        )
        for name, *transform_args in (("plain",), ("spoilt", perturb_last_day))
    )
    assert len(baseline) == 4 and perturbed == pytest.approx(baseline)


def test_flag_scores_do_not_leak_holdout_labels(spark, tmp_path):
    def flip_holdout_flags(row):
        is_holdout = row["period_from"].date() >= queries.HOLDOUT_START
        return {**row, "has_flags": row["has_flags"] != is_holdout}

    def get_scores(folder):
        scored_df = queries.predict_reading_flags(spark, folder)
        return dict(values(scored_df, "period_from", "probability"))

    baseline = get_scores(write_december_dataset(tmp_path / "plain"))
    assert get_scores(
        write_december_dataset(tmp_path / "flipped", flip_holdout_flags)
    ) == pytest.approx(baseline)


def test_saved_model_reproduces_forecasts_and_predicts_next_day(spark, tmp_path):
    data = TableFolder(spark, write_december_dataset(tmp_path / "data"))
    model_path = str(tmp_path / "model")
    holdout_df = queries.forecast_daily_mean(spark, data.path, model_path=model_path)
    examples_df = outlook.build_day_ahead_examples(data.readings, data.sensors)
    forecasts = values(
        outlook.forecast(PipelineModel.load(model_path), examples_df),
        "day",
        "predicted",
    )
    assert forecasts[-5:-1] == values(holdout_df, "day", "predicted")
    assert forecasts[-1][0] == date(2025, 12, 28) and forecasts[-1][1] > 0
