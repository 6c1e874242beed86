"""Compare locations by weather-adjusted pollution level and by intraday profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airshed.dashboard.figures import TRAFFIC_POLLUTANT, local_hour_totals
from airshed.functions.means import float_mean
from airshed.functions.readings import is_valid
from airshed.operators.series import SERIES, daily_totals
from airshed.session import run_concurrently
from airshed.sources.scratch import materialize
from airshed.tables import MART, Table

CENTRES = Table(
    MART,
    "profile_centres",
    {"cluster": "int", "centre": "array<double>", "locations": "bigint"},
    key=("cluster",),
)

_HOURS = 24
_ITERATIONS_PER_CHECKPOINT = 3


def adjusted_levels(
    readings: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    num_iterations: int = 10,
) -> DataFrame:
    """Estimate each series' level after removing country-wide day effects.

    Without this adjustment, a location with only winter data would look more polluted than its
    neighbours. Backfitting decomposes daily means into a level per series plus an effect per
    country, pollutant and day, alternately setting each to the mean residual of the other.
    """
    series_keys = ["country_code", *SERIES]
    day_keys = ["country_code", "parameter_name", "day"]
    daily_means = materialize(
        daily_totals(readings.filter(is_valid()), sensors)
        .join(locations, "location_id")
        .select(*series_keys, "day", float_mean().alias("mean"))
    )

    def fit_effect(
        keys: list[str], other: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        residual = col("mean") - col("share")
        return (
            daily_means.join(other, join_keys)
            .groupBy(*keys)
            .agg(avg(residual).alias("share"))
        )

    unadjusted = daily_means.groupBy(*series_keys).agg(
        count("*").alias("days"), avg("mean").alias("plain_mean")
    )
    levels = unadjusted.select(*series_keys, col("plain_mean").alias("share"))
    for iteration in range(1, num_iterations):
        levels = fit_effect(
            series_keys, fit_effect(day_keys, levels, series_keys), day_keys
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            levels = materialize(levels)
    return unadjusted.join(levels, series_keys).withColumnRenamed(
        "share", "adjusted_level"
    )


def build_intraday_profiles(
    local_readings: DataFrame, parameter: str = TRAFFIC_POLLUTANT
) -> DataFrame:
    """Build each location's ``profile``: its 24 local hourly means, normalised by their average."""
    hourly = local_hour_totals(
        local_readings.filter(is_valid() & (col("value") >= 0)), parameter
    )
    return (
        hourly.withColumn("mean", float_mean())
        .groupBy("location_id")
        .agg(
            array_sort(collect_list(struct("local_hour", "mean")))["mean"].alias(
                "means"
            ),
            avg("mean").alias("average"),
        )
        .filter((array_size("means") == _HOURS) & (col("average") > 0))
        .select(
            "location_id",
            transform("means", lambda mean: mean / col("average")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, num_runs: int = 3) -> DataFrame:
    """Assign each profile a ``cluster`` using the lowest-cost of ``num_runs`` k-means runs."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            predictionCol="cluster", k=k, maxIter=100, seed=seed, solver="row"
        )
        return k_means.fit(vectors)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute the centroid (mean profile) and size of each cluster."""
    centre = array(*(avg(col("profile")[hour]) for hour in range(_HOURS)))
    return clustered.groupBy("cluster").agg(
        centre.alias("centre"), count("*").alias("locations")
    )


def with_distance(clustered: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from the centre of its cluster."""
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centres, "cluster").select(
        *clustered.columns, distance.alias("distance")
    )
