"""Impact of late-arriving and revised readings on the published verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airshed.compliance.exceedances import evaluate_compliance, aggregate_readings_daily
from airshed.compliance.rules import VERDICT_KEY, beyond_allowance
from airshed.ingestion.deliveries import join_stored_readings, is_stale
from airshed.sources.scratch import materialize


def verdict_changes(
    readings: DataFrame, deliveries: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the exceedance counts that change if ``deliveries`` are merged into ``readings``.

    The history is aggregated once. The post-merge state is derived by adding the upserted rows
    and subtracting the stored readings they replace, so the merge itself is never executed.
    """
    baseline = materialize(aggregate_readings_daily(readings, sensors, limits))
    is_new = col("stored_fetched_at").isNull()
    is_revision = ~is_stale() & ~col("value").eqNullSafe(col("stored_value"))
    upserts = materialize(
        join_stored_readings(deliveries, readings).filter(is_new | is_revision)
    )
    additions = aggregate_readings_daily(upserts, sensors, limits)
    replaced = aggregate_readings_daily(
        upserts.withColumn("value", col("stored_value")), sensors, limits
    )
    retractions = replaced.withColumns({"total": -col("total"), "n": -col("n")})

    def get_exceedance_counts(
        daily_aggregates: DataFrame, output_col: str
    ) -> DataFrame:
        exceedance_count = col("no_of_exceedances")
        return evaluate_compliance(daily_aggregates, limits).select(
            *VERDICT_KEY, exceedance_count.alias(output_col)
        )

    count_before = col("count_before")
    count_after = col("count_after")
    was_breached = beyond_allowance(coalesce(count_before, lit(0)))
    return (
        get_exceedance_counts(baseline, "count_before")
        .unionByName(
            get_exceedance_counts(
                baseline.unionByName(additions).unionByName(retractions), "count_after"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*VERDICT_KEY)
        .agg(
            F.max(count_before).alias("count_before"),
            F.max(count_after).alias("count_after"),
        )
        .filter(~count_before.eqNullSafe(count_after))
        .withColumn("verdict_changed", was_breached != beyond_allowance(count_after))
    )
