"""Data-quality checks. Each returns one row with its name, status, failure count and message."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from airshed.functions.readings import is_flagged
from airshed.tables import QUALITY, READINGS, Table

PASSED, FAILED = "passed", "failed"

RUN_RESULTS = Table(
    QUALITY,
    "run_results",
    {
        "run_id": "string",
        "status": "string",
        "deliveries": "bigint",
        "duplicate_keys": "bigint",
        "negative_values": "bigint",
        "null_values": "bigint",
        "flagged": "bigint",
        "passed": "boolean",
    },
    key=("run_id",),
    optional=("status",),
)


def _expect_no_rows(name: str, message: str, failures: DataFrame) -> DataFrame:
    failure_count = count("*")
    return failures.agg(
        lit(name).alias("test_name"),
        when(failure_count == 0, PASSED).otherwise(FAILED).alias("status"),
        failure_count.alias("failed_rows"),
        lit(message).alias("message"),
    )


def has_rows(table_name: str, rows: DataFrame) -> DataFrame:
    """Report one failure if the table is empty. The scan stops at the first row."""
    failures = rows.sparkSession.range(0, int(rows.isEmpty()), numPartitions=1)
    return _expect_no_rows(
        f"{table_name}_has_rows", f"{table_name} must hold at least one row.", failures
    )


def check_no_duplicates(run_readings: DataFrame) -> DataFrame:
    """Count the duplicate keys in a run's readings, once per key rather than per extra row."""
    key_counts = run_readings.groupBy(*READINGS.key).count()
    message = "A sensor may have only one reading per period."
    return _expect_no_rows(
        "check_for_duplicates", message, key_counts.filter(col("count") > 1)
    )


def check_no_negative_values(run_readings: DataFrame) -> DataFrame:
    """Count the negative values in a run's readings, including flagged ones."""
    message = "A concentration must not be negative."
    return _expect_no_rows(
        "concentrations_reasonable", message, run_readings.filter(col("value") < 0)
    )


def check_daily_extremes_not_null(daily: DataFrame) -> DataFrame:
    """Count the daily rows with a null minimum or maximum."""
    failures = daily.filter(col("min_value").isNull() | col("max_value").isNull())
    message = "Every daily row needs a minimum and a maximum."
    return _expect_no_rows("max_min_not_null", message, failures)


def check_exceedance_counts_not_null(report: DataFrame) -> DataFrame:
    """Count the compliance report rows with a null exceedance count."""
    failures = report.filter(col("no_of_exceedances").isNull())
    message = "Every verdict needs a number of exceedances."
    return _expect_no_rows("no_of_exceedances_not_null", message, failures)


def union_checks(checks: Iterable[DataFrame]) -> DataFrame:
    """Union several checks into a single query plan."""
    return reduce(DataFrame.unionByName, checks)


def evaluate_quality_gate(results: DataFrame) -> DataFrame:
    """Return one row with the ``failed_checks`` count and ``gate_passed``, true if none failed."""
    failed_count = count_if(col("status") == FAILED).cast("int")
    return results.agg(
        failed_count.alias("failed_checks"), (failed_count == 0).alias("gate_passed")
    )


def check_pending_runs(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Check each run in the delivery log for duplicates and negative values before it is merged.

    After the merge, keys are unique and a revised value keeps an older run's id, so this is the
    only point at which either failure can be traced to the run that introduced it.
    """
    metrics = {
        "deliveries": count("*"),
        "negative_values": count_if(col("value") < 0),
        "null_values": count_if(col("value").isNull()),
        "flagged": count_if(is_flagged()),
    }
    is_duplicate = col("period_from").isNotNull() & (col("deliveries") > 1)
    return (
        deliveries.select("delivery_id", "run_id", *READINGS.key, "value", "has_flags")
        .distinct()
        .groupBy("run_id", *READINGS.key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("run_id")
        .agg(
            count_if(is_duplicate).alias("duplicate_keys"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .join(runs.select("run_id", "status"), "run_id", "left")
        .withColumn(
            "passed", (col("duplicate_keys") == 0) & (col("negative_values") == 0)
        )
        .select(RUN_RESULTS.columns)
    )
