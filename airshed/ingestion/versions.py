"""Merge the versions of each reading into its current record.

Versions are ordered by *arrival*: run start time, then position in the log. The latest version
supplies the content, including nulls, and the earliest supplies ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from airshed.operators.tasks import get_rows_per_task, compute_num_tasks
from airshed.tables import ARRIVAL_TYPE, READINGS

READING_KEY = list(READINGS.key)
CONTENT_COLUMNS = [
    "period_to",
    "period_interval",
    "value",
    "has_flags",
    "percent_complete",
]


def _to_versions(df: DataFrame, sequence_column: str, pos: Column) -> DataFrame:
    arrival = struct("fetched_at", sequence_column, pos).cast(ARRIVAL_TYPE)
    return df.select(
        *READINGS.columns, *(arrival.alias(name) for name in READINGS.hidden)
    )


def deliveries_to_versions(deliveries: DataFrame) -> DataFrame:
    """Convert delivery log rows to versions."""
    return _to_versions(deliveries, "delivery_id", lit(0))


def responses_to_versions(flattened: DataFrame) -> DataFrame:
    """Convert flattened responses to versions."""
    return _to_versions(flattened, "response_id", col("pos"))


def to_baseline_versions(readings: DataFrame) -> DataFrame:
    """Convert readings to baseline versions, whose arrival columns are null.

    Nulls sort first, so a baseline reading always keeps its ``run_id``, while its content is
    overwritten by any version fetched at the same time or later.
    """
    return READINGS.conform(readings.select(READINGS.columns))


def group_by_reading(df: DataFrame, arrival_column: str) -> GroupedData:
    """Group rows by ``READING_KEY`` in bounded-size tasks, to avoid sorting whole input splits.

    Rows are partitioned by sensor and week, so one well-compressed shuffle is enough. If any
    sensor-week exceeds the task size, rows are instead partitioned by key and ``arrival_column``
    and partially aggregated before the final shuffle by key.
    """
    with_week = df.withColumn("_week", READINGS.week())
    sensor_week_columns = ["sensor_id", "_week"]
    group_sizes = with_week.groupBy(*sensor_week_columns).count()
    total_rows, max_group_size = group_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    partition_columns = (
        sensor_week_columns
        if max_group_size <= get_rows_per_task(df)
        else [*READING_KEY, arrival_column]
    )
    return with_week.repartition(
        compute_num_tasks(df, total_rows), *partition_columns
    ).groupBy(*READING_KEY, "_week")


def merge_versions(grouped_versions: GroupedData) -> DataFrame:
    """Merge versions grouped by ``READING_KEY`` into a single version per reading.

    The merge uses only min and max, so duplicates, row order and batching do not affect the
    result, and partial aggregation reduces even a hot key to one row per task.
    """
    earliest = F.min(struct("first_arrival", "run_id"))
    latest = F.max(struct("fetched_at", "last_arrival", *CONTENT_COLUMNS, "source_url"))
    return grouped_versions.agg(earliest.alias("first"), latest.alias("last")).select(
        *READING_KEY, "first.*", "last.*"
    )
