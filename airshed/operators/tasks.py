"""Repartitioning that scales the number of tasks with the row count.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
Readings compress by up to 50x, so a normal-sized task can have gigabytes to sort.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

# Session config key for the target number of rows that one task sorts.
ROWS_PER_TASK_CONF = "spark.airshed.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Fewer rows do not justify a separate task and output file, even if cores are idle.
_MIN_ROWS_PER_TASK = 10_000

_RANGES_TYPE = (
    "array<struct<_place: string, _start: bigint, _rows: bigint, _largest: bigint>>"
)


def get_rows_per_task(df: DataFrame) -> int:
    """Return the target maximum number of rows per task for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )


def compute_num_tasks(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows in the session of ``df``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / get_rows_per_task(df)),
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        1,
    )


def repartition_balanced(
    df: DataFrame, partition_label: Column, key: Sequence[str]
) -> DataFrame:
    """Repartition into evenly sized tasks, numbered by ``_task``, keeping each key in one task.

    ``partition_label`` is a non-null, low-cardinality string, such as a table partition name. Each
    label gets tasks in proportion to its row count. Rows with the same first key column are
    co-located to improve shuffle compression, unless the label has such a group that is too large
    for one task, in which case its rows are hashed on the full key.
    """
    labelled = df.withColumn("_place", partition_label)
    label_stats = (
        labelled.groupBy("_place", key[0])
        .count()
        .groupBy("_place")
        .agg(F.sum("count").alias("_rows"), F.max("count").alias("_largest"))
        .collect()
    )
    *offsets, total_rows = accumulate((row["_rows"] for row in label_stats), initial=0)
    ranges_json = json.dumps(
        [
            {**row.asDict(), "_start": offset}
            for row, offset in zip(label_stats, offsets)
        ]
    )
    ranges = df.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(ranges_json), _RANGES_TYPE))
    )

    num_tasks = compute_num_tasks(df, total_rows)
    rows_per_task = total_rows // num_tasks + 1
    key_hash = when(col("_largest") > rows_per_task, xxhash64(*key)).otherwise(
        xxhash64(key[0])
    )
    task_id = (col("_start") + pmod(key_hash, col("_rows"))) / rows_per_task
    return (
        labelled.join(broadcast(ranges), "_place")
        .select(*df.columns, task_id.cast("int").alias("_task"))
        .repartitionById(num_tasks, "_task")
    )
