"""Order-dependent operators for groups too large for one task.

A window function processes a whole group in one task. These operators split each group into
ordered slices, such as days, process the slices in parallel and combine only per-slice summaries.
Any slice expression that is non-decreasing in the sort order gives the same result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    from_json,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from airshed.functions.measures import Measures, merge_aggregates, count_where, measured
from airshed.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_count(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` per group, and ``group_size``.

    With the default weight, ``running`` is a 1-based row number. Keys may be null. The input is
    read twice, so it is materialized first.
    """
    slice_keys = ["_group", "_slice"]
    sliced = materialize(df).withColumns(
        {
            "_group": struct(*keys),
            "_slice": slice_by,
            "_weight": lit(weight).cast("bigint"),
        }
    )
    group_window = Window.partitionBy("_group")
    slice_size = col("_size")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *slice_keys,
            (
                F.sum(slice_size).over(
                    _cumulative_frame(group_window.orderBy("_slice"))
                )
                - slice_size
            ).alias("_before"),
            F.sum(slice_size).over(group_window).alias("group_size"),
        )
    )
    slice_running_count = F.sum("_weight").over(
        _cumulative_frame(Window.partitionBy(*slice_keys).orderBy(*order))
    )
    running_count = col("_before") + col("_in_slice")
    return (
        sliced.withColumn("_in_slice", slice_running_count)
        .join(offsets, slice_keys)
        .select(*df.columns, running_count.alias("running"), "group_size")
    )


def value_at(rank: Column, value_col: str) -> Column:
    """Return an aggregate expression for the group's ``value_col`` at ``rank``, if any.

    Apply it to the output of ``with_running_count``.
    """
    return min_by(value_col, when(col("running") >= rank, col("running")))


def with_position(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``position``, a global 1-based row number in ``order``, using a distributed sort.

    If ``num_partitions`` is omitted, Spark chooses the number of sort partitions.
    """
    if num_partitions:
        sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
    else:
        sorted_df = df.orderBy(*order)
    # Materialize the sorted rows to pin the partition bounds, which Spark derives by sampling.
    indexed = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS)
    # Collects only one count per sort partition.
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    position = offset + col("_id") % (1 << _ROW_BITS)
    return indexed.select(*df.columns, position.alias("position"))


def collapse_consecutive_runs(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    content: Sequence[str],
    slice_by: Column,
    measures: Measures,
    having: Column | bool = True,
    min_rows: int = 1,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``content`` into one (gaps and islands).

    Comparison is null-safe. The result has the keys, the content, the row count ``rows`` and the
    ``measures`` of each run that has at least ``min_rows`` rows and satisfies ``having``.

    Runs are first split into per-slice segments. A segment strictly inside a slice is a complete
    run. Only a slice's first and last segments can continue in another slice, so only those are
    shuffled to a single task per group for merging.
    """
    current = struct(*content)
    measures = {"rows": count_where(), **measures}
    run_filter = lit(having) & (col("rows") >= min_rows)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    previous = col("_before")
    following = col("_after")
    with_neighbours = df.withColumn("_slice", slice_by).withColumns(
        {
            "_before": lag(current).over(slice_window),
            "_after": lead(current).over(slice_window),
        }
    )
    if min_rows > 1:
        # Most rows differ from both neighbours and cannot reach min_rows, so filter them early.
        with_neighbours = with_neighbours.filter(
            coalesce((current == previous) | (current == following), lit(True))
        )
    segments = (
        with_neighbours.withColumn(
            "_piece",
            count_if(~current.eqNullSafe(previous)).over(
                _cumulative_frame(slice_window)
            ),
        )
        .groupBy(*keys, "_slice", "_piece", *content)
        .agg(bool_or(following.isNull()).alias("_is_last"), *measured(measures))
    )

    is_boundary = (col("_piece") == 1) | col("_is_last")
    merge_window = Window.partitionBy(*keys, "_whole").orderBy("_slice", "_piece")
    return (
        segments.filter(is_boundary | run_filter)
        .withColumn("_whole", when(~is_boundary, struct("_slice", "_piece")))
        .withColumn(
            "_opens",
            (col("_piece") > 1) | ~current.eqNullSafe(lag(current).over(merge_window)),
        )
        .withColumn(
            "_stretch", count_if("_opens").over(_cumulative_frame(merge_window))
        )
        .groupBy(*keys, "_whole", "_stretch", *content)
        .agg(*merge_aggregates(measures))
        .filter(run_filter)
        .drop("_whole", "_stretch")
    )
