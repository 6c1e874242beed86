"""Compaction and auditing of the delivery log, where overlapping loads duplicate readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from airshed.functions.clock import floor_div, utc_date
from airshed.functions.measures import Measure
from airshed.functions.readings import has_period, is_flagged
from airshed.ingestion.versions import CONTENT_COLUMNS, READING_KEY
from airshed.operators.joins import get_shuffle_partitions
from airshed.operators.ordering import collapse_consecutive_runs, with_running_count
from airshed.operators.tasks import compute_num_tasks
from airshed.sources.scratch import materialize
from airshed.tables import READINGS, STAGING, Table

_DELIVERY_TYPE = "struct<fetched_at: timestamp, delivery_id: bigint, run_id: string>"

VERSIONS = Table(
    STAGING,
    "reading_versions",
    {
        **READINGS.types_of(*READING_KEY),
        "version": "int",
        **READINGS.types_of(*CONTENT_COLUMNS, "run_id"),
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
        "times_delivered": "bigint",
        "is_current": "boolean",
        "first": _DELIVERY_TYPE,
        "last": _DELIVERY_TYPE,
    },
    key=(*READING_KEY, "version"),
    optional=READINGS.optional,
    hidden=("first", "last"),
    weekly_by="period_from",
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14

_LOG_ORDER = ["fetched_at", "delivery_id"]


def _slice_key(fetched_at_col: str, delivery_id_col: str, slice_size: int) -> Column:
    return struct(fetched_at_col, floor_div(col(delivery_id_col), slice_size))


def _group_unchanged_deliveries(log: DataFrame, slice_by: Column) -> DataFrame:
    return collapse_consecutive_runs(
        log.distinct(),
        keys=READING_KEY,
        order=_LOG_ORDER,
        content=CONTENT_COLUMNS,
        slice_by=slice_by,
        measures={
            "first": Measure(F.min, struct(*_LOG_ORDER, "run_id")),
            "last": Measure(F.max, struct(*_LOG_ORDER, "run_id")),
            "weight": Measure(F.sum, "weight"),
        },
    )


def _build_versions_single_shuffle(log: DataFrame) -> DataFrame:
    """Build numbered versions with a single shuffle, partitioning by reading key."""
    reading_window = Window.partitionBy(*READING_KEY)
    repartitioned = log.repartition(compute_num_tasks(log, log.count()), *READING_KEY)
    return _group_unchanged_deliveries(repartitioned, slice_by=lit(0)).withColumns(
        {
            "running": row_number().over(reading_window.orderBy("first")),
            "group_size": count("*").over(reading_window),
        }
    )


def _build_versions_sliced(log: DataFrame, slice_size: int) -> DataFrame:
    """Build numbered versions for skewed keys, splitting each by fetch time and delivery id."""
    return with_running_count(
        _group_unchanged_deliveries(log, _slice_key(*_LOG_ORDER, slice_size)),
        keys=READING_KEY,
        order=["first"],
        slice_by=_slice_key("first.fetched_at", "first.delivery_id", slice_size),
    )


def _union_stored_versions(
    log: DataFrame, stored: DataFrame, slice_size: int
) -> DataFrame:
    """Union the log with the first and last delivery of each stored version.

    The weights of these two boundary rows sum to the version's ``times_delivered``. Any delivery
    between them is assumed to be counted already and gets a weight of zero.
    """
    is_single_delivery = col("first") == col("last")
    boundaries = [
        struct(
            col(boundary_col).alias("end"),
            weight.alias("weight"),
            lit(step).alias("step"),
        )
        for boundary_col, weight, step in (
            ("first", col("times_delivered") - (~is_single_delivery).cast("int"), 1),
            ("last", (~is_single_delivery).cast("bigint"), -1),
        )
    ]
    boundary_rows = (
        stored.select(*READING_KEY, *CONTENT_COLUMNS, inline(array(*boundaries)))
        .select("*", "end.*")
        .drop("end")
    )
    merged = (
        log.drop("weight")
        .unionByName(boundary_rows, allowMissingColumns=True)
        .groupBy(*READING_KEY, *_LOG_ORDER, "run_id", *CONTENT_COLUMNS)
        .agg(F.sum("weight").alias("weight"), F.sum("step").alias("step"))
    )
    is_new = (col("running") == 0).cast("bigint")
    return materialize(
        with_running_count(
            merged,
            keys=READING_KEY,
            order=_LOG_ORDER,
            slice_by=_slice_key(*_LOG_ORDER, slice_size),
            weight=coalesce("step", lit(0)),
        )
        .withColumn("weight", coalesce("weight", is_new))
        .select(log.columns)
    )


def compact(
    deliveries: DataFrame, stored: DataFrame | None = None, rows_per_task: int = 50_000
) -> DataFrame:
    """Collapse consecutive deliveries with equal content into one row per reading version.

    Reverting to earlier content creates a new version, so no revision is lost. Skewed keys with
    more than ``rows_per_task`` deliveries are detected first and use the costlier sliced path.

    Given the ``stored`` versions of an earlier log, the result covers both logs, and deliveries
    present in both are counted once. The exception is a late-arriving delivery within the range of
    a stored version, which is indistinguishable from a duplicate. It is not counted if its content
    matches. Otherwise it splits the version, and all but one of that version's deliveries are
    counted before the split.
    """
    log = deliveries.filter(has_period()).select(
        *READING_KEY, *_LOG_ORDER, "run_id", *CONTENT_COLUMNS, lit(1).alias("weight")
    )
    if stored is not None:
        log = _union_stored_versions(log, stored, rows_per_task)
    skewed_keys = materialize(
        log.groupBy(*READING_KEY).count().filter(col("count") > rows_per_task)
    )
    versions = _build_versions_single_shuffle(
        log.join(skewed_keys, READING_KEY, "left_anti")
    )
    if not skewed_keys.isEmpty():
        skewed_versions = _build_versions_sliced(
            log.join(skewed_keys, READING_KEY, "left_semi"), rows_per_task
        )
        versions = versions.unionByName(skewed_versions)
    return versions.select(
        *READING_KEY,
        col("running").cast("int").alias("version"),
        *CONTENT_COLUMNS,
        "first.run_id",
        col("first.fetched_at").alias("first_fetched_at"),
        col("last.fetched_at").alias("last_fetched_at"),
        coalesce(nullifzero("weight"), "rows").alias("times_delivered"),
        (col("running") == col("group_size")).alias("is_current"),
        *VERSIONS.hidden,
    )


def filter_to_delivered_dates(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Filter stored readings to the delivered dates, to avoid joining the full history."""
    # One row per calendar day, so small enough to broadcast.
    days = delivered.select(utc_date("period_from").alias("day")).distinct()
    recent = readings.filter(
        col("period_from") >= delivered.agg(F.min("period_from")).scalar()
    )
    return recent.join(
        broadcast(days), utc_date("period_from") == col("day"), "left_semi"
    )


def join_stored_readings(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each reading's latest delivery with ``stored_`` columns, null for new readings."""
    compare_cols = ["fetched_at", "value", "has_flags"]
    last_delivery = F.max(struct("fetched_at", "delivery_id", "value", "has_flags"))
    latest = materialize(
        deliveries.filter(has_period())
        .groupBy(*READING_KEY)
        .agg(last_delivery.alias("last"))
        .select(*READING_KEY, "last.*")
    )
    stored = filter_to_delivered_dates(readings, latest).select(
        *READING_KEY, *(col(name).alias(f"stored_{name}") for name in compare_cols)
    )
    return latest.join(stored, READING_KEY, "left")


def is_stale() -> Column:
    """Check whether a ``join_stored_readings`` row was fetched before the stored reading."""
    return coalesce(col("fetched_at") < col("stored_fetched_at"), lit(False))


def revision_audit(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize, per sensor, how merging the deliveries would change the stored readings.

    A revised reading keeps its original run id, so it bypasses the checks on the latest run.
    ``to_negative`` counts the negative values that would go undetected as a result.
    """
    old_value = col("stored_value")
    new_value = col("value")
    is_unchanged = new_value.eqNullSafe(old_value) & col("has_flags").eqNullSafe(
        col("stored_has_flags")
    )
    outcome = (
        when(col("stored_fetched_at").isNull(), "new")
        .when(is_stale(), "stale")
        .when(is_unchanged, "unchanged")
        .otherwise("revised")
    )
    is_revised = col("outcome") == "revised"
    is_newly_flagged = is_flagged() & ~is_flagged("stored_has_flags")
    return (
        join_stored_readings(deliveries, readings)
        .withColumn("outcome", outcome)
        .groupBy("sensor_id")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"{name}_keys")
                for name in ("new", "stale", "unchanged", "revised")
            ),
            count_if(is_revised & new_value.isNull() & old_value.isNotNull()).alias(
                "to_null"
            ),
            count_if(is_revised & is_newly_flagged).alias("to_flagged"),
            count_if(
                is_revised & (new_value < 0) & (old_value.isNull() | (old_value >= 0))
            ).alias("to_negative"),
            F.max(when(is_revised, F.abs(new_value - old_value))).alias(
                "max_abs_change"
            ),
        )
    )


def run_load_counts(deliveries: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count deliveries per run and known sensor, with zero for sensors missing from a run."""
    delivery_counts = materialize(
        deliveries.groupBy("run_id", "sensor_id")
        .agg(count_distinct("delivery_id").alias("delivered"))
        .join(
            sensors.select("sensor_id", lit(True).alias("is_known")),
            "sensor_id",
            "left",
        )
    )
    known_sensor_deliveries = when(col("is_known"), col("delivered")).otherwise(0)
    run_totals = delivery_counts.groupBy("run_id").agg(
        F.sum(known_sensor_deliveries).alias("run_total")
    )
    # Cross join runs and sensors by hashing the sensors into buckets and replicating each run
    # to every bucket. Both sides are partitioned explicitly so that the output is balanced
    # across tasks regardless of which side Spark chooses to broadcast.
    num_partitions = get_shuffle_partitions(deliveries)
    bucketed_sensors = sensors.select(
        "sensor_id", pmod(F.hash("sensor_id"), num_partitions).alias("share")
    )
    replicated_runs = run_totals.withColumn(
        "share", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    run_sensor_pairs = bucketed_sensors.repartitionById(num_partitions, "share").join(
        replicated_runs.repartitionById(num_partitions, "share"), "share"
    )
    return run_sensor_pairs.join(
        delivery_counts, ["run_id", "sensor_id"], "left"
    ).select(
        "run_id",
        "sensor_id",
        coalesce("delivered", lit(0)).alias("delivered"),
        "run_total",
        sensors.agg(count("*")).scalar().alias("run_sensors"),
    )


def redelivery_rate(deliveries: DataFrame) -> DataFrame:
    """Estimate deliveries per reading with HLL sketches, per UTC day and overall (null ``day``)."""
    sketch = hll_sketch_agg(xxhash64(*READING_KEY), _SKETCH_BITS)
    distinct_estimate = least(
        hll_sketch_estimate(hll_union_agg("sketch")), F.sum("rows")
    )
    return (
        deliveries.filter(col("period_from").isNotNull())
        .groupBy(utc_date("period_from").alias("day"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .rollup("day")
        .agg(
            F.sum("rows").alias("deliveries"),
            distinct_estimate.alias("distinct_readings"),
        )
        .withColumn(
            "deliveries_per_reading", col("deliveries") / col("distinct_readings")
        )
    )
