"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    rand,
    spark_partition_id,
    timestamp_millis,
    when,
)

from airshed.cli import discover_queries
from airshed.compliance import evidence
from airshed.compliance.rolling import rolling_totals
from airshed.ingestion.deliveries import run_load_counts
from airshed.marts.fact import measurement_fact
from airshed.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    fits_broadcast,
    join_lookup,
)
from airshed.operators.local_time import localise_fact
from airshed.operators.slices import with_time_slice
from airshed.plans.ingest import merge_deliveries
from airshed.plans.quality import run_checks
from airshed.plans.transform import rebuild_fact, transform
from airshed.sources.folder import TableFolder
from airshed.sources.warehouse import Warehouse
from airshed.tables import DELIVERIES, READINGS, SENSORS
from tests.network import SEED_TABLES, delivery
from tests.rows import make_df, sensor, values

# Thresholds at which the sample's rules can be broadcast but its sensors and locations cannot.
BROADCAST_RULES_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_BYTES_CONF: "960",
}


@pytest.fixture(autouse=True)
def _whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_readings_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_readings" in line
    ]


def get_readings_operator_chain(df: DataFrame) -> str:
    """Return the plan operators from the readings scan up to the root, one per line."""

    def collect_operators(node) -> list[str]:
        node_text = node.simpleString(100)
        children = node.children()
        child_lines = [
            line
            for n in range(children.size())
            for line in collect_operators(children.apply(n))
        ]
        return (
            [*child_lines, node_text]
            if child_lines or find_readings_scans(node_text)
            else []
        )

    return "\n".join(
        collect_operators(df._jdf.queryExecution().executedPlan().initialPlan())
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("history_backfill_requests", "GreaterThanOrEqual(period_from"),
        ("transform_counts", "GreaterThanOrEqual(period_from"),
        ("daily_stats", "IsNotNull(value)"),
        ("latest_run_readings", "EqualTo(run_id"),
        ("revision_audit", "GreaterThanOrEqual(period_from"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    assert any(pushed in scan for scan in find_readings_scans(plan))


@pytest.mark.parametrize("name", ["air_quality_index", "run_load_counts"])
def test_tables_above_size_threshold_are_not_broadcast(
    spark, configure, sample_dir, name
):
    configure(BROADCAST_RULES_ONLY_CONF)
    assert not re.search(
        "Broadcast|Cartesian",
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["combined_exceedances", "coverage_checked_exceedances", "exceedance_episodes"],
)
def test_readings_are_aggregated_before_shuffle_and_pollutant_join_is_broadcast(
    spark, configure, sample_dir, name
):
    configure(BROADCAST_RULES_ONLY_CONF)
    result_df = discover_queries()[name](spark, sample_dir)
    plan = get_physical_plan(result_df)
    first_stage = get_readings_operator_chain(result_df).split("Exchange")[0]
    assert "partial_sum" in first_stage and "Join" not in first_stage
    assert re.findall(r"(\w+Join) \[parameter_name#\d+\]", plan) == [
        "BroadcastHashJoin"
    ]
    assert plan.count("BroadcastHashJoin") == 1


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (500, False)])
def test_lookup_broadcast_depends_on_measured_size(
    spark, configure, width, is_broadcast
):
    configure(BROADCAST_RULES_ONLY_CONF)
    lookup_df = spark.range(10).withColumn("text", lit("x" * width))
    joined_df = join_lookup(spark.range(99), lookup_df, "id", "left", spread_by="id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert tuple(joined_df.agg(count("*"), count("text")).first()) == (99, 10)


def test_truncation_report_parses_response_body_once(spark, sample_dir):
    plan = get_physical_plan(
        discover_queries()["truncated_responses"](spark, sample_dir)
    )
    assert plan.count("parseJson") == 1


def test_lowest_hourly_limit_is_pushed_down_to_scan(spark, sample_dir):
    data = TableFolder(spark, sample_dir)
    plan = get_physical_plan(
        evidence._readings_above_hourly_limits(data.readings, data.sensors, data.limits)
    )
    assert "GreaterThan(value" in find_readings_scans(plan)[0]


def test_candidate_readings_are_pruned_before_shuffle(spark, sample_dir):
    data = TableFolder(spark, sample_dir)
    plan = get_physical_plan(
        evidence._select_candidate_readings(data.readings, data.limits)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_sensor_is_split_across_partitions_without_broadcast(
    spark, configure, sample_dir
):
    configure(
        {
            **BROADCAST_RULES_ONLY_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    data = TableFolder(spark, sample_dir)
    hot_sensor_id = (
        data.readings.groupBy("sensor_id")
        .count()
        .orderBy(desc("count"))
        .first()
        .sensor_id
    )
    skewed_sensor_id = when(rand(0) < 0.5, hot_sensor_id).otherwise(col("sensor_id"))
    fact_df = measurement_fact(
        data.readings.withColumn("sensor_id", skewed_sensor_id), data.sensors
    )
    for joined_df in (fact_df, localise_fact(fact_df, data.locations)):
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.1


def max_group_fraction(df: DataFrame, *group_cols) -> float:
    return (
        df.groupBy(*group_cols).count().agg(F.max("count") / F.sum("count")).first()[0]
    )


def test_skewed_sensor_day_is_split_across_partitions_and_slices(
    spark, configure, sample_dir
):
    configure({**BROADCAST_RULES_ONLY_CONF, "spark.sql.shuffle.partitions": "64"})
    configure({"spark.sql.adaptive.enabled": "false"})
    data = TableFolder(spark, sample_dir)
    burst_df = spark.range(data.readings.count() // 2).select(
        lit(data.sensors.first().sensor_id).alias("sensor_id"),
        timestamp_millis(col("id") * 10).alias("period_from"),
    )
    readings_df = data.readings.unionByName(burst_df, allowMissingColumns=True)
    assert (
        max_group_fraction(
            measurement_fact(readings_df, data.sensors), spark_partition_id()
        )
        < 0.1
    )
    sliced_df = with_time_slice(readings_df, rows_per_slice=1_000)
    assert (
        max_group_fraction(sliced_df, "sensor_id", "slice")
        <= 1_001 / readings_df.count()
    )


def test_run_load_counts_are_distributed_across_partitions(spark, configure, large_dir):
    configure({"spark.sql.shuffle.partitions": "16"})
    data = TableFolder(spark, large_dir)
    counts_df = run_load_counts(data.deliveries, data.sensors)
    assert max_group_fraction(counts_df, spark_partition_id()) < 0.1


def test_rolling_totals_shuffle_readings_once(spark, sample_dir):
    data = TableFolder(spark, sample_dir)
    totals_df = rolling_totals(measurement_fact(data.readings, data.sensors))
    assert get_readings_operator_chain(totals_df).count("Exchange") == 1


def capture_written_rows(monkeypatch, method_name: str, job) -> DataFrame:
    """Stub a ``Warehouse`` method, run ``job`` and return the last DataFrame passed to the stub."""
    captured_dfs = []
    monkeypatch.setattr(
        Warehouse, method_name, lambda _self, _table, df, *_: captured_dfs.append(df)
    )
    job()
    return captured_dfs[-1]


def test_fact_is_built_from_weekly_staging_without_shuffle(warehouse_of, monkeypatch):
    warehouse = warehouse_of(SEED_TABLES)
    operators = get_readings_operator_chain(
        capture_written_rows(monkeypatch, "_insert", lambda: rebuild_fact(warehouse))
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_merge_shuffles_only_matched_target_rows(spark, warehouse_of, monkeypatch):
    warehouse = warehouse_of(SEED_TABLES)
    late_df = make_df(spark, DELIVERIES, [delivery(1, "no2", "2026-05-10 20:00", 1)])
    written_df = capture_written_rows(
        monkeypatch, "_replace_safely", lambda: merge_deliveries(warehouse, late_df)
    )
    _, unmatched_branch, matched_branch = get_readings_operator_chain(written_df).split(
        "FileScan"
    )
    assert "LeftAnti" in unmatched_branch and "Exchange" not in unmatched_branch
    assert "LeftSemi" in matched_branch.split("Exchange")[0]
    assert "rangepartitioning" not in get_physical_plan(written_df)


def test_lookup_size_is_cached_until_table_changes(spark, configure, warehouse_of):
    warehouse = warehouse_of(SEED_TABLES)
    tracker = spark.sparkContext.statusTracker()
    configure(BROADCAST_RULES_ONLY_CONF)
    assert fits_broadcast(warehouse.read(SENSORS))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "measuring")
    assert fits_broadcast(warehouse.read(SENSORS))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    warehouse.overwrite(SENSORS, make_df(spark, SENSORS, [sensor("x" * 999)]))
    assert not fits_broadcast(warehouse.read(SENSORS))
    assert not tracker.getJobIdsForGroup("measuring")


@pytest.mark.parametrize(
    "name, rows", [("latest_daily_stats", 3), ("quality_report", 9)]
)
def test_warehouse_queries_read_materialized_tables(spark, warehouse_of, name, rows):
    warehouse = warehouse_of(SEED_TABLES)
    transform(warehouse)
    run_checks(warehouse)
    warehouse.truncate(READINGS)
    results = values(discover_queries()[name](spark, warehouse.root))
    assert len(results) == rows and not any("failed" in row for row in results)
