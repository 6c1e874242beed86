"""Replay landed runs as sequential incremental loads, as the scheduler would run them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from airshed.compliance.exceedances import build_report
from airshed.ingestion.ledger import build_runs_from_responses
from airshed.marts.daily import diff_daily_stats
from airshed.plans.ingest import LoadError, MergeResult, ingest_responses
from airshed.plans.quality import QualityGateError
from airshed.plans.scheduled import catch_up, run_increment
from airshed.plans.stored_report import EXCEEDANCE_REPORT
from airshed.plans.transform import get_affected_daily_weeks
from airshed.quality.checks import FAILED
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.warehouse import Warehouse
from airshed.tables import DAILY, FACT, LOCATIONS, PARAMETERS, RUNS, TEST_RESULTS

_RUN_METRICS_SCHEMA = """run_id string, position bigint, status string, rows_loaded bigint, fact_count bigint,
    daily_rows bigint, daily_changed bigint, daily_avg_sum decimal(22,6), exceedances bigint,
    negative_values bigint, failed_checks int, outcome string"""


def _collect_run_metrics(
    warehouse: Warehouse, run_id: str, changed_days: DataFrame
) -> tuple:
    """Return the run's ledger status and rows loaded, plus warehouse-wide control totals."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    def sum_column(df: DataFrame, column: str) -> Column:
        return df.agg(zeroifnull(F.sum(column))).scalar()

    daily_stats = warehouse.read(DAILY)
    check_results = warehouse.read(TEST_RESULTS)
    report = build_report(
        *map(warehouse.read, (EXCEEDANCE_REPORT, LOCATIONS, PARAMETERS))
    )
    run = warehouse.read(RUNS).filter(col("run_id") == run_id)
    return run.select(
        "status",
        "rows_loaded",
        count_rows(warehouse.read(FACT)),
        count_rows(daily_stats),
        count_rows(changed_days),
        sum_column(daily_stats, "avg_value"),
        sum_column(report, "no_of_exceedances"),
        sum_column(
            check_results.filter(col("test_name") == "concentrations_reasonable"),
            "failed_rows",
        ),
        count_rows(check_results.filter(col("status") == FAILED)),
    ).first()


def get_run_responses(responses: DataFrame, run_id: str) -> DataFrame:
    """Return one run's responses, repartitioned because they may be skewed into a few input splits."""
    num_partitions = responses.sparkSession.sparkContext.defaultParallelism
    return responses.filter(col("run_id") == run_id).repartition(
        num_partitions, "response_id"
    )


def _run_single_increment(
    warehouse: Warehouse, run_id: str, responses: DataFrame
) -> tuple:
    affected_weeks, daily_snapshot = [], None

    def ingest_and_snapshot(target: Warehouse) -> MergeResult:
        nonlocal affected_weeks, daily_snapshot
        merge_result = ingest_responses(target, get_run_responses(responses, run_id))
        affected_weeks = get_affected_daily_weeks(merge_result.weeks)
        daily_snapshot = materialize(target.read(DAILY, affected_weeks))
        return merge_result

    try:
        run_increment(warehouse, {}, ingest_and_snapshot)
        outcome = "ok"
    except LoadError:
        outcome = "load_failed"
    except QualityGateError:
        outcome = "checks_failed"
    changed_days = diff_daily_stats(
        daily_snapshot, warehouse.read(DAILY, affected_weeks)
    )
    return *_collect_run_metrics(warehouse, run_id, changed_days), outcome


def load_runs_sequentially(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Run the incremental job for each run in ``responses``, oldest first.

    Returns one row per run with the warehouse metrics right after that run. A failed load or check
    is recorded in ``outcome`` and does not block later runs.
    """
    catch_up(warehouse)
    runs = (
        build_runs_from_responses(responses)
        .orderBy("fetched_at", "run_id")
        .select("run_id")
        .collect()
    )
    run_metrics = []
    for position, (run_id,) in enumerate(runs, 1):
        with scratch_scope():
            run_metrics.append(
                (run_id, position, *_run_single_increment(warehouse, run_id, responses))
            )
    return warehouse.spark.createDataFrame(run_metrics, _RUN_METRICS_SCHEMA)
