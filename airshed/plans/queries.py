"""Warehouse-level jobs, each run in a sandbox built from a folder of tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.plans import scheduled, setup
from airshed.plans.increments import load_runs_sequentially
from airshed.plans.ingest import LoadError, ingest_responses
from airshed.plans.quality import QualityGateError, enforce_quality_gate, run_checks
from airshed.plans.report import build_operator_listings
from airshed.plans.reset import reset
from airshed.plans.transform import transform
from airshed.quality.checks import evaluate_quality_gate
from airshed.quality.listings import checks_listing, write_listings, build_overview
from airshed.sources.folder import TableFolder
from airshed.sources.scratch import materialize, new_scratch_path
from airshed.sources.warehouse import Warehouse
from airshed.tables import BASE_TABLES, DIMENSIONS, READINGS, RUNS, TEST_RESULTS

log = logging.getLogger(__name__)


@contextmanager
def _warn_on_failure() -> Iterator[None]:
    """Log load and quality gate failures as warnings so that the query still returns its rows."""
    try:
        yield
    except (LoadError, QualityGateError) as exc:
        log.warning("%s", exc)


def _quality_gate_column(warehouse: Warehouse, column: str) -> Column:
    return (
        evaluate_quality_gate(warehouse.read(TEST_RESULTS))
        .select(column)
        .scalar()
        .alias(column)
    )


def _run_checks_on_warehouse(warehouse: Warehouse) -> Warehouse:
    transform(warehouse)
    run_checks(warehouse)
    return warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tables, rerun warehouse creation and return the resulting inventory."""
    warehouse = setup.create_sandbox(TableFolder(spark, data_dir), copy=BASE_TABLES)
    return setup.build_inventory(
        setup.create_warehouse(spark, warehouse.root, warehouse.name)
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run the nine checks and return their results with the quality gate status."""
    warehouse = _run_checks_on_warehouse(
        setup.create_sandbox(TableFolder(spark, data_dir), link=BASE_TABLES)
    )
    with _warn_on_failure():
        enforce_quality_gate(warehouse)
    results = warehouse.read(TEST_RESULTS).drop("test_run_at")
    return results.select("*", _quality_gate_column(warehouse, "gate_passed"))


def check_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the marts, run the checks and return the six operator listings as one table.

    Each listing is also written with all columns to ``output_dir`` (default: a new scratch folder).
    """
    warehouse = _run_checks_on_warehouse(
        setup.create_sandbox(TableFolder(spark, data_dir), link=BASE_TABLES)
    )
    listings = build_operator_listings(warehouse)
    output_dir = output_dir or new_scratch_path(spark)
    log.info("The full listings go to %s.", output_dir)
    return build_overview(listings, write_listings(listings, output_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored check results by name. A plain folder has none, so it is checked in a sandbox."""
    source = TableFolder(spark, data_dir)
    if not source.is_warehouse:
        source = _run_checks_on_warehouse(
            setup.create_sandbox(source, link=BASE_TABLES)
        )
    return checks_listing(source.read(TEST_RESULTS).drop("test_run_at")).numbered()


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after resetting a populated warehouse."""
    warehouse = _run_checks_on_warehouse(
        setup.create_sandbox(TableFolder(spark, data_dir), copy=BASE_TABLES)
    )

    def get_row_counts(alias: str) -> DataFrame:
        return setup.count_table_rows(warehouse).select(
            "relation", col("row_count").alias(alias)
        )

    counts_before = materialize(get_row_counts("rows_before"))
    reset(warehouse)
    return counts_before.join(get_row_counts("rows_after"), "relation")


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scheduled job on all updates and responses, and return the compliance report."""
    source = TableFolder(spark, data_dir)
    warehouse = setup.create_sandbox(source, copy=BASE_TABLES)
    with _warn_on_failure():
        ingest = partial(ingest_responses, responses=source.responses)
        scheduled.run_all(warehouse, source.updates, ingest)
    return warehouse.view(setup.EXCEEDANCE_VIEW).select(
        "*", _quality_gate_column(warehouse, "failed_checks")
    )


def run_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job once per run in the responses, and return the totals after each."""
    source = TableFolder(spark, data_dir)
    warehouse = setup.create_sandbox(source, link=DIMENSIONS, copy=[READINGS, RUNS])
    return load_runs_sequentially(warehouse, source.responses)
