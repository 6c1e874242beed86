"""Warehouse creation, table import and inventory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from airshed import tables
from airshed.compliance.exceedances import build_report_sql
from airshed.ingestion.log import DELIVERY_LOG
from airshed.marts.daily import LABELLED_DAILY_STATS
from airshed.plans.backlog import enqueue_full_refresh
from airshed.session import run_concurrently
from airshed.sources.folder import TableFolder
from airshed.sources.scratch import new_scratch_path, register_cleanup
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table

DAILY_VIEW = "v_parameter_min_max"
EXCEEDANCE_VIEW = "v_limit_exceedances"


def create_warehouse(
    spark: SparkSession,
    root: str,
    name: str = "airshed",
    links: Mapping[Table, str] | None = None,
    buckets: int | None = None,
    delivery_log: bool | None = None,
) -> Warehouse:
    """Open the warehouse under ``root``, creating any missing layers, tables and views.

    Existing data is preserved. ``links`` maps external tables to the Parquet locations they are
    read from. ``buckets`` sets the number of buckets per week in a new warehouse's staging table.
    ``delivery_log`` is on by default for a new warehouse and opt-in for an existing one.
    """
    warehouse = Warehouse(spark, root, name, buckets)
    if delivery_log or (delivery_log is None and not warehouse.holds(tables.READINGS)):
        warehouse.declare(DELIVERY_LOG)
    for table, location in (links or {}).items():
        warehouse.link(table, location)
    for table in tables.CORE_TABLES:
        warehouse.declare(table)

    identifier = warehouse.identifier
    dimension_tables = {
        "locations": identifier(tables.LOCATIONS),
        "parameters": identifier(tables.PARAMETERS),
    }
    warehouse.define_view(
        DAILY_VIEW,
        LABELLED_DAILY_STATS.format(daily=identifier(tables.DAILY), **dimension_tables),
    )
    warehouse.define_view(
        EXCEEDANCE_VIEW,
        build_report_sql(
            identifier(tables.FACT), identifier(tables.LIMITS), **dimension_tables
        ),
    )
    return warehouse


def import_tables(
    warehouse: Warehouse, folder: TableFolder, to_import: Iterable[Table]
) -> None:
    """Overwrite the given warehouse tables with copies of those in ``folder``."""
    enqueue_full_refresh(warehouse)
    copy_tasks = (
        partial(warehouse.take_over, table, folder.read(table)) for table in to_import
    )
    run_concurrently(warehouse.spark, *copy_tasks)


def create_sandbox(
    folder: TableFolder, *, link: Iterable[Table] = (), copy: Iterable[Table] = ()
) -> Warehouse:
    """Create a warehouse in the shared scratch folder to run jobs without modifying ``folder``.

    Link the tables that a job only reads, and copy those that it writes. No stream consumes a
    sandbox, so it is created without a delivery log.
    """
    warehouse = create_warehouse(
        folder.spark,
        new_scratch_path(folder.spark),
        name=f"sandbox_{uuid4().hex}",
        links={table: folder.location(table) for table in link},
        delivery_log=False,
    )

    def drop_databases() -> None:
        for layer in tables.LAYERS:
            folder.spark.sql(f"DROP DATABASE {warehouse.database(layer)} CASCADE")

    # Linked tables are external, so dropping them does not delete their files.
    register_cleanup(drop_databases)
    import_tables(warehouse, folder, copy)
    return warehouse


def _count_relation_rows(
    df: DataFrame, layer: str, relation: str, kind: str
) -> DataFrame:
    labels = {"layer": layer, "relation": relation, "kind": kind}
    return df.agg(
        *(lit(value).alias(name) for name, value in labels.items()),
        count("*").alias("row_count"),
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer and row count of each core table."""
    counts = (
        _count_relation_rows(warehouse.read(table), table.layer, table.name, "table")
        for table in tables.CORE_TABLES
    )
    return reduce(DataFrame.union, counts)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the layer, kind and row count of each core table and both views."""
    view_counts = (
        _count_relation_rows(warehouse.view(view), tables.MART, view, "view")
        for view in (DAILY_VIEW, EXCEEDANCE_VIEW)
    )
    return reduce(DataFrame.union, view_counts, count_table_rows(warehouse))
