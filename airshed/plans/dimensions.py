"""Load updates into the four dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, every, lit, when

from airshed import tables
from airshed.dimensions import catalogue
from airshed.dimensions.updates import CHANGED, INSERTED, compute_changes
from airshed.plans.backlog import record_pending_dimension_changes
from airshed.quality.constraints import (
    FOREIGN_KEYS,
    filter_valid_rows,
    refused,
    with_rejection_reason,
)
from airshed.session import run_concurrently
from airshed.sources.api import Source, fetch_with_retries
from airshed.sources.scratch import materialize
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table, quarantine_of

DIMENSION_BY_UPDATE_TABLE = dict(zip(tables.UPDATES, tables.DIMENSIONS))

# Load locations and pollutants first, because sensors and limits have foreign keys to them.
_LOAD_STAGES = (
    (tables.LOCATION_UPDATES, tables.PARAMETER_UPDATES),
    (tables.SENSOR_UPDATES, tables.LIMIT_UPDATES),
)


@dataclass(frozen=True)
class DimensionLoad:
    """A validated update table: its ``rejected`` rows and the ``changes`` from its valid rows."""

    source: Table
    rejected: DataFrame
    changes: DataFrame

    @property
    def dimension(self) -> Table:
        """The target dimension table."""
        return DIMENSION_BY_UPDATE_TABLE[self.source]


def prepare_load(
    warehouse: Warehouse, source: Table, updates: DataFrame
) -> DimensionLoad:
    """Validate ``updates`` against the stored dimensions and compute changes without applying them."""
    dimension = DIMENSION_BY_UPDATE_TABLE[source]
    parent_tables = FOREIGN_KEYS.get(source, ())
    warehouse.recover(dimension, *parent_tables)
    validated_df = with_rejection_reason(
        updates, source, {parent: warehouse.read(parent) for parent in parent_tables}
    )
    changes = compute_changes(
        dimension, warehouse.read(dimension), filter_valid_rows(validated_df)
    )
    return DimensionLoad(source, refused(validated_df), materialize(changes))


def _write_dimension_loads(warehouse: Warehouse, loads: list[DimensionLoad]) -> None:
    """Quarantine the rejected updates and write any changes to the dimensions."""
    writes = []
    for load in loads:
        writes.append(
            partial(warehouse.add_missing, quarantine_of(load.source), load.rejected)
        )
        if not load.changes.isEmpty():
            record_pending_dimension_changes(warehouse, load.dimension, load.changes)
            write_fn = (
                warehouse.add_missing
                if load.dimension is tables.LIMITS
                else warehouse.upsert
            )
            writes.append(partial(write_fn, load.dimension, load.changes))
    run_concurrently(warehouse.spark, *writes)


def load_dimensions(
    warehouse: Warehouse, updates: Mapping[Table, DataFrame]
) -> list[DimensionLoad]:
    """Apply any subset of the four update tables. The load is idempotent."""
    warehouse.recover(*tables.DIMENSIONS)
    applied_loads: list[DimensionLoad] = []
    for stage in _LOAD_STAGES:
        stage_sources = [source for source in stage if source in updates]
        steps = (
            partial(prepare_load, warehouse, source, updates[source])
            for source in stage_sources
        )
        loads = run_concurrently(warehouse.spark, *steps)
        _write_dimension_loads(warehouse, loads)
        applied_loads += loads
    return applied_loads


def summarize_dimension_loads(
    warehouse: Warehouse, loads: list[DimensionLoad]
) -> DataFrame:
    """Return the rejected, inserted, changed and total row counts for each dimension."""

    def summarize_load(load: DimensionLoad) -> DataFrame:
        return (
            load.changes.select("action")
            .union(load.rejected.select(lit("rejected")))
            .union(warehouse.read(load.dimension).select(lit("total")))
            .agg(
                lit(load.dimension.name).alias("dimension"),
                *(
                    count_if(col("action") == action).alias(action)
                    for action in ("rejected", INSERTED, CHANGED, "total")
                ),
            )
        )

    return reduce(DataFrame.union, map(summarize_load, loads))


def load_catalogue(warehouse: Warehouse, pages: DataFrame) -> list[DimensionLoad]:
    """Refresh locations and sensors from catalogue pages, using the standard update validation."""
    parsed_df = materialize(catalogue.parse_pages(pages))
    warehouse.add_missing(quarantine_of(catalogue.PAGES), refused(parsed_df))
    return load_dimensions(
        warehouse, catalogue.extract_catalogue_updates(filter_valid_rows(parsed_df))
    )


def count_unreadable_pages(pages: DataFrame) -> int:
    """Count the catalogue pages for which every attempt was unreadable."""
    attempts_by_page = catalogue.parse_pages(pages).groupBy("page")
    return (
        attempts_by_page.agg(every(col("reason").isNotNull()).alias("lost"))
        .filter("lost")
        .count()
    )


def fetch_catalogue(
    spark: SparkSession,
    source: Source,
    base_url: str,
    folder: str,
    first_pages: int = 8,
) -> DataFrame:
    """Download the catalogue to ``folder`` and return its pages.

    The page count is not known in advance, so pages are fetched in growing batches until one is empty.
    """
    batches, start_page, end_page = [], 1, first_pages
    while True:
        requests = catalogue.build_page_requests(spark, base_url, start_page, end_page)
        batches.append(
            fetch_with_retries(requests, source, f"{folder}/from-page-{start_page}")
        )
        entry_count = when(col("reason").isNull(), array_size("entries"))
        (min_entry_count,) = (
            catalogue.parse_pages(batches[-1]).agg(F.min(entry_count)).first()
        )
        if min_entry_count is None:
            raise OSError(
                f"None of the catalogue pages {start_page} to {end_page} could be read."
            )
        if min_entry_count == 0:
            return reduce(DataFrame.unionByName, batches)
        start_page, end_page = end_page + 1, 2 * end_page
