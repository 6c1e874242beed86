"""Sorted listings that operators use to inspect the warehouse.

Every sort order ends with the row key as a tiebreaker, so listings are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit, monotonically_increasing_id

from airshed.compliance.rules import RULE_COLUMNS
from airshed.operators.ordering import with_position
from airshed.operators.series import SERIES
from airshed.session import run_concurrently


@dataclass(frozen=True)
class Listing:
    """A DataFrame with a sort order, an optional row limit and two summary column expressions."""

    rows: DataFrame
    order: Sequence[Column | str]
    item: Column
    detail: Column
    first: int | None = None

    def ordered(self) -> DataFrame:
        """Return the sorted rows with all their columns, limited to ``first`` if set."""
        df = self.rows.orderBy(*self.order)
        return df if self.first is None else df.limit(self.first)

    def numbered(self) -> DataFrame:
        """Return the sorted listing with a 1-based ``position`` as its first column."""
        if self.first is None:
            df = with_position(self.rows, self.order).orderBy("position")
        else:
            top_rows = self.ordered().coalesce(1).sortWithinPartitions(*self.order)
            df = top_rows.withColumn("position", monotonically_increasing_id() + 1)
        return df.select("position", *self.rows.columns)


def runs_listing(runs: DataFrame, first: int | None = 5) -> Listing:
    """List the most recent runs."""
    order = [desc("fetched_at"), desc("run_id")]
    return Listing(runs, order, col("run_id"), col("status"), first)


def sensors_listing(sensors: DataFrame) -> Listing:
    """List all sensors, sorted lexicographically by id."""
    return Listing(sensors, ["sensor_id"], col("sensor_id"), col("parameter_name"))


def locations_listing(locations: DataFrame) -> Listing:
    """List all locations, sorted by name."""
    order = ["location_name", "location_id"]
    return Listing(locations, order, col("location_id"), col("location_name"))


def daily_listing(labelled_daily: DataFrame, first: int | None = 10) -> Listing:
    """List the most recent daily statistics."""
    order = [desc("measure_date"), "location_name", *SERIES]
    item = concat_ws("|", *SERIES, "measure_date")
    return Listing(labelled_daily, order, item, col("avg_value").cast("string"), first)


def exceedances_listing(report: DataFrame, first: int | None = 10) -> Listing:
    """List the compliance report rows, latest year first."""
    order = [
        desc("year"),
        "location_name",
        "parameter_display_name",
        *SERIES,
        *RULE_COLUMNS,
    ]
    item = concat_ws("|", *SERIES, "averaging_period", "year")
    return Listing(report, order, item, col("no_of_exceedances").cast("string"), first)


def checks_listing(results: DataFrame) -> Listing:
    """List all check results, sorted by name."""
    return Listing(results, ["test_name"], col("test_name"), col("status"))


def write_listings(
    listings: Mapping[str, Listing], folder: str
) -> dict[str, DataFrame]:
    """Write each numbered listing in full to a new table under ``folder``, and read it back."""
    spark = next(iter(listings.values())).rows.sparkSession

    def write_listing(name: str) -> DataFrame:
        df = listings[name].numbered()
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return dict(
        zip(
            listings,
            run_concurrently(
                spark, *(partial(write_listing, name) for name in listings)
            ),
        )
    )


def build_overview(
    listings: Mapping[str, Listing], written_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the written listings into ``section``, ``position``, ``item`` and ``detail`` rows."""
    sections = (
        written_dfs[name].select(
            lit(name).alias("section"),
            "position",
            listing.item.alias("item"),
            listing.detail.alias("detail"),
        )
        for name, listing in listings.items()
    )
    return reduce(DataFrame.union, sections)
