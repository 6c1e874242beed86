"""Reader for a directory of Parquet tables: one ``<name>.parquet`` each, or a warehouse root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed import tables
from airshed.sources import files
from airshed.sources.warehouse import (
    ROOT_MARKER,
    require_no_pending_update,
    table_location,
)
from airshed.tables import Table

# Match the CSV dialect that spreadsheets export. Fail if the header does not match the schema.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a manually maintained table from a CSV file with a header row."""
    return spark.read.csv(path, table.ddl, **_CSV_OPTIONS)


def ensure_min_partitions(
    df: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition a file scan to at least ``min_partitions`` partitions (default: one per core).

    JSON compresses so well that a single file split can take minutes to parse. A scan that
    already has enough splits is not shuffled.
    """
    min_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


@dataclass(frozen=True)
class TableFolder:
    """Read-only access to the tables in ``path``, with their declared schemas."""

    spark: SparkSession
    path: str

    @property
    def is_warehouse(self) -> bool:
        """Whether the directory is a warehouse root, and therefore has materialized marts."""
        return files.exists(self.spark, f"{self.path}/{ROOT_MARKER}")

    def location(self, table: Table) -> str:
        """Return the path of ``table``, raising an error if it has an unfinished update."""
        if self.is_warehouse:
            require_no_pending_update(self.spark, self.path, table.name)
            return table_location(self.path, table)
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.location(table))
            .select(table.columns)
        )

    @property
    def readings(self) -> DataFrame:
        return self.read(tables.READINGS)

    @property
    def runs(self) -> DataFrame:
        return self.read(tables.RUNS)

    @property
    def locations(self) -> DataFrame:
        return self.read(tables.LOCATIONS)

    @property
    def parameters(self) -> DataFrame:
        return self.read(tables.PARAMETERS)

    @property
    def sensors(self) -> DataFrame:
        return self.read(tables.SENSORS)

    @property
    def limits(self) -> DataFrame:
        return self.read(tables.LIMITS)

    @property
    def deliveries(self) -> DataFrame:
        return self.read(tables.DELIVERIES)

    @property
    def responses(self) -> DataFrame:
        return ensure_min_partitions(self.read(tables.RESPONSES))

    @property
    def updates(self) -> dict[Table, DataFrame]:
        """The dimension update tables in the directory. At least one of the four must exist.

        These are maintained manually, so each may also be a ``<name>.csv`` with a header row.
        """
        update_dfs = {}
        for table in tables.UPDATES:
            csv_path = f"{self.path}/{table.name}.csv"
            if files.exists(self.spark, self.location(table)):
                update_dfs[table] = self.read(table)
            elif files.exists(self.spark, csv_path):
                update_dfs[table] = read_csv_table(self.spark, csv_path, table)
        if not update_dfs:
            raise FileNotFoundError(f"{self.path} holds no dimension updates.")
        return update_dfs
