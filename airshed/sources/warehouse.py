"""Warehouse storage: Parquet tables in the Spark catalog, with one database per layer."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    pmod,
    struct,
    xxhash64,
)

from airshed.operators.joins import broadcast_bytes, get_broadcast_limit
from airshed.operators.tasks import repartition_balanced
from airshed.session import default_setting
from airshed.sources import files
from airshed.tables import CORE_TABLES, LAYERS, MART, Table

WEEK, BUCKET = "week", "bucket"
ROOT_MARKER = "_WAREHOUSE"
# Prefix of an empty marker file in the root. The suffix is the bucket count (1 if no file exists).
_BUCKETS_MARKER = "_BUCKETS-"

# Writes that span at most this many week partitions skip the shuffle.
_MAX_FILES_PER_TASK = 4
# Maximum concurrent file writers per task. Beyond this, Spark sorts the remaining rows.
_MAX_OPEN_FILES = 100


class UnfinishedUpdateError(RuntimeError):
    """A table may be missing rows because a publish or rebuild is running or was interrupted."""


def table_location(root: str, table: Table) -> str:
    """Return the directory of ``table`` in the warehouse at ``root``."""
    return f"{root}/{table.layer}/{table.name}"


def _pending_folder(root: str, name: str = "") -> str:
    return f"{root}/pending/{name}"


def _list_pending_writes(
    spark: SparkSession, root: str, name: str, marker: str = "_COMPLETE"
) -> list[str]:
    """List the directories of unpublished writes to ``name``, by default the fully written ones."""
    pending_root = _pending_folder(root, name)
    pending_dirs = (
        f"{pending_root}/{entry}" for entry in files.list_names(spark, pending_root)
    )
    return [
        pending_dir
        for pending_dir in pending_dirs
        if files.exists(spark, f"{pending_dir}/{marker}")
        and not files.exists(spark, f"{pending_dir}/_PUBLISHED")
    ]


def require_no_pending_update(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``UnfinishedUpdateError`` if the table ``name`` has an unfinished update or rebuild."""
    if _list_pending_writes(spark, root, name):
        raise UnfinishedUpdateError(
            f"An update of {name} is not finished. If its job has stopped, run it again or run "
            "the command 'recover'."
        )
    if _list_pending_writes(spark, root, name, "_REBUILDING"):
        raise UnfinishedUpdateError(
            f"A rebuild of {name} is not finished. If its job has stopped, run it again."
        )


def get_week_partitions(table: Table, df: DataFrame) -> list[date]:
    """Return the week partitions of ``table`` in ``df``. One row per week is safe to collect."""
    week_rows = df.select(table.week().alias(WEEK)).distinct().collect()
    return sorted(row[WEEK] for row in week_rows if row[WEEK] is not None)


def week_of(day: date) -> date:
    """Return the week partition that contains ``day``, identified by its Monday."""
    return day - timedelta(days=day.weekday())


def get_week_partitions_between(start: date, end: date) -> list[date]:
    """Return the week partitions that cover the dates from ``start`` to ``end``, inclusive."""
    monday = week_of(start)
    return [
        monday + timedelta(days=offset)
        for offset in range(0, (end - monday).days + 1, 7)
    ]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _partitioned_write_conf(df: DataFrame) -> Iterator[None]:
    """Enable concurrent file writers so that ``df`` is written to partitions without a sort.

    Timestamps are stored as integers, which unlike Spark's default have statistics for data
    skipping. Files use Zstandard compression, since the readings are about twice as large with
    Snappy.
    """
    spark = df.sparkSession
    with (
        default_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
        ),
        default_setting(
            spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ),
        default_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield


class Warehouse:
    """Reads and writes the tables under ``root``, as ``<name>_<layer>.<table>`` in the catalog.

    All state is stored in the files, so a new session can open the same root with or without a
    persistent metastore. Only one job may write to a table at a time.

    ``buckets`` is the number of hash buckets per week in the tables that loads are merged into,
    so that a late reading rewrites only one bucket of its week. It is fixed when the root is
    initialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "airshed",
        buckets: int | None = None,
    ) -> None:
        if buckets is not None and buckets < 1:
            raise ValueError("A week has one bucket at least.")
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A warehouse name is a lower-case SQL identifier, not {name!r}."
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = name
        self._declared: set[Table] = set()
        self._linked: set[Table] = set()
        self.buckets = self._claim_root(buckets)
        for layer in LAYERS:
            self._open_layer(layer)

    # Catalog management

    def database(self, layer: str) -> str:
        """Return the database name for ``layer``."""
        return f"{self.name}_{layer}"

    def identifier(self, table: Table) -> str:
        """Return the qualified catalog name of ``table``."""
        return f"{self.database(table.layer)}.{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` has ever been created under this root."""
        return files.exists(self.spark, self._location(table))

    def declare(self, table: Table) -> None:
        """Create ``table`` in the catalog if it does not exist, registering any existing files."""
        if table in self._declared:
            return
        identifier = self.identifier(table)
        if not self.spark.catalog.tableExists(identifier):
            location = self._location(table)
            files.make_folder(self.spark, location)
            part_ddl = ", ".join(
                map(" ".join, zip(self._partition(table), ("date", "int")))
            )
            self._create(
                table, location, f"PARTITIONED BY ({part_ddl})" if part_ddl else ""
            )
            if table.weekly_by and files.list_names(self.spark, location):
                self.spark.catalog.recoverPartitions(identifier)
        self._declared.add(table)

    def link(self, table: Table, location: str) -> None:
        """Register existing Parquet files as a read-only external table, without copying them."""
        self._create(table, files.qualify_path(self.spark, location))
        self._declared.add(table)
        self._linked.add(table)

    def is_linked(self, table: Table) -> bool:
        """Return whether ``table`` is backed by external files, which may have any layout."""
        return table in self._linked

    def define_view(self, view_name: str, query: str) -> None:
        """Create or replace a view in the mart layer."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database(MART)}.{view_name} AS {query}"
        )

    # Reading

    def read(self, table: Table, weeks: Collection[date] | None = None) -> DataFrame:
        """Read ``table``, optionally pruned to the partitions in ``weeks``."""
        require_no_pending_update(self.spark, self.root, table.name)
        return self._scan(table, weeks).select(table.columns)

    def missing(
        self, table: Table, df: DataFrame, weeks: Collection[date] | None = None
    ) -> DataFrame:
        """Anti-join ``df`` with ``table`` on its key (null-safe), within ``weeks`` if given."""
        join_key = struct(*table.key).alias("_key")
        existing_keys = self._scan(table, weeks).select(join_key)
        return (
            df.select("*", join_key)
            .join(existing_keys, "_key", "left_anti")
            .drop("_key")
        )

    def view(self, view_name: str) -> DataFrame:
        """Read a view in the mart layer."""
        for table in CORE_TABLES:
            if table.layer == MART:
                require_no_pending_update(self.spark, self.root, table.name)
        return self.spark.table(f"{self.database(MART)}.{view_name}")

    def refresh(self) -> None:
        """Invalidate cached file listings so that writes from other sessions become visible."""
        for table in tuple(self._declared):
            self.spark.catalog.refreshTable(self.identifier(table))

    # Writing

    def overwrite(self, table: Table, df: DataFrame, is_by_week: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from it.

        ``is_by_week`` skips the shuffle and sort for rows that come directly from a scan.
        The old rows are deleted first, so reads fail until this or a later overwrite completes.
        """
        self._begin_write(table)
        needs_shuffle = table.weekly_by and not is_by_week
        df = self._rebalanced(table, df) if needs_shuffle else table.conform(df)
        marker_dir = files.ManagedFolder(
            self.spark, _pending_folder(self.root, table.name)
        )
        files.touch(self.spark, f"{marker_dir.path}/_REBUILDING")
        self._replace_all(table, df)
        marker_dir.remove()

    def take_over(self, table: Table, source_df: DataFrame) -> None:
        """Overwrite the whole table with a scan of external files, in any row order.

        Each task writes one file per week in its input, so historical data is not shuffled. Only
        bucketed tables are shuffled, since they would otherwise produce too many files.
        """
        self.overwrite(
            table, source_df, is_by_week=BUCKET not in self._partition(table)
        )

    def overwrite_weeks(
        self,
        table: Table,
        df: DataFrame,
        weeks: Collection[date],
        is_by_week: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, which must all be within ``weeks``."""
        self._begin_write(table)
        if not is_by_week:
            needs_shuffle = len(weeks) > _MAX_FILES_PER_TASK
            df = (
                self._rebalanced(table, df)
                if needs_shuffle
                else self._laid_out(table, df)
            )
        self._insert(table, df, "dynamic")

    def truncate(self, table: Table) -> None:
        """Delete all rows from the table and keep its schema."""
        self._begin_write(table)
        self._replace_all(table, self._no_rows(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` as new files in its current row order, leaving existing files unchanged."""
        self._begin_write(table)
        with _partitioned_write_conf(df):
            self._with_partition(table, df).write.insertInto(self.identifier(table))
        self.spark.catalog.refreshTable(self.identifier(table))

    def add_missing(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose key is not in the table yet, making the call idempotent."""
        self._begin_write(table)
        weeks = [None]
        if table.weekly_by:
            weeks = [week for (week,) in df.select(table.week()).distinct().collect()]
        if weeks:
            weeks_to_scan = None if None in weeks else weeks
            self.append(table, self.missing(table, table.conform(df), weeks_to_scan))

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows that have the same key.

        If ``replacing`` is given, the existing rows that match it on all of its columns are
        deleted instead, whether or not ``df`` contains a replacement.
        """
        delete_keys = df.select(*table.key) if replacing is None else replacing

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(
                delete_keys, delete_keys.columns, "left_anti"
            )
            return retained_df.unionByName(table.conform(df))

        self.update(
            table,
            replace_rows,
            get_week_partitions(table, delete_keys) if table.weekly_by else None,
        )

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        weeks: Collection[date] | None = None,
    ) -> None:
        """Rewrite the table by applying ``transform``, limited to ``weeks`` for a weekly table."""
        if (weeks is None) != (table.weekly_by is None):
            raise ValueError(
                "Name the weeks to update for a weekly table, and only for one."
            )
        self._begin_write(table)
        updated_df = transform(self._scan(table, weeks).drop(WEEK, BUCKET))
        self._replace_safely(
            table, self._rebalanced(table, updated_df), may_empty=weeks or ()
        )

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        combine: Callable[[GroupedData], DataFrame],
    ) -> list[date]:
        """Merge ``source_df`` into a weekly table, aggregating each key's rows with ``combine``.

        Only the partitions present in ``source_df`` are rewritten, and their weeks are returned.
        For days with few enough source keys to broadcast (e.g. only late readings, or none), the
        unmatched target rows are copied without a shuffle. For the remaining rows, one shuffle
        serves both the aggregation and the output file layout. The key must include the
        ``weekly_by`` column.
        """
        self._begin_write(table)
        part_cols = list(self._partition(table))
        key = list(table.key)
        source_df = self._with_partition(table, source_df)
        part_id = concat_ws("/", *part_cols)
        day_stats_df = source_df.groupBy(WEEK, table.day().alias("day")).agg(
            broadcast_bytes(*key).alias("size"), collect_set(part_id).alias("places")
        )
        day_stats = sorted(day_stats_df.collect(), key=lambda row: row.size)
        cumulative_sizes = accumulate(row.size for row in day_stats)
        n_sparse_days = bisect_right(
            list(cumulative_sizes), get_broadcast_limit(source_df)
        )
        is_dense = table.day().isin([row.day for row in day_stats[n_sparse_days:]])

        weeks = sorted({row[WEEK] for row in day_stats})
        affected_partitions = sorted({name for row in day_stats for name in row.places})
        target_df = self._scan(table, weeks).filter(part_id.isin(affected_partitions))
        broadcast_keys = broadcast(source_df.filter(~is_dense).select(key))
        unmatched_df = target_df.filter(~is_dense).join(
            broadcast_keys, key, "left_anti"
        )
        matched_df = target_df.filter(~is_dense).join(broadcast_keys, key, "left_semi")
        union_df = reduce(
            DataFrame.unionByName, [matched_df, target_df.filter(is_dense), source_df]
        )
        by_key = repartition_balanced(union_df, part_id, key).groupBy(
            *part_cols, "_task", *key
        )
        self._replace_safely(
            table, table.conform(unmatched_df).union(table.conform(combine(by_key)))
        )
        return weeks

    def recover(self, *tables: Table) -> None:
        """Complete any update of ``tables`` that was interrupted while being published.

        The pending files belong to the interrupted job, so they are marked as published rather
        than deleted.
        """
        for table in tables:
            for pending_dir in _list_pending_writes(self.spark, self.root, table.name):
                self._publish(table, pending_dir)
                files.touch(self.spark, f"{pending_dir}/_PUBLISHED")

    def _claim_root(self, buckets: int | None) -> int:
        """Initialize an empty directory as a warehouse root, and return the root's bucket count.

        Tables get overwritten, so a non-empty directory that is not a warehouse is rejected.
        """
        entries = files.list_names(self.spark, self.root)
        if not entries:
            files.touch(self.spark, f"{self.root}/{ROOT_MARKER}")
            if buckets:
                files.touch(self.spark, f"{self.root}/{_BUCKETS_MARKER}{buckets}")
            return buckets or 1
        if ROOT_MARKER not in entries:
            raise ValueError(f"{self.root} is neither empty nor a warehouse.")
        bucket_markers = (name for name in entries if name.startswith(_BUCKETS_MARKER))
        existing_buckets = int(next(bucket_markers, "1").removeprefix(_BUCKETS_MARKER))
        if buckets not in (None, existing_buckets):
            raise ValueError(
                f"{self.root} was created with {existing_buckets} buckets per week."
            )
        return existing_buckets

    def _partition(self, table: Table) -> dict[str, Column]:
        """Map each partition column of ``table`` to the expression that computes it."""
        part_exprs = {WEEK: table.week()} if table.weekly_by else {}
        if table.bucket_by and self.buckets > 1:
            part_exprs[BUCKET] = pmod(xxhash64(table.bucket_by), self.buckets).cast(
                "int"
            )
        return part_exprs

    def _with_partition(self, table: Table, df: DataFrame) -> DataFrame:
        return table.conform(df).withColumns(self._partition(table))

    def _rebalanced(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance into evenly sized tasks that each span few partitions, to avoid small files."""
        rebalanced_df = self._with_partition(table, df).hint(
            "rebalance", *self._partition(table)
        )
        return self._laid_out(table, rebalanced_df)

    def _laid_out(self, table: Table, df: DataFrame) -> DataFrame:
        """Sort a partitioned table's rows by key, for better compression and early aggregation."""
        df = self._with_partition(table, df)
        part_cols = df.columns[len(table.types) :]
        return df.sortWithinPartitions(*part_cols, *table.key) if part_cols else df

    def _open_layer(self, layer: str) -> None:
        database = self.database(layer)
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} "
            f"COMMENT {_sql_string_literal(location)} LOCATION {_sql_string_literal(location)}"
        )
        if self.spark.catalog.getDatabase(database).description != location:
            raise ValueError(
                f"The database {database} belongs to another root; use another name."
            )

    def _create(self, table: Table, location: str, partition_clause: str = "") -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier(table)} ({table.ddl}) "
            f"USING parquet {partition_clause} LOCATION {_sql_string_literal(location)}"
        )

    def _scan(self, table: Table, weeks: Collection[date] | None) -> DataFrame:
        self.declare(table)
        df = self.spark.table(self.identifier(table))
        if weeks is None:
            return df
        week_col = table.week() if table in self._linked else col(WEEK)
        return df.filter(week_col.isin(list(weeks)))

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def _location(self, table: Table) -> str:
        return table_location(self.root, table)

    def _begin_write(self, table: Table) -> None:
        if table in self._linked:
            raise PermissionError(
                f"{table.name} is linked to outside files and is read-only."
            )
        self.declare(table)
        self.recover(table)

    def _replace_all(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table and mark any interrupted rebuild of it as finished."""
        self._insert(table, df, "static")
        for marker_dir in _list_pending_writes(
            self.spark, self.root, table.name, "_REBUILDING"
        ):
            files.touch(self.spark, f"{marker_dir}/_PUBLISHED")

    def _replace_safely(
        self, table: Table, df: DataFrame, may_empty: Collection[date] = ()
    ) -> None:
        """Overwrite a table, or some of its week partitions, with rows derived from it.

        An interrupted overwrite has already deleted the old files. The new rows are therefore
        written to a pending directory first, so that ``recover`` can republish them.
        """
        pending_dir = files.ManagedFolder(
            self.spark, _pending_folder(self.root, table.name)
        )
        with _partitioned_write_conf(df):
            table.conform(df).write.parquet(pending_dir.path)
        files.touch(self.spark, f"{pending_dir.path}/_COMPLETE")
        published_df = self._publish(table, pending_dir.path)
        if may_empty:
            self._clear_others(table, may_empty, published_df)
        files.touch(self.spark, f"{pending_dir.path}/_PUBLISHED")
        pending_dir.remove()

    def _publish(self, table: Table, pending_dir: str) -> DataFrame:
        self.declare(table)
        df = self.spark.read.schema(table.ddl).parquet(pending_dir)
        self._insert(table, df, "dynamic" if table.weekly_by else "static")
        return df

    def _insert(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        # In a streaming query, ``df`` belongs to the query's own session, not to ``self.spark``.
        with _partitioned_write_conf(df):
            df.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {self.identifier(table)} "
                f"WITH (partitionOverwriteMode = '{overwrite_mode}') SELECT * FROM {{rows}}",
                rows=self._with_partition(table, df),
            )
        self.spark.catalog.refreshTable(self.identifier(table))

    def _clear_others(
        self, table: Table, weeks: Collection[date], df: DataFrame
    ) -> None:
        """Truncate the partitions in ``weeks`` that have no rows in ``df``."""
        part_exprs = self._partition(table)
        populated = set(
            map(tuple, df.select(*part_exprs.values()).distinct().collect())
        )
        for values in (
            set(product(*[weeks, range(self.buckets)][: len(part_exprs)])) - populated
        ):
            partition_spec = dict(zip(part_exprs, values))
            partition_dir = "/".join(
                f"{name}={value}" for name, value in partition_spec.items()
            )
            if files.exists(self.spark, f"{self._location(table)}/{partition_dir}"):
                self._clear(table, **partition_spec)

    def _clear(self, table: Table, **partition_spec: date | int) -> None:
        spec_sql = ", ".join(
            f"{name} = '{value}'" for name, value in partition_spec.items()
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.identifier(table)} "
            f"PARTITION ({spec_sql}) SELECT * FROM {{rows}}",
            rows=self._no_rows(table),
        )
        self.spark.catalog.refreshTable(self.identifier(table))
