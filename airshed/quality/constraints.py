"""Not-null, allowed-value and foreign key constraints, which file storage does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from airshed import tables
from airshed.functions.zones import is_known_zone
from airshed.operators.joins import join_lookup
from airshed.tables import Table

LIMIT_TYPES = ("limit", "target")

_ALLOWED_VALUE_CHECKS: dict[str, Callable[[], Column]] = {
    "timezone": is_known_zone,
    "limit_type": lambda: col("limit_type").isin(*LIMIT_TYPES),
}

# Child table -> parent tables. A foreign key column has the same name as the parent's key column.
FOREIGN_KEYS: dict[Table, tuple[Table, ...]] = {
    tables.READINGS: (tables.SENSORS, tables.RUNS),
    tables.DELIVERIES: (tables.SENSORS, tables.RUNS),
    tables.SENSORS: (tables.LOCATIONS, tables.PARAMETERS),
    tables.SENSOR_UPDATES: (tables.LOCATIONS, tables.PARAMETERS),
    tables.LIMITS: (tables.PARAMETERS,),
    tables.LIMIT_UPDATES: (tables.PARAMETERS,),
}


def _violation_when(condition: Column, column: str, reason: str) -> Column:
    violation = struct(lit(column).alias("column_name"), lit(reason).alias("reason"))
    return when(condition, violation)


def _column_violation_exprs(table: Table) -> list[Column]:
    missing = [
        _violation_when(col(name).isNull(), name, "missing") for name in table.required
    ]
    not_allowed = [
        _violation_when(col(name).isNotNull() & ~is_allowed(), name, "not_allowed")
        for name, is_allowed in _ALLOWED_VALUE_CHECKS.items()
        if name in table.types
    ]
    return missing + not_allowed


def with_rejection_reason(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Add a ``reason`` column listing the ``table`` constraints a row violates, or null if valid.

    Column constraints are always checked; foreign keys only against the given ``parents``.
    """
    joined_df = df
    violations = _column_violation_exprs(table)
    for parent, parent_df in (parents or {}).items():
        (key,) = parent.key
        match_col = f"_in_{parent.name}"
        parent_keys = parent_df.select(key, lit(True).alias(match_col))
        joined_df = join_lookup(
            joined_df, parent_keys, key, "left", spread_by=struct(*table.key)
        )
        violations.append(
            _violation_when(
                col(key).isNotNull() & col(match_col).isNull(), key, "unknown"
            )
        )
    messages = (
        concat(violation["column_name"], lit(" "), violation["reason"])
        for violation in violations
    )
    return joined_df.select(
        *df.columns, nullif(concat_ws(", ", *messages), lit("")).alias("reason")
    )


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``with_rejection_reason``."""
    return checked_df.filter(col("reason").isNull()).drop("reason")


def refused(checked_df: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of ``with_rejection_reason``."""
    return checked_df.filter(col("reason").isNotNull())


def find_column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one violation per row and column whose value is ``missing`` or ``not_allowed``."""
    (key,) = table.key
    return df.select(
        lit(table.name).alias("source_table"),
        col(key).alias("row_id"),
        inline(array_compact(array(*_column_violation_exprs(table)))),
    ).distinct()


def find_orphan_keys(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return the foreign key values with no matching parent row, and the row count for each.

    Each child table is scanned once for all its foreign keys and aggregated before the anti join.
    """

    def unpivot_foreign_keys(child: Table) -> DataFrame:
        columns = [parent.key[0] for parent in FOREIGN_KEYS[child]]
        return (
            read_table(child)
            .unpivot([], columns, "child_column", "missing_value")
            .select(lit(child.name).alias("child_table"), "*")
        )

    def unpivot_primary_keys(parent: Table) -> DataFrame:
        return read_table(parent).unpivot(
            [], list(parent.key), "child_column", "missing_value"
        )

    parents = dict.fromkeys(
        parent for referenced in FOREIGN_KEYS.values() for parent in referenced
    )
    parent_keys = reduce(DataFrame.union, map(unpivot_primary_keys, parents))
    return (
        reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter(col("missing_value").isNotNull())
        .groupBy("child_table", "child_column", "missing_value")
        .agg(count("*").alias("row_count"))
        .join(parent_keys, ["child_column", "missing_value"], "left_anti")
        .select("child_table", "child_column", "missing_value", "row_count")
    )
