"""Compute and apply dimension changes from accepted updates. Rows are never deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from airshed.operators.ordering import with_position
from airshed.tables import LIMITS, Table

INSERTED = "inserted"
CHANGED = "changed"
KEPT = "kept"

# Natural key of a limit rule.
RULE_KEY = ["parameter_name", "limit_type", "averaging_period", "valid_from"]
RULE_ATTRIBUTES = [
    name for name in LIMITS.columns if name not in (*RULE_KEY, "limit_id")
]


def get_upsert_rows(stored: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Return the latest update per key if it inserts or changes a row, with its ``action``."""
    key = list(table.key)
    attributes = struct(*(name for name in table.columns if name not in key))
    old, new = col("old"), col("new")
    return (
        updates.groupBy(*key)
        .agg(max_by(attributes, "update_id").alias("new"))
        .join(stored.select(*key, attributes.alias("old")), key, "left")
        .filter(~new.eqNullSafe(old))
        .select(
            *key,
            "new.*",
            when(old.isNull(), INSERTED).otherwise(CHANGED).alias("action"),
        )
    )


def _deduplicate_rules(
    rules: DataFrame, order_col: str, *extra_aggs: Column
) -> DataFrame:
    first_row = min_by(struct(order_col, *RULE_ATTRIBUTES), order_col).alias("first")
    return (
        rules.groupBy(*RULE_KEY)
        .agg(first_row, *extra_aggs)
        .select("*", "first.*")
        .drop("first")
    )


def get_new_rules(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first update of each rule that is not stored yet, with a new ``limit_id``.

    Stored rules are immutable, and reloading the same rules every hour creates no duplicates.
    """
    new_rules = _deduplicate_rules(
        updates.join(stored, RULE_KEY, "left_anti"), "update_id"
    )
    max_id = coalesce(stored.agg(F.max("limit_id")).scalar(), lit(0))
    return (
        with_position(new_rules, ["update_id"])
        .withColumn("limit_id", max_id + col("position"))
        .select(*LIMITS.columns, lit(INSERTED).alias("action"))
    )


def compute_changes(table: Table, stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to write to a dimension for its accepted ``updates``, with an ``action``."""
    if table is LIMITS:
        return get_new_rules(stored, updates)
    return get_upsert_rows(stored, updates, table)


def apply_changes(table: Table, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dimension with ``changes`` applied, without writing it."""
    unchanged = stored.join(changes, list(table.key), "left_anti")
    return unchanged.unionByName(changes.select(table.columns))


def with_load_action(table: Table, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each row's load ``action`` (inserted, changed or kept) to a loaded dimension."""
    key = list(table.key)
    return stored.join(changes.select(*key, "action"), key, "left").fillna(
        {"action": KEPT}
    )


def rule_overview(stored: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return the first stored row of each rule, with its number of copies before the load."""
    stored_copies = count_if(col("action") == KEPT).alias("stored_copies")
    return _deduplicate_rules(
        with_load_action(LIMITS, stored, inserted), "limit_id", stored_copies
    ).select(
        *RULE_KEY,
        *RULE_ATTRIBUTES,
        (col("stored_copies") == 0).alias("is_new"),
        "stored_copies",
    )
