"""Data quality predicates for readings. None of them ever evaluates to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

MIN_PERCENT_COMPLETE = 75


def has_value() -> Column:
    """Check whether the reading has a non-null concentration, which may be negative."""
    return col("value").isNotNull()


def has_period() -> Column:
    """Check whether both bounds of the measurement period are non-null."""
    return col("period_from").isNotNull() & col("period_to").isNotNull()


def is_flagged(flag_col: str = "has_flags") -> Column:
    """Check whether the source flagged the reading as suspect. Null counts as not flagged."""
    return col(flag_col).eqNullSafe(True)


def is_valid() -> Column:
    """Check whether the reading has a value and is not flagged."""
    return has_value() & ~is_flagged()


def is_usable() -> Column:
    """Check whether the reading is valid and its coverage is unknown or meets the minimum."""
    coverage = col("percent_complete")
    return is_valid() & (coverage.isNull() | (coverage >= MIN_PERCENT_COMPLETE))
