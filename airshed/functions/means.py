"""Means represented as an exact sum ``total`` and a count ``n``.

Spark's ``avg`` keeps ten decimals, which can hide an exceedance and makes a stored mean subject
to double rounding. A sum and a count are lossless and can be rolled up to any coarser grain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

CONCENTRATION_TYPE = "decimal(12,6)"
MILLION = 1_000_000

# Fits the sum of 10^13 maximum concentrations and gives the quotient a scale of 19.
_DIVIDEND_TYPE = "decimal(25,6)"


def millionths(concentration: Column) -> Column:
    """Scale a concentration to an exact integer, which is much cheaper to sum than a decimal.

    The sum overflows at about 9 * 10^12 concentration units: safe hourly, not for arbitrary spans.
    """
    return rint(concentration.cast("double") * MILLION).cast("bigint")


def precise_mean(sum_col: str = "total", count_col: str = "n") -> Column:
    """Return the mean to 19 decimals, for sorting and detecting ties. Null for an empty group."""
    return try_divide(col(sum_col).cast(_DIVIDEND_TYPE), col(count_col))


def rounded_mean(sum_col: str = "total", count_col: str = "n") -> Column:
    """Return the mean as ``CONCENTRATION_TYPE``, rounding half away from zero."""
    return precise_mean(sum_col, count_col).cast(CONCENTRATION_TYPE)


def float_mean(sum_col: str = "total", count_col: str = "n") -> Column:
    """Return the mean as a double. Null for an empty group."""
    return precise_mean(sum_col, count_col).cast("double")


def is_mean_above(
    limit: Column, sum_col: str = "total", count_col: str = "n"
) -> Column:
    """Check whether the unrounded mean is strictly above ``limit``. False for an empty group."""
    return coalesce(col(sum_col) > limit * col(count_col), lit(False))
