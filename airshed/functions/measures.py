"""Mergeable aggregates for multi-stage aggregation: compute partial results, then merge them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when


class Measure(NamedTuple):
    """An aggregate function that can merge its own partial results (e.g. sum), and its input."""

    combine: Callable[[Column | str], Column]
    of: Column | str


Measures = Mapping[str, Measure]


def count_where(condition: Column | bool = True) -> Measure:
    """Return a measure that counts the rows matching ``condition``."""
    return Measure(F.sum, when(lit(condition), 1).otherwise(0))


def sum_and_count(
    value: Column, sum_col: str = "total", count_col: str = "n"
) -> dict[str, Measure]:
    """Return the sum and count measures for the exact mean of ``value``, ignoring nulls."""
    return {sum_col: Measure(F.sum, value), count_col: count_where(value.isNotNull())}


def measured(measures: Measures) -> list[Column]:
    """Return the first-stage aggregate expressions, computed over the input rows."""
    return [
        measure.combine(measure.of).alias(name) for name, measure in measures.items()
    ]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return the aggregate expressions that merge the previous stage's partial results."""
    return [measure.combine(name).alias(name) for name, measure in measures.items()]
