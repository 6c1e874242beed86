"""Text column expressions. A word is a sequence of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``, treating null as an empty string."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression every time a lambda references it, which makes
    iterating over the words of a text quadratic.
    """
    return transform(array(value), body)[0]


def window_starts(values: Column, width: int) -> Column:
    """Return the first element of each full sliding window of size ``width`` over an array."""
    return F.slice(values, 1, greatest(size(values) - (width - 1), lit(0)))
