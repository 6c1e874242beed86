"""Salted join for skewed keys, against a lookup table that grows with the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from airshed.operators.joins import get_shuffle_partitions


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must have one row per join key.

    Rows are salted with a hash of ``spread_by`` to distribute each key across the shuffle
    partitions. A lookup row is replicated only for the salt values that occur with its key, so a
    rare key needs just one copy. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), get_shuffle_partitions(df))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
