"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config key for the maximum broadcast size, in uncompressed bytes.
MAX_BROADCAST_BYTES_CONF = "spark.airshed.maxBroadcastBytes"
_DEFAULT_MAX_BYTES = 64 << 20

# Estimated in-memory bytes per field, in addition to its string representation.
_FIELD_OVERHEAD = 16


@dataclass(frozen=True)
class _LookupCacheKey:
    """Identifies a lookup by its query plan and input files, whose names change on every write."""

    plan: int
    files: int
    rows: DataFrame = field(compare=False)


def broadcast_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``columns`` in bytes."""
    concatenated = concat_ws("", *(col(name).cast("string") for name in columns))
    return F.sum(octet_length(concatenated) + _FIELD_OVERHEAD * len(columns))


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_MAX_BYTES))
    )


@lru_cache(maxsize=64)
def _measure_bytes(cache_key: _LookupCacheKey) -> int:
    return cache_key.rows.agg(broadcast_bytes(*cache_key.rows.columns)).first()[0] or 0


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within the broadcast limit, caching its measured size.

    File sizes would underestimate it, because Parquet compresses the data heavily.
    """
    cache_key = _LookupCacheKey(
        lookup.semanticHash(), hash(frozenset(lookup.inputFiles())), lookup
    )
    return _measure_bytes(cache_key) <= get_broadcast_limit(lookup)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the limit; otherwise Spark shuffles it."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt_counts(df: DataFrame, key: str) -> Column:
    """Return the number of salts per key that keeps each within half an average partition.

    Only hot keys, which need more than one salt, are collected to the driver. Their number is
    always less than twice the number of shuffle partitions.
    """
    key_counts = df.groupBy(xxhash64(key).alias("hash")).count()
    salts_needed = (
        col("count")
        * 2
        * get_shuffle_partitions(df)
        / key_counts.agg(F.sum("count")).scalar()
    )
    salt_tiers = (
        key_counts.withColumn("bits", ceil(log2(salts_needed)))
        .filter(col("bits") > 0)
        .groupBy("bits")
        .agg(array_join(collect_list(col("hash").cast("string")), ", "))
        .collect()
    )
    hot_key_cases = (
        when(expr(f"xxhash64(`{key}`) IN ({hashes})"), 1 << bits)
        for bits, hashes in salt_tiers
    )
    return coalesce(*hot_key_cases, lit(1))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a hot key to a single task.

    The lookup is broadcast if it fits. Otherwise rows are counted by key, and hot keys are salted
    with a hash of ``spread_by`` (``period_from`` by default), in proportion to their share of the
    rows. A hot key's lookup row is replicated once per salt; other lookup rows are not replicated.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    num_salts = _compute_salt_counts(df, key)
    salt_hash = xxhash64("period_from" if spread_by is None else spread_by)
    salted = df.withColumn("_salt", pmod(salt_hash, num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
