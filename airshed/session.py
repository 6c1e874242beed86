"""The recommended Spark session configuration and a helper for running jobs concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect query results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split any join or write partitions that are still skewed after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write Parquet statistics for timestamps to enable row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_setting`` contexts per (session, config key).
_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``DEFAULT_SPARK_CONF``. ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName("airshed").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config key that the caller left unset, until the last context using it exits."""
    ref_key = (spark._jsparkSession.hashCode(), key)
    with _ref_counts_lock:
        is_managed = ref_key in _ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, value)
            _ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _ref_counts_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small Spark jobs do not queue behind each other.

    Results are returned in input order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
