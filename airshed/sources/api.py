"""Measurement API sources that run on the executors: live HTTP or replay of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from functools import reduce
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from airshed.sources import files
from airshed.sources.scratch import materialize

MAX_ATTEMPTS = 3

# Retrying cannot fix a 4xx client error, except for the transient timeout and rate-limit codes.
_NON_RETRYABLE_ERROR_PATTERN = r"^HTTP 4(?!08|25|29)"

RESPONSE_COLUMNS = ["response_id", "source_url", "body", "error"]


class Source(Protocol):
    """Interface for fetching the responses to a DataFrame of requests."""

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return a lazy DataFrame of the requests that get a response, with ``RESPONSE_COLUMNS``.

        ``requests`` holds the URL in ``source_url``. ``attempt`` is 1-based. A failure is returned
        as a response with ``error`` set.
        """

    def may_pass(self, error: Column) -> Column:
        """Return whether a request that failed with ``error`` is retryable."""


def _parse_retry_after(exc: HTTPError) -> float:
    """Parse ``Retry-After`` (seconds or a date) into a delay in seconds; 0 if missing or invalid."""
    retry_after = (exc.headers or {}).get("Retry-After", "").strip()
    if retry_after.isdecimal():
        return int(retry_after)
    try:
        return max(parsedate_to_datetime(retry_after).timestamp() - time.time(), 0)
    except ValueError:
        return 0


@dataclass(frozen=True)
class HttpSource:
    """Sends requests over at most ``connections`` concurrent connections, one per task.

    A task that receives a ``Retry-After`` header waits that long, up to ``max_wait_seconds``.
    """

    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0
    connections: int = 8
    retry_pause_seconds: float = 5.0
    max_wait_seconds: float = 120.0
    open_url: Callable[..., Any] = urlopen

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The source needs an API key.")

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Send each request once, after a backoff that grows linearly with ``attempt``."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            time.sleep(self.retry_pause_seconds * (attempt - 1))
            for batch in batches:
                # Response bodies are large, so yield each one before fetching the next.
                for row_index, url in enumerate(batch["source_url"].to_pylist()):
                    result = batch.slice(row_index, 1)
                    for name, value in zip(("body", "error"), self._get(url)):
                        result = result.append_column(
                            name, pa.array([value], pa.string())
                        )
                    yield result

        schema = f"{requests.schema.toDDL()}, body string, error string"
        # Put the attempt above the partition and row bits, so that a retry gets a higher id.
        response_id = monotonically_increasing_id() + (attempt << 48)
        return (
            requests.repartition(self.connections)
            .mapInArrow(fetch_partition, schema)
            .withColumn("response_id", response_id)
        )

    def may_pass(self, error: Column) -> Column:
        """Retry all but permanent client errors, such as an invalid API key or unknown sensor."""
        return ~error.rlike(_NON_RETRYABLE_ERROR_PATTERN)

    def _get(self, url: str) -> tuple[str | None, str | None]:
        request = Request(quote(url, safe=":/?&=%"))
        request.add_unredirected_header("X-API-Key", self.api_key)
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.read().decode("utf-8", errors="replace"), None
        except HTTPError as exc:
            time.sleep(min(_parse_retry_after(exc), self.max_wait_seconds))
            return None, f"HTTP {exc.code}: {exc.reason}"
        except (OSError, HTTPException) as exc:
            return None, f"{type(exc).__name__}: {exc}"


class RecordedSource:
    """Replays the latest run in ``responses``: a sensor's n-th attempt gets its n-th response."""

    def __init__(self, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> None:
        latest_run_id = responses.agg(F.max(struct("fetched_at", "run_id"))["run_id"])
        attempt = row_number().over(
            Window.partitionBy("sensor_id").orderBy("response_id")
        )
        self._answers = materialize(
            responses.filter(col("run_id") == latest_run_id.scalar())
            .select("sensor_id", *RESPONSE_COLUMNS)
            .distinct()
            .withColumn("_attempt", attempt)
            .filter(col("_attempt") <= max_attempts)
        )

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return the recorded responses for ``attempt``, omitting sensors that have none left."""
        recorded = self._answers.filter(col("_attempt") == attempt).drop("_attempt")
        return requests.drop("source_url").join(recorded, "sensor_id")

    def may_pass(self, error: Column) -> Column:
        """Retry every error, since the recording may contain a later attempt."""
        return error.isNotNull()


def fetch_with_retries(
    requests: DataFrame, source: Source, folder: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Fetch from ``source`` with up to ``max_attempts`` per request, and return every response.

    Each attempt is one Spark job over the pending requests, and its responses are written under
    ``folder`` before anything reads them. Reading the result therefore sends no requests, and a
    second call with the same folder sends only those whose responses were not yet written.
    """
    spark = requests.sparkSession
    join_keys = [name for name in requests.columns if name not in RESPONSE_COLUMNS]
    pending, attempt_dfs = requests, []
    for attempt in range(1, max_attempts + 1):
        path = f"{folder}/attempt-{attempt}"
        files.make_folder(spark, path)
        reader = spark.read.schema(source.answer(pending, attempt).schema)
        unsent = pending.join(reader.parquet(path), join_keys, "left_anti")
        source.answer(unsent, attempt).write.mode("append").parquet(path)
        attempt_dfs.append(reader.parquet(path).withColumn("attempt", lit(attempt)))
        retryable = attempt_dfs[-1].filter(source.may_pass(col("error")))
        if attempt == max_attempts or retryable.isEmpty():
            break
        pending = requests.join(retryable, join_keys, "left_semi")
    return reduce(DataFrame.unionByName, attempt_dfs)


def summarize_fetch_outcomes(sensors: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each sensor's number of attempts with a response, ``outcome`` and last response."""
    last_response = F.max(struct("attempt", *RESPONSE_COLUMNS))
    outcome = (
        when(col("last").isNull(), "unanswered")
        .when(col("last.error").isNull(), "ok")
        .otherwise("failed")
    )
    per_sensor = responses.groupBy("sensor_id").agg(
        count("*").alias("n"), last_response.alias("last")
    )
    return sensors.join(per_sensor, "sensor_id", "left").select(
        "sensor_id",
        coalesce("n", lit(0)).cast("int").alias("attempts"),
        outcome.alias("outcome"),
        *(f"last.{name}" for name in RESPONSE_COLUMNS),
    )
