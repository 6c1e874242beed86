"""Run a job on each micro-batch of a stream.

A reading can be revised at any time, so no watermark could safely evict it from Spark's state
store. The jobs keep their state in week-partitioned warehouse tables instead, where a batch only
processes the weeks it affects. Every job is idempotent and independent of input order and
batching. Spark retries an unfinished batch on restart, so processing is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.sources.scratch import scratch_scope
from airshed.sources.warehouse import Warehouse

BatchJob = Callable[[Warehouse, DataFrame], object]


def start(
    job: BatchJob,
    warehouse: Warehouse,
    stream_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``job`` to each micro-batch of ``stream_df``, resuming from ``checkpoint``.

    With a ``trigger_interval``, such as ``"1 hour"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Another job may have changed the dimensions since the last batch.
        warehouse.refresh()
        with scratch_scope():
            job(warehouse, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
