"""Replay a stored log through a streaming job to rebuild its tables or test a change."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.sources import files, landing
from airshed.sources.folder import ensure_min_partitions
from airshed.sources.scratch import new_scratch_path, scratch_scope
from airshed.sources.warehouse import Warehouse
from airshed.streaming.runner import BatchJob, start

DEFAULT_NUM_BATCHES = 3


def _replay(
    job: BatchJob,
    warehouse: Warehouse,
    log_df: DataFrame,
    batches: int,
    write_files: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str, int], DataFrame],
) -> None:
    spark = warehouse.spark
    with scratch_scope():
        landing_dir = new_scratch_path(spark)
        write_files(ensure_min_partitions(log_df, batches), landing_dir)
        n_files = sum(
            name.startswith("part-") for name in files.list_names(spark, landing_dir)
        )
        stream_df = read_stream(spark, landing_dir, math.ceil(n_files / batches))
        start(
            job, warehouse, stream_df, checkpoint=new_scratch_path(spark)
        ).awaitTermination()


def replay_responses(
    job: BatchJob,
    warehouse: Warehouse,
    responses: DataFrame,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``responses`` to files and stream them through ``job`` in about ``batches`` batches."""
    _replay(
        job,
        warehouse,
        responses,
        batches,
        landing.land_responses,
        landing.stream_responses,
    )


def replay_deliveries(
    job: BatchJob,
    warehouse: Warehouse,
    deliveries: DataFrame,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``deliveries`` to files and stream them through ``job`` in about ``batches`` batches."""
    _replay(
        job,
        warehouse,
        deliveries,
        batches,
        landing.land_deliveries,
        landing.stream_deliveries,
    )
