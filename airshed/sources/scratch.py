"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.files import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary directory. On a cluster this raises
    an error instead, since the executors would not share that directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run when the enclosing ``scratch_scope``, if any, exits."""
    scope = _scope.get()
    if scope is not None:
        scope.callback(callback)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the enclosing scope exits."""
    folder = ManagedFolder(spark, f"{get_scratch_root(spark)}/airshed")
    register_cleanup(folder.remove)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage, avoids recomputation across branches and gives Spark accurate
    size statistics for deciding whether to broadcast the result.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    Results created outside any scope are kept, because a DataFrame returned to the caller may
    still read them.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
