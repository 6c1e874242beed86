"""Landing zone I/O: responses as JSON Lines files and the delivery log as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airshed.tables import DELIVERIES, RESPONSES

# Spark's default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Fail on malformed records, since skipping one would silently drop a response.
_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to ``folder`` as JSON Lines files."""
    RESPONSES.conform(responses).write.mode("append").options(**_WRITE_OPTIONS).json(
        folder
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses landed in ``folder``."""
    return spark.read.schema(RESPONSES.ddl).options(**_READ_OPTIONS).json(folder)


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Append deliveries to ``folder`` as Parquet files."""
    DELIVERIES.conform(deliveries).write.mode("append").parquet(folder)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read deliveries from ``folder`` recursively, e.g. from a warehouse's week-partitioned log."""
    return spark.read.schema(DELIVERIES.ddl).parquet(folder, recursiveFileLookup=True)


def _stream_reader(
    spark: SparkSession, ddl: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_responses(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the responses in ``folder``, picking up new files as they arrive."""
    reader = _stream_reader(spark, RESPONSES.ddl, files_per_batch)
    return reader.options(**_READ_OPTIONS).json(folder)


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the deliveries in ``folder``, picking up new files as they arrive."""
    reader = _stream_reader(spark, DELIVERIES.ddl, files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)
