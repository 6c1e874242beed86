"""File helpers that work on any Hadoop-compatible file system Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


class ManagedFolder:
    """A folder with a unique generated name. This is the only kind of path that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{uuid4().hex}"

    @property
    def path(self) -> str:
        """The path to write to."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder and everything this process wrote to it."""
        file_system, path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)
