"""Distribute the library to executors so that their Python workers can import it."""

from __future__ import annotations

from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and ship them to the executors, once per application.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-workers.zip"
    )
    with _lock:
        if archive.exists() or not _PACKAGE.is_dir():
            return
        archive.parent.mkdir(parents=True, exist_ok=True)
        with ZipFile(archive, "w") as zip_file:
            for source in sorted(_PACKAGE.rglob("*.py")):
                zip_file.write(source, source.relative_to(_PACKAGE.parent))
        spark.sparkContext.addPyFile(str(archive))
