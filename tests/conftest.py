"""Shared fixtures for the Spark session, test data directories and warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from airshed.plans.setup import create_warehouse
from airshed.session import build_session, run_concurrently
from airshed.sources.scratch import scratch_scope
from airshed.sources.warehouse import Warehouse
from airshed.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.rows import make_df, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in an unusual time zone to expose any session time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def _own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


def _sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark config for one test; restore it on teardown."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse_of(spark, tmp_path) -> Callable[[Mapping[Table, list[dict]]], Warehouse]:
    """Return a factory that creates a warehouse populated with the given rows."""

    def make_warehouse(rows_by_table: Mapping[Table, list[dict]]) -> Warehouse:
        name = f"test_{uuid4().hex}"
        warehouse = create_warehouse(spark, str(tmp_path / name), name)
        write_tasks = (
            lambda table=table, rows=rows: warehouse.overwrite(
                table, make_df(spark, table, rows)
            )
            for table, rows in rows_by_table.items()
        )
        run_concurrently(spark, *write_tasks)
        return warehouse

    return make_warehouse
