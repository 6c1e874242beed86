"""Row factories and DataFrame helpers for tests. All locations, IDs, URLs and values are synthetic."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed import tables
from airshed.tables import Table
from tests.comparison import INPUT_TABLES

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
UNIT = "µg/m³"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


FETCHED_AT = at("2026-06-01 00:00")


def location(location_id="town", zone="Europe/Tallinn", **overrides) -> dict:
    return {
        "location_id": location_id,
        "location_name": f"Name of {location_id}",
        "latitude": 58,
        "longitude": 26,
        "country_code": "XA",
        "timezone": zone,
        **overrides,
    }


def parameter(name="no2", **overrides) -> dict:
    defaults = {
        "display_name": str(name).upper(),
        "default_unit": UNIT,
        "description": "A pollutant",
    }
    return {"parameter_name": name, **defaults, **overrides}


def sensor(
    sensor_id="no2", parameter_name=None, location_id="town", **overrides
) -> dict:
    """Build a sensor row. ``parameter_name`` defaults to ``sensor_id``."""
    series_key = {
        "parameter_name": parameter_name or sensor_id,
        "location_id": location_id,
    }
    return {"sensor_id": sensor_id, **series_key, "unit": UNIT, **overrides}


def rule(parameter_name, period, limit, allowed_exceedances=None, **overrides) -> dict:
    return {
        "parameter_name": parameter_name,
        "limit_type": "limit",
        "limit_value": limit,
        "unit": UNIT,
        "averaging_period": period,
        "allowed_exceedances_per_year": allowed_exceedances,
        "valid_from": date(2010, 1, 1),
        **overrides,
    }


def run(run_id="run-a", fetched_at=FETCHED_AT, status="success") -> dict:
    window = {"datetime_from": fetched_at - 7 * DAY, "datetime_to": fetched_at}
    metadata = {"run_id": run_id, "source_name": "test", "status": status}
    return {**metadata, "fetched_at": fetched_at, **window}


def reading(sensor_id, start, value, **overrides) -> dict:
    return {
        "run_id": "run-a",
        "sensor_id": sensor_id,
        "period_from": start,
        "period_to": start and start + HOUR,
        "period_interval": "01:00:00",
        "value": value,
        "has_flags": False,
        "percent_complete": 100,
        "fetched_at": FETCHED_AT,
        "source_url": "https://air.example",
        **overrides,
    }


def hourly(sensor_id, start: str, values: Iterable, **overrides) -> list[dict]:
    """Build one reading per value at hourly intervals from ``start``."""
    return [
        reading(sensor_id, at(start) + n * HOUR, v, **overrides)
        for n, v in enumerate(values)
    ]


def result_element(start: datetime, value=1.5, length=HOUR, **overrides) -> dict:
    """Build one element of an API response's ``results`` array."""
    bounds = {"datetimeFrom": start, "datetimeTo": start + length}
    period = {
        name: {"utc": timestamp.isoformat()} for name, timestamp in bounds.items()
    }
    return {"value": value, "period": period, **overrides}


def response(response_id, sensor_id, body, **overrides) -> dict:
    """Build an API response row. A list ``body`` is serialized as the JSON ``results`` array."""
    return {
        "response_id": response_id,
        "run_id": "run-b",
        "fetched_at": FETCHED_AT + HOUR,
        "sensor_id": sensor_id,
        "source_url": f"https://air.example/{response_id}",
        "body": json.dumps({"results": body}) if isinstance(body, list) else body,
        **overrides,
    }


def numbered(rows: Iterable[dict], column: str, start: int = 1) -> list[dict]:
    """Return the rows with sequential IDs in ``column``."""
    return [{**row, column: row_id} for row_id, row in enumerate(rows, start)]


def _to_arrow_table(
    table: Table, rows: Iterable[dict], columns: Iterable[str]
) -> pa.Table:
    rows, arrays = list(rows), {}
    for name in columns:
        values, data_type = [row.get(name) for row in rows], table.types[name]
        if data_type.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            arrays[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
        else:
            arrays[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(arrays)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows, table.columns))


def write_input_tables(folder: Path, rows_by_table: Mapping[Table, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        added_by_ingest = ("sensors", "rows_loaded") if table is tables.RUNS else ()
        columns = [name for name in table.columns if name not in added_by_ingest]
        arrow_table = _to_arrow_table(table, rows_by_table.get(table, []), columns)
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns (default: all), sorted by Spark, as tuples or as scalars for one column."""
    columns = columns or tuple(df.columns)
    arrow_table = df.select(*columns).orderBy(*columns).toArrow()
    utc_columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    column_values = [column.to_pylist() for column in utc_columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))
