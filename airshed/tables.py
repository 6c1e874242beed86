"""Schema definitions for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from airshed.functions.clock import utc_date
from airshed.functions.means import CONCENTRATION_TYPE

STAGING, MART, QUALITY = LAYERS = ("staging", "mart", "quality")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: warehouse layer, name, column types and key.

    ``optional`` columns are nullable. ``hidden`` columns are internal metadata used only by updates.
    If ``weekly_by`` is set, the table is partitioned by the UTC week of that column: a load has a
    seven-day lookback, so it rewrites two partitions regardless of history size. In a large
    warehouse, ``bucket_by`` further splits each week into hash buckets on that column.
    """

    layer: str
    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    weekly_by: str | None = None
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names exposed to readers."""
        return [name for name in self.types if name not in self.hidden]

    @property
    def required(self) -> list[str]:
        """The names of the exposed columns that are non-nullable."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def types_of(self, *names: str) -> dict[str, str]:
        """Return the types of the given columns, for reuse in another table definition."""
        return {name: self.types[name] for name in names}

    def day(self) -> Column:
        """Return the UTC date of the ``weekly_by`` column."""
        is_date = self.types[self.weekly_by] == "date"
        return col(self.weekly_by) if is_date else utc_date(self.weekly_by)

    def week(self) -> Column:
        """Return the partition value: the Monday of the row's UTC week."""
        return trunc(self.day(), "week")

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing optional or hidden columns with null."""
        expected_columns = {*df.columns, *self.required}
        return df.selectExpr(
            *(
                f"CAST({name if name in expected_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


# Dimensions

LOCATIONS = Table(
    MART,
    "dim_location",
    {
        "location_id": "string",
        "location_name": "string",
        "latitude": "decimal(9,4)",
        "longitude": "decimal(9,4)",
        "country_code": "string",
        "timezone": "string",
    },
    key=("location_id",),
)

PARAMETERS = Table(
    MART,
    "dim_parameter",
    {
        "parameter_name": "string",
        "display_name": "string",
        "default_unit": "string",
        "description": "string",
    },
    key=("parameter_name",),
)

SENSORS = Table(
    MART,
    "dim_sensor",
    {
        "sensor_id": "string",
        "parameter_name": "string",
        "location_id": "string",
        "unit": "string",
    },
    key=("sensor_id",),
)

LIMITS = Table(
    MART,
    "dim_parameter_limits",
    {
        "limit_id": "bigint",
        "parameter_name": "string",
        "limit_type": "string",
        "limit_value": "decimal(10,4)",
        "unit": "string",
        "averaging_period": "string",
        "averaging_period_hours": "int",
        "allowed_exceedances_per_year": "int",
        "legal_basis": "string",
        "valid_from": "date",
        "valid_until": "date",
        "notes": "string",
    },
    key=("limit_id",),
    optional=(
        "averaging_period_hours",
        "allowed_exceedances_per_year",
        "legal_basis",
        "valid_until",
        "notes",
    ),
)

DIMENSIONS = (LOCATIONS, PARAMETERS, SENSORS, LIMITS)

# Loaded and derived data

RUNS = Table(
    STAGING,
    "load_runs",
    {
        "run_id": "string",
        "fetched_at": "timestamp",
        "source_name": "string",
        "datetime_from": "timestamp",
        "datetime_to": "timestamp",
        "status": "string",
        "message": "string",
        "sensors": "bigint",
        "rows_loaded": "bigint",
    },
    key=("run_id",),
    optional=("message", "sensors", "rows_loaded"),
)

ARRIVAL_TYPE = "struct<fetched_at: timestamp, sequence: bigint, pos: int>"

READINGS = Table(
    STAGING,
    "raw_readings",
    {
        "run_id": "string",
        "sensor_id": "string",
        "period_from": "timestamp",
        "period_to": "timestamp",
        "period_interval": "string",
        "value": CONCENTRATION_TYPE,
        "has_flags": "boolean",
        "percent_complete": "decimal(5,2)",
        "fetched_at": "timestamp",
        "source_url": "string",
        "first_arrival": ARRIVAL_TYPE,
        "last_arrival": ARRIVAL_TYPE,
    },
    key=("sensor_id", "period_from"),
    optional=("period_interval", "value", "has_flags", "percent_complete"),
    hidden=("first_arrival", "last_arrival"),
    weekly_by="period_from",
    bucket_by="sensor_id",
)

FACT = Table(
    MART,
    "fact_measurement",
    {
        **SENSORS.types_of("sensor_id", "parameter_name", "location_id"),
        **READINGS.types_of(
            "period_from",
            "period_to",
            "value",
            "has_flags",
            "percent_complete",
            "run_id",
        ),
    },
    key=READINGS.key,
    optional=("value", "has_flags", "percent_complete"),
    weekly_by="period_from",
)

DAILY = Table(
    MART,
    "parameter_min_max",
    {
        "location_id": "string",
        "parameter_name": "string",
        "measure_date": "date",
        "min_value": CONCENTRATION_TYPE,
        "max_value": CONCENTRATION_TYPE,
        "avg_value": CONCENTRATION_TYPE,
        "measurement_count": "int",
        "computed_at": "timestamp",
    },
    key=("location_id", "parameter_name", "measure_date"),
    optional=("min_value", "max_value", "avg_value"),
    weekly_by="measure_date",
)

TEST_RESULTS = Table(
    QUALITY,
    "test_results",
    {
        "test_run_at": "timestamp",
        "test_name": "string",
        "status": "string",
        "failed_rows": "bigint",
        "message": "string",
    },
    key=("test_name",),
)

BASE_TABLES = (READINGS, RUNS, *DIMENSIONS)
CORE_TABLES = (*BASE_TABLES, FACT, DAILY, TEST_RESULTS)

# Staged input awaiting ingestion

RESPONSES = Table(
    STAGING,
    "api_responses",
    {
        "response_id": "bigint",
        "run_id": "string",
        "fetched_at": "timestamp",
        "sensor_id": "string",
        "source_url": "string",
        "body": "string",
        "error": "string",
    },
    key=("run_id", "response_id"),
    optional=("body", "error"),
)

DELIVERIES = Table(
    STAGING,
    "reading_deliveries",
    {"delivery_id": "bigint", **READINGS.types_of(*READINGS.columns)},
    key=("delivery_id",),
    optional=READINGS.optional,
)


def _define_update_table(name: str, dimension: Table) -> Table:
    input_types = {
        column: dtype
        for column, dtype in dimension.types.items()
        if column != "limit_id"
    }
    types = {"update_id": "bigint", **input_types}
    return Table(STAGING, name, types, key=("update_id",), optional=dimension.optional)


LOCATION_UPDATES = _define_update_table("location_updates", LOCATIONS)
PARAMETER_UPDATES = _define_update_table("parameter_updates", PARAMETERS)
SENSOR_UPDATES = _define_update_table("sensor_updates", SENSORS)
LIMIT_UPDATES = _define_update_table("limit_updates", LIMITS)

UPDATES = (LOCATION_UPDATES, PARAMETER_UPDATES, SENSOR_UPDATES, LIMIT_UPDATES)


def _define_append_table(
    layer: str, name: str, types: Mapping[str, str], table: Table
) -> Table:
    """Define a table that accumulates complete input rows across loads.

    Feed tables are partitioned by ``fetched_at`` so that a load does not scan earlier weeks.
    """
    return Table(
        layer,
        name,
        types,
        key=tuple(column for column in types if column != "body"),
        optional=tuple(table.types),
        weekly_by="fetched_at" if "fetched_at" in types else None,
    )


@cache
def quarantine_of(table: Table) -> Table:
    """Return the quarantine table that stores an input's rejected rows in full, with a reason."""
    return _define_append_table(
        QUALITY, f"refused_{table.name}", {**table.types, "reason": "string"}, table
    )


@cache
def accepted_of(table: Table) -> Table:
    """Return the table that stores the input rows that passed validation."""
    return _define_append_table(STAGING, f"accepted_{table.name}", table.types, table)
