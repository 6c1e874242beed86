"""Seed data for a new warehouse: stations in three Estonian cities and the EU limit values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from airshed.tables import (
    LIMIT_UPDATES,
    LOCATION_UPDATES,
    PARAMETER_UPDATES,
    SENSOR_UPDATES,
    Table,
)

UNIT = "µg/m³"

# Regulated pollutants: name in the source system, display name and description.
POLLUTANTS = [
    ("no2", "NO₂", "Nitrogen dioxide"),
    ("o3", "O₃", "Ozone"),
    ("pm10", "PM10", "Particles of up to 10 µm"),
    ("pm25", "PM2.5", "Particles of up to 2.5 µm"),
    ("so2", "SO₂", "Sulphur dioxide"),
]

# Stations: source location id, name, latitude, longitude and source sensor ids
# (in the same order as ``POLLUTANTS``).
STATIONS = [
    ("10624", "Tartu", "58.3780", "26.7290", (35307, 35308, 35316, 35347, 35358)),
    ("8087", "Tallinn", "59.4370", "24.7536", (23441, 23444, 23447, 23448, 23449)),
    (
        "10634",
        "Narva",
        "59.3793",
        "28.1909",
        (8613252, 8613163, 8613350, 8613075, 8613273),
    ),
]
COUNTRY, ZONE = "EE", "Europe/Tallinn"

# Limits from the directive: pollutant, limit type, limit value, averaging period, period length
# in hours, allowed exceedances per year and effective date.
LEGAL_BASIS = "Directive 2008/50/EC"
LIMIT_VALUES = [
    ("so2", "limit", 350, "1_hour", 1, 24, "2010-01-01"),
    ("so2", "limit", 125, "24_hours", 24, 3, "2010-01-01"),
    ("no2", "limit", 200, "1_hour", 1, 18, "2010-01-01"),
    ("no2", "limit", 40, "1_year", 8760, None, "2010-01-01"),
    ("pm10", "limit", 50, "24_hours", 24, 35, "2005-01-01"),
    ("pm10", "limit", 40, "1_year", 8760, None, "2005-01-01"),
    ("pm25", "limit", 25, "1_year", 8760, None, "2015-01-01"),
    ("o3", "target", 120, "8_hours_max", 8, 25, "2010-01-01"),
]


def _create_updates_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    string_rows = [
        [None if value is None else str(value) for value in (update_id, *row)]
        for update_id, row in enumerate(rows, start=1)
    ]
    schema = ", ".join(f"{name} string" for name in table.columns)
    return table.conform(spark.createDataFrame(string_rows, schema))


def build_starter_updates(spark: SparkSession) -> dict[Table, DataFrame]:
    """Return the seed data as update DataFrames for the four dimensions."""
    rows_by_table = {
        PARAMETER_UPDATES: [
            (name, label, UNIT, description) for name, label, description in POLLUTANTS
        ],
        LOCATION_UPDATES: [(*station, COUNTRY, ZONE) for *station, _ in STATIONS],
        SENSOR_UPDATES: [
            (sensor_id, pollutant, location_id, UNIT)
            for location_id, *_, sensor_ids in STATIONS
            for sensor_id, (pollutant, *_) in zip(sensor_ids, POLLUTANTS)
        ],
        LIMIT_UPDATES: [
            (
                pollutant,
                limit_type,
                limit,
                UNIT,
                period,
                hours,
                max_exceedances,
                LEGAL_BASIS,
                valid_from,
                None,
                None,
            )
            for pollutant, limit_type, limit, period, hours, max_exceedances, valid_from in LIMIT_VALUES
        ],
    }
    return {
        table: _create_updates_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }
