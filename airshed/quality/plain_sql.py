"""DuckDB reference SQL for the quality results, which tests compare with the Spark jobs' output."""

from airshed.compliance.plain_sql import LIMIT_EXCEEDANCES
from airshed.dimensions.plain_sql import IANA_ZONES
from airshed.ingestion.plain_sql import LATEST_RUN_READINGS
from airshed.marts.plain_sql import LABELLED_DAILY_STATS

_REQUIRED_COLUMNS = {
    "reading_deliveries": "period_from period_to",
    "location_updates": "location_id location_name latitude longitude country_code timezone",
    "parameter_updates": "parameter_name display_name default_unit description",
    "sensor_updates": "sensor_id parameter_name location_id unit",
    "limit_updates": "parameter_name limit_type limit_value unit averaging_period valid_from",
}

_MISSING_VALUES_SQL = " UNION ".join(
    f"SELECT '{table}', #1, '{column}', 'missing' FROM {table} WHERE {column} IS NULL"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

COLUMN_VIOLATIONS = f"""
SELECT 'limit_updates' AS source_table, update_id AS row_id, 'limit_type' AS column_name,
       'not_allowed' AS reason
FROM limit_updates WHERE limit_type NOT IN ('limit', 'target')
UNION
SELECT 'location_updates', update_id, 'timezone', 'not_allowed'
FROM location_updates WHERE timezone NOT IN ({IANA_ZONES})
UNION {_MISSING_VALUES_SQL}
"""

_PARENT_TABLE_BY_COLUMN = {
    "sensor_id": "dim_sensor",
    "run_id": "load_runs",
    "location_id": "dim_location",
    "parameter_name": "dim_parameter",
}

_FOREIGN_KEYS = {
    "raw_readings": "sensor_id run_id",
    "reading_deliveries": "sensor_id run_id",
    "dim_sensor": "location_id parameter_name",
    "sensor_updates": "location_id parameter_name",
    "dim_parameter_limits": "parameter_name",
    "limit_updates": "parameter_name",
}

ORPHANS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_value,
           count(*) AS row_count
    FROM {child} ANTI JOIN {_PARENT_TABLE_BY_COLUMN[column]} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY ALL
    """ for child, columns in _FOREIGN_KEYS.items() for column in columns.split())

PENDING_RUN_RESULTS = """
WITH log AS (SELECT DISTINCT * FROM reading_deliveries),
repeats AS (
    SELECT run_id, count(*) AS keys
    FROM (
        SELECT run_id FROM log WHERE period_from IS NOT NULL
        GROUP BY run_id, sensor_id, period_from HAVING count(*) > 1
    )
    GROUP BY run_id
)
SELECT run_id, status, count(*) AS deliveries, coalesce(keys, 0) AS duplicate_keys,
       count(*) FILTER (value < 0) AS negative_values,
       count(*) - count(value) AS null_values, count(*) FILTER (has_flags) AS flagged,
       duplicate_keys + negative_values = 0 AS passed
FROM log LEFT JOIN repeats USING (run_id) LEFT JOIN load_runs USING (run_id)
GROUP BY run_id, status, keys
"""


def check_result_sql(name: str, failures_sql: str) -> str:
    """Build the SQL for a check result (without its message) from a query of its failing rows."""
    return f"""
    SELECT '{name}' AS test_name, if(count(*) = 0, 'passed', 'failed') AS status,
           count(*) AS failed_rows
    FROM ({failures_sql})
    """


DUPLICATE_KEY_CHECK = check_result_sql(
    "check_for_duplicates",
    f"SELECT 1 FROM ({LATEST_RUN_READINGS}) GROUP BY sensor_id, period_from HAVING count(*) > 1",
)

NEGATIVE_VALUE_CHECK = check_result_sql(
    "concentrations_reasonable", f"FROM ({LATEST_RUN_READINGS}) WHERE value < 0"
)

DAILY_ORDER = "measure_date DESC, location_name, location_id, parameter_name"

REPORT_ORDER = """year DESC, location_name, parameter_display_name, location_id, parameter_name,
    averaging_period, limit_value, allowed_exceedances_per_year NULLS FIRST"""

SENSORS_LISTING = "FROM dim_sensor ORDER BY sensor_id"

LOCATIONS_LISTING = "FROM dim_location ORDER BY location_name, location_id"

DAILY_LISTING = f"FROM ({LABELLED_DAILY_STATS}) ORDER BY {DAILY_ORDER} LIMIT 10"

EXCEEDANCES_LISTING = f"FROM ({LIMIT_EXCEEDANCES}) ORDER BY {REPORT_ORDER}"

RUNS_LISTING = """
SELECT row_number() OVER (ORDER BY fetched_at DESC, run_id DESC) AS position, *
FROM load_runs ORDER BY position LIMIT 5
"""
