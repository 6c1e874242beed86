"""Reference DuckDB SQL for the dimension jobs, used to verify the Spark results in tests."""

# Exclude the non-IANA abbreviations and System V names that DuckDB also lists.
IANA_ZONES = """
SELECT name FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory' AND (
    length(name) <> 3
    OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET')
)
"""

ACCEPTED_LOCATIONS = f"""
SELECT * FROM location_updates WHERE COLUMNS(*) IS NOT NULL AND timezone IN ({IANA_ZONES})
"""

ACCEPTED_PARAMETERS = "SELECT * FROM parameter_updates WHERE COLUMNS(*) IS NOT NULL"

_RULE_KEY = "parameter_name, limit_type, averaging_period, valid_from"


def _accepted_sensors_sql(locations_table: str, parameters_table: str) -> str:
    return f"""
    SELECT * FROM sensor_updates
    WHERE sensor_id IS NOT NULL AND unit IS NOT NULL
      AND location_id IN (SELECT location_id FROM {locations_table})
      AND parameter_name IN (SELECT parameter_name FROM {parameters_table})
    """


def _accepted_limits_sql(parameters_table: str) -> str:
    return f"""
    SELECT * FROM limit_updates
    WHERE limit_type IN ('limit', 'target')
      AND limit_value IS NOT NULL AND unit IS NOT NULL
      AND averaging_period IS NOT NULL AND valid_from IS NOT NULL
      AND parameter_name IN (SELECT parameter_name FROM {parameters_table})
    """


def _new_rules_sql(parameters_table: str) -> str:
    return f"""
    SELECT * FROM ({_accepted_limits_sql(parameters_table)})
    ANTI JOIN dim_parameter_limits USING ({_RULE_KEY})
    QUALIFY row_number() OVER (PARTITION BY {_RULE_KEY} ORDER BY update_id) = 1
    """


def _upsert_sql(dimension: str, key: str, accepted_sql: str) -> str:
    return f"""
    WITH latest AS (
        SELECT * EXCLUDE (update_id) FROM ({accepted_sql})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY update_id DESC) = 1
    ),
    different AS (FROM latest EXCEPT FROM {dimension})
    SELECT *, if({key} IN (SELECT {key} FROM {dimension}), 'changed', 'inserted') AS action
    FROM different
    UNION ALL
    SELECT *, 'kept' FROM {dimension} ANTI JOIN different USING ({key})
    """


UPSERTED_LOCATIONS = _upsert_sql("dim_location", "location_id", ACCEPTED_LOCATIONS)

UPSERTED_PARAMETERS = _upsert_sql(
    "dim_parameter", "parameter_name", ACCEPTED_PARAMETERS
)

UPSERTED_SENSORS = _upsert_sql(
    "dim_sensor", "sensor_id", _accepted_sensors_sql("dim_location", "dim_parameter")
)

RULE_OVERVIEW = f"""
SELECT {_RULE_KEY}, limit_value, unit, averaging_period_hours, allowed_exceedances_per_year,
       legal_basis, valid_until, notes, stored_copies = 0 AS is_new, stored_copies
FROM (
    (SELECT *, count(*) OVER (PARTITION BY {_RULE_KEY}) AS stored_copies
     FROM dim_parameter_limits
     QUALIFY row_number() OVER (PARTITION BY {_RULE_KEY} ORDER BY limit_id) = 1)
    UNION ALL BY NAME
    SELECT *, 0 AS stored_copies FROM ({_new_rules_sql("dim_parameter")})
)
"""

# CTEs for the four dimensions after all updates are applied.
LOADED_DIMENSIONS = f"""
locations AS ({UPSERTED_LOCATIONS}),
parameters AS ({UPSERTED_PARAMETERS}),
sensors AS ({_upsert_sql("dim_sensor", "sensor_id", _accepted_sensors_sql("locations", "parameters"))}),
limits AS (
    SELECT *, 'kept' AS action FROM dim_parameter_limits
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM ({_new_rules_sql("parameters")})
)
"""


def _load_summary_sql(
    dimension: str, loaded_cte: str, updates_table: str, accepted_sql: str
) -> str:
    return f"""
    SELECT '{dimension}' AS dimension,
           (SELECT count(*) FROM {updates_table}) - (SELECT count(*) FROM ({accepted_sql})) AS rejected,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'changed') AS changed,
           count(*) AS total
    FROM {loaded_cte}
    """


LOAD_SUMMARY = f"""
WITH {LOADED_DIMENSIONS}
{_load_summary_sql("dim_location", "locations", "location_updates", ACCEPTED_LOCATIONS)}
UNION ALL
{_load_summary_sql("dim_parameter", "parameters", "parameter_updates", ACCEPTED_PARAMETERS)}
UNION ALL
{_load_summary_sql("dim_sensor", "sensors", "sensor_updates", _accepted_sensors_sql("locations", "parameters"))}
UNION ALL
{_load_summary_sql("dim_parameter_limits", "limits", "limit_updates", _accepted_limits_sql("parameters"))}
"""

DIMENSION_AUDIT = f"""
WITH labelled AS (FROM raw_readings JOIN dim_sensor USING (sensor_id)),
findings AS (
    SELECT 'unknown_zone' AS finding, 'location' AS kind, location_id AS item
    FROM dim_location WHERE timezone NOT IN ({IANA_ZONES})
    UNION ALL
    (SELECT 'shared_name', 'location', location_id FROM dim_location
     QUALIFY count(*) OVER (PARTITION BY lower(trim(location_name, ' '))) > 1)
    UNION ALL
    SELECT 'no_sensors', 'location', location_id
    FROM dim_location ANTI JOIN dim_sensor USING (location_id)
    UNION ALL
    SELECT 'unit_mismatch', 'sensor', sensor_id
    FROM dim_sensor JOIN dim_parameter USING (parameter_name) WHERE unit <> default_unit
    UNION ALL
    SELECT 'no_rule', 'pollutant', parameter_name
    FROM dim_parameter ANTI JOIN dim_parameter_limits USING (parameter_name)
    UNION ALL
    SELECT DISTINCT 'repeated_rule', 'pollutant', parameter_name
    FROM dim_parameter JOIN dim_parameter_limits USING (parameter_name)
    GROUP BY {_RULE_KEY} HAVING count(*) > 1
),
counts AS (
    SELECT 'location' AS kind, location_id AS item, count(*) AS n FROM labelled GROUP BY ALL
    UNION ALL SELECT 'sensor', sensor_id, count(*) FROM labelled GROUP BY ALL
    UNION ALL SELECT 'pollutant', parameter_name, count(*) FROM labelled GROUP BY ALL
)
SELECT finding, item, coalesce(n, 0) AS readings FROM findings LEFT JOIN counts USING (kind, item)
"""
