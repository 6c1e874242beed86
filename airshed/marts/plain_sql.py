"""DuckDB reference queries for the marts, used by the tests to verify the Spark jobs."""

from airshed.dimensions.plain_sql import IANA_ZONES, UPSERTED_SENSORS
from airshed.ingestion.plain_sql import UPSERTED_READINGS

VALID = "value IS NOT NULL AND has_flags IS NOT TRUE"
USABLE = f"{VALID} AND coalesce(percent_complete, 100) >= 75"

# DuckDB divides decimals as doubles, so compute the exact mean on integers scaled by 10^6.
ROUNDED_MEAN = """(
    sign(sum(value))
    * ((2 * abs(sum((value * 1000000)::BIGINT)) + count(value)) // (2 * count(value)))::BIGINT
    * 0.000001
)::DECIMAL(12,6)"""

# The mean as an integer scaled by 10^20, used to sort means and detect ties.
MEAN_RANK = "sum((value * 1000000)::BIGINT) * 100000000000000 // count(value)"


def labelled_readings_sql(
    readings: str = "raw_readings", sensors: str = "dim_sensor"
) -> str:
    """Return a subquery that joins readings to sensors and adds a ``utc`` timestamp."""
    return f"""(
        SELECT *, timezone('UTC', period_from) AS utc
        FROM {readings} JOIN {sensors} USING (sensor_id)
    )"""


def localised_readings_sql(readings: str = "raw_readings") -> str:
    """Return a subquery that joins labelled readings to locations and adds ``local`` time."""
    return f"""(
        WITH zoned AS MATERIALIZED (FROM dim_location WHERE timezone IN ({IANA_ZONES}))
        SELECT *, timezone(timezone, period_from) AS local
        FROM {labelled_readings_sql(readings)} JOIN zoned USING (location_id)
    )"""


def daily_stats(readings: str = "raw_readings") -> str:
    """Return a query that computes daily statistics from ``readings``."""
    return f"""
    SELECT location_id, parameter_name, local::DATE AS measure_date,
           min(value) AS min_value, max(value) AS max_value, {ROUNDED_MEAN} AS avg_value,
           count(*)::INT AS measurement_count
    FROM {localised_readings_sql(readings)} WHERE {VALID} GROUP BY ALL
    """


_FACT_COLUMNS = """sensor_id, parameter_name, location_id, period_from, period_to, value, has_flags,
    percent_complete, run_id"""

MEASUREMENT_FACT = f"SELECT {_FACT_COLUMNS} FROM {labelled_readings_sql()}"

VALID_READINGS = f"{MEASUREMENT_FACT} WHERE {VALID}"

FACT_WITH_LOCAL_TIME = f"""
SELECT {_FACT_COLUMNS}, timezone, local::DATE AS local_date, hour(local)::INT AS local_hour
FROM {localised_readings_sql()}
"""

DAILY_STATS = daily_stats()

REVISED_DAILY_STATS = daily_stats(f"({UPSERTED_READINGS})")

LABELLED_DAILY_STATS = f"""
SELECT location_id, location_name, parameter_name, display_name AS parameter_display_name,
       default_unit AS unit, d.* EXCLUDE (location_id, parameter_name)
FROM ({DAILY_STATS}) d
JOIN dim_location USING (location_id)
JOIN dim_parameter USING (parameter_name)
"""

CONTROL_TOTALS = f"""
SELECT (SELECT count(*) FROM {labelled_readings_sql()}) AS fact_count,
       (SELECT nullif(count(*), 0) FROM {localised_readings_sql()}
        WHERE {VALID} AND local::DATE = '2026-01-03') AS todays_count
"""

DAILY_EXTREME_TIMES = f"""
SELECT location_id, parameter_name, local::DATE AS measure_date,
       min(value) AS min_value,
       first(period_from ORDER BY value, period_from) AS min_at,
       first(hour(local) ORDER BY value, period_from)::INT AS min_hour,
       max(value) AS max_value,
       first(period_from ORDER BY value DESC, period_from) AS max_at,
       first(hour(local) ORDER BY value DESC, period_from)::INT AS max_hour
FROM {localised_readings_sql()} WHERE {VALID} GROUP BY ALL
"""

DAILY_DIFFERENCES = f"""
WITH earlier AS ({DAILY_STATS}), later AS ({REVISED_DAILY_STATS})
SELECT n.*, if(o.measurement_count IS NULL, 'inserted', 'updated') AS action
FROM (FROM later EXCEPT FROM earlier) n
LEFT JOIN earlier o USING (location_id, parameter_name, measure_date)
UNION ALL BY NAME
SELECT location_id, parameter_name, measure_date, 'deleted' AS action
FROM earlier ANTI JOIN later USING (location_id, parameter_name, measure_date)
"""

RELABELLING_EFFECT = f"""
WITH states AS (
    SELECT sensor_id, location_id, parameter_name, value, false AS is_after FROM {labelled_readings_sql()}
    UNION ALL
    SELECT sensor_id, location_id, parameter_name, value, true
    FROM {labelled_readings_sql(sensors=f"({UPSERTED_SENSORS})")}
),
moves AS (
    SELECT location_id, parameter_name FROM states
    GROUP BY location_id, parameter_name, sensor_id HAVING count(DISTINCT is_after) = 1
)
SELECT location_id, parameter_name,
       count(*) FILTER (NOT is_after) AS readings_before,
       count(*) FILTER (is_after) AS readings_after,
       avg(value) FILTER (NOT is_after) AS mean_before,
       avg(value) FILTER (is_after) AS mean_after
FROM states SEMI JOIN moves USING (location_id, parameter_name)
GROUP BY ALL
"""

DATE_DIMENSION = """
WITH observed AS (SELECT DISTINCT timezone('UTC', period_from)::DATE AS d FROM raw_readings),
days AS (
    SELECT unnest(generate_series(min(d) - 1, max(d) + 1, INTERVAL 1 DAY))::DATE AS d FROM observed
)
SELECT d AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
       isodow(d) > 5 AS is_weekend, d IN (FROM observed) AS has_readings
FROM days
"""

HARMONISED_READINGS = """
SELECT * EXCLUDE (factor), CASE
    WHEN factor IS NULL OR (source_value IS NOT NULL AND value IS NULL) THEN 'unconvertible'
    WHEN source_unit = unit THEN 'same_unit'
    ELSE 'converted'
END AS conversion
FROM (
    SELECT sensor_id, period_from, location_id, parameter_name, s.unit AS source_unit,
           r.value AS source_value, default_unit AS unit,
           CASE
               WHEN s.unit = default_unit THEN 1
               WHEN (s.unit, default_unit) = ('ug/m3', 'µg/m³') THEN 1
               WHEN (s.unit, default_unit) = ('ppb', 'µg/m³') THEN CASE parameter_name
                   WHEN 'no2' THEN 1.9125 WHEN 'o3' THEN 1.9957
                   WHEN 'so2' THEN 2.6609 WHEN 'co' THEN 1.1642
               END
           END::DECIMAL(5,4) AS factor,
           try_cast(round(r.value * factor, 6) AS DECIMAL(12,6)) AS value, has_flags
    FROM raw_readings r
    JOIN dim_sensor s USING (sensor_id)
    JOIN dim_parameter USING (parameter_name)
)
"""
