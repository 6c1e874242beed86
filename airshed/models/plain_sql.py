"""DuckDB reference queries for the models' exact outputs, used to verify the Spark jobs."""

from airshed.marts.plain_sql import VALID, labelled_readings_sql, localised_readings_sql

_VALID_DAYS = f"""
SELECT location_id, parameter_name, utc::DATE AS day, avg(value) AS mean,
       sum(value) AS total, count(*) AS n
FROM {labelled_readings_sql()} WHERE {VALID} GROUP BY ALL
"""

ADJUSTED_LEVELS = f"""
WITH RECURSIVE fitted AS (
    SELECT 0 AS sweep, country_code, location_id, parameter_name, day, mean,
           0::DOUBLE AS level, 0::DOUBLE AS effect
    FROM ({_VALID_DAYS}) JOIN dim_location USING (location_id)
    UNION ALL
    SELECT *, avg(mean - level) OVER (PARTITION BY country_code, parameter_name, day)
    FROM (
        SELECT sweep + 1, country_code, location_id, parameter_name, day, mean,
               avg(mean - effect) OVER (PARTITION BY location_id, parameter_name) AS level
        FROM fitted WHERE sweep < 10
    )
)
SELECT country_code, location_id, parameter_name, count(*) AS days, avg(mean) AS plain_mean,
       min(level) AS adjusted_level
FROM fitted WHERE sweep = 10 GROUP BY ALL
"""

INTRADAY_SHAPES = f"""
SELECT location_id, [mean / average FOR mean IN means] AS profile
FROM (
    SELECT location_id, list(hourly ORDER BY hour) AS means, avg(hourly) AS average
    FROM (
        SELECT location_id, hour(local) AS hour, avg(value) AS hourly FROM {localised_readings_sql()}
        WHERE parameter_name = 'no2' AND {VALID} AND value >= 0 GROUP BY ALL
    )
    GROUP BY location_id HAVING count(*) = 24 AND average > 0
)
"""

_HELD_OUT_DAYS = f"""
WITH days AS ({_VALID_DAYS})
SELECT d.*, p.mean AS previous
FROM days d JOIN days p USING (location_id, parameter_name)
WHERE p.day = d.day - 1 AND d.day >= '2025-12-24'
"""

HELD_OUT_MEANS = f"""
SELECT location_id, parameter_name, day, mean AS actual, previous FROM ({_HELD_OUT_DAYS})
"""

HELD_OUT_EXCEEDANCES = f"""
SELECT location_id, parameter_name, day, bool_or(total > limit_value * n) AS exceeded
FROM ({_HELD_OUT_DAYS}) JOIN dim_parameter_limits USING (parameter_name)
WHERE averaging_period = '24_hours' GROUP BY ALL
"""

HELD_OUT_READINGS = f"""
SELECT sensor_id, period_from, value, has_flags FROM {labelled_readings_sql()}
WHERE value IS NOT NULL AND (has_flags IS NULL OR utc >= '2025-12-24')
"""
