"""Reference DuckDB SQL for the dashboard metrics, used by tests to verify the Spark jobs."""

from airshed.compliance.plain_sql import LIMIT_EXCEEDANCES
from airshed.marts.plain_sql import (
    ROUNDED_MEAN,
    VALID,
    labelled_readings_sql,
    localised_readings_sql,
)

MEASUREMENT_KPIS = f"""
SELECT count(*) AS measurements, avg(value) AS mean_value,
       min(period_from) AS first_at, max(period_from) AS last_at
FROM {labelled_readings_sql()}
"""

EXCEEDANCE_TOTAL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total,
       coalesce(sum(n) FILTER (averaging_period = '1_hour'), 0)::BIGINT AS hourly,
       coalesce(sum(n) FILTER (averaging_period = '24_hours'), 0)::BIGINT AS daily,
       coalesce(sum(n) FILTER (averaging_period = '1_year'), 0)::BIGINT AS annual
FROM (SELECT averaging_period, no_of_exceedances AS n FROM ({LIMIT_EXCEEDANCES}))
"""

POLLUTANT_TREND = f"""
SELECT grain, date_trunc(grain, utc)::DATE AS bucket, parameter_name,
       avg(value) AS mean_value, count(value) AS value_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {labelled_readings_sql()})
GROUP BY ALL
"""

CITY_COMPARISON = f"""
SELECT *, rank() OVER (PARTITION BY parameter_name ORDER BY mean_value DESC) AS pollution_rank
FROM (
    SELECT location_id, location_name, parameter_name, {ROUNDED_MEAN} AS mean_value,
           count(*) AS value_count
    FROM {labelled_readings_sql()} JOIN dim_location USING (location_id)
    WHERE value IS NOT NULL GROUP BY ALL
)
"""

INTRADAY_PROFILE = f"""
SELECT location_id, location_name, hour(local)::INT AS local_hour,
       avg(value) AS mean_value, count(*) AS value_count
FROM {localised_readings_sql()} WHERE parameter_name = 'no2' AND value IS NOT NULL GROUP BY ALL
"""

SEASONAL_MEANS = f"""
WITH days AS (
    SELECT location_id, parameter_name, local::DATE AS day,
           (month(local) + if(latitude < 0, 6, 0)) % 12 AS northern_month,
           avg(value) AS mean, max(value) - min(value) AS swing
    FROM {localised_readings_sql()} WHERE {VALID} GROUP BY ALL
)
SELECT location_id, parameter_name,
       CASE WHEN northern_month <= 2 THEN 'winter' WHEN northern_month <= 5 THEN 'spring'
            WHEN northern_month <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS days, avg(mean) AS mean_level, avg(swing) AS mean_range
FROM days GROUP BY ALL
"""

SUMMARY_CUBE = f"""
SELECT parameter_name, country_code, location_id, month, count(*) AS readings,
       count(*) FILTER (has_flags) AS flagged, count(DISTINCT sensor_id) AS sensors,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT *, date_trunc('month', utc)::DATE AS month FROM {labelled_readings_sql()})
JOIN dim_location USING (location_id)
GROUP BY parameter_name, ROLLUP (country_code, location_id), ROLLUP (month)
"""


def _levels_sql(readings: str) -> str:
    return f"""(
        SELECT location_id, parameter_name, timezone('UTC', hour) AS hour_start,
               (1 + len([edge FOR edge IN edges IF total > edge * n]))::INT AS level
        FROM (
            SELECT location_id, parameter_name, date_trunc('hour', utc) AS hour,
                   sum(value) AS total, count(*) AS n
            FROM {labelled_readings_sql(readings)} WHERE {VALID} GROUP BY ALL
        )
        JOIN (VALUES
            ('pm25', [5, 15, 50, 90, 140]),
            ('pm10', [15, 45, 120, 195, 270]),
            ('o3', [60, 100, 120, 160, 180]),
            ('no2', [10, 25, 60, 100, 150]),
            ('so2', [20, 40, 125, 190, 275])
        ) AS bands(parameter_name, edges) USING (parameter_name)
    )"""


def air_quality_index(readings: str = "raw_readings") -> str:
    """Return SQL that computes the hourly air-quality index from the ``readings`` relation."""
    return f"""
    SELECT location_id, hour_start, max(level) AS index_level,
           first(parameter_name ORDER BY level DESC, parameter_name) AS deciding_pollutant,
           count(*)::INT AS pollutants
    FROM {_levels_sql(readings)} GROUP BY ALL
    """


AIR_QUALITY_INDEX = air_quality_index()

DOMINANT_POLLUTANT = f"""
WITH rated AS (
    SELECT *, level = max(level) OVER (PARTITION BY location_id, hour_start) AS leads,
           count(DISTINCT hour_start) OVER (PARTITION BY location_id) AS hours_rated
    FROM {_levels_sql("raw_readings")}
)
SELECT location_id, parameter_name, count(*) AS hours_led, hours_rated,
       count(*) / hours_rated AS share
FROM rated WHERE leads
GROUP BY location_id, parameter_name, hours_rated
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY hours_led DESC, parameter_name) = 1
"""
