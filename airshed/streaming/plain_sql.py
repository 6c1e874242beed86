"""Reference DuckDB SQL for the streaming jobs' final tables, used in tests as expected results."""

from airshed.dashboard.plain_sql import air_quality_index
from airshed.ingestion.plain_sql import (
    DELIVERIES_WITH_PERIOD,
    FLAT_VERSIONS,
    LATEST_DELIVERIES,
    upsert_readings_sql,
    validated_responses_ctes,
)
from airshed.marts.plain_sql import labelled_readings_sql

STREAMED_READINGS = f"WITH {validated_responses_ctes()} {upsert_readings_sql('(FROM flat WHERE false)', FLAT_VERSIONS)}"

EXCEEDANCE_ALERTS = f"""
SELECT sensor_id, period_from, location_id, parameter_name, limit_value,
       min(fetched_at) FILTER (value > limit_value) AS raised_at,
       last(value ORDER BY fetched_at, delivery_id) AS latest_value,
       if(latest_value > limit_value, 'active', 'withdrawn') AS state
FROM {labelled_readings_sql(DELIVERIES_WITH_PERIOD)}
JOIN (
    SELECT parameter_name, min(limit_value) AS limit_value FROM dim_parameter_limits
    WHERE averaging_period = '1_hour' GROUP BY ALL
) USING (parameter_name)
GROUP BY 1, 2, 3, 4, 5
HAVING raised_at IS NOT NULL
"""

SENSOR_STATUS = f"""
WITH kept AS {labelled_readings_sql(DELIVERIES_WITH_PERIOD)},
newest AS (
    SELECT sensor_id, max(period_to) AS latest_period_to,
           first(fetched_at ORDER BY period_to DESC, fetched_at) AS advanced_at
    FROM kept GROUP BY sensor_id
)
SELECT sensor_id, latest_period_to, advanced_at,
       (SELECT count(DISTINCT fetched_at) FROM kept
        WHERE kept.sensor_id = s.sensor_id AND fetched_at > advanced_at) AS idle_loads,
       latest_period_to IS NULL
           OR latest_period_to < (SELECT max(fetched_at) FROM kept) - INTERVAL 9 HOURS AS stale
FROM dim_sensor s LEFT JOIN newest USING (sensor_id)
"""

DELIVERED_INDEX = f"""
SELECT * EXCLUDE (deciding_pollutant) FROM ({air_quality_index(LATEST_DELIVERIES)})
"""
