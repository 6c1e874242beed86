"""Reference DuckDB SQL for the monitoring reports, used by the tests to verify the Spark jobs."""

from airshed.marts.plain_sql import MEAN_RANK, USABLE, VALID, labelled_readings_sql

_LAST_FETCH = "(SELECT max(fetched_at) FROM raw_readings)"

STALE_SENSORS = f"""
SELECT *, (epoch_us({_LAST_FETCH}) - epoch_us(last_period_to)) / 3600e6 AS age_hours,
       CASE WHEN last_period_to IS NULL THEN 'never_reported'
            WHEN last_period_to < {_LAST_FETCH} - INTERVAL 9 HOURS THEN 'stale'
            WHEN last_period_to < {_LAST_FETCH} - INTERVAL 3 HOURS THEN 'delayed'
            ELSE 'fresh' END AS state
FROM (
    SELECT sensor_id, location_id, parameter_name, max(period_to) AS last_period_to
    FROM dim_sensor LEFT JOIN raw_readings USING (sensor_id) GROUP BY ALL
)
"""

REPLACED_SENSORS = f"""
WITH spans AS (
    SELECT sensor_id, location_id, parameter_name,
           min(period_from) AS starts, max(period_to) AS ends
    FROM {labelled_readings_sql()} GROUP BY ALL
)
SELECT o.sensor_id AS old_sensor_id, n.sensor_id AS new_sensor_id, location_id, parameter_name,
       o.ends AS old_end, n.starts AS new_start, n.starts < o.ends AS overlapped
FROM spans o JOIN spans n USING (location_id, parameter_name)
WHERE n.starts > o.starts AND n.ends > o.ends
  AND n.starts BETWEEN o.ends - INTERVAL 72 HOURS AND o.ends + INTERVAL 72 HOURS
QUALIFY row_number() OVER (
    PARTITION BY o.sensor_id ORDER BY abs(epoch_us(n.starts) - epoch_us(o.ends)), n.sensor_id
) = 1
"""

READING_GAPS = f"""
SELECT *, (epoch_us(gap_to) - epoch_us(gap_from)) / 3600e6 AS gap_hours,
       gap_from >= {_LAST_FETCH} - INTERVAL 168 HOURS AS refillable
FROM (
    SELECT sensor_id,
           max(period_to) OVER (
               PARTITION BY sensor_id ORDER BY period_from
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap_from,
           period_from AS gap_to
    FROM raw_readings
)
WHERE gap_to >= gap_from + INTERVAL 1 HOUR
"""

SENSOR_COVERAGE = f"""
WITH observed AS (
    SELECT sensor_id, date_trunc('hour', timezone('UTC', period_from)) AS hour,
           bool_or({USABLE}) AS usable
    FROM raw_readings GROUP BY ALL
),
expected AS (
    SELECT sensor_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM observed GROUP BY sensor_id
)
SELECT sensor_id, date_trunc('month', hour)::DATE AS month, count(*)::INT AS expected_hours,
       count(usable)::INT AS observed_hours, (count(*) FILTER (usable))::INT AS usable_hours,
       usable_hours / expected_hours AS capture,
       4 * usable_hours >= 3 * expected_hours AS sufficient
FROM expected LEFT JOIN observed USING (sensor_id, hour)
GROUP BY 1, 2
"""

STUCK_SENSORS = """
SELECT sensor_id, min(period_from) AS stuck_from, max(period_from) AS stuck_until, value,
       count(*) AS readings, count(*) FILTER (has_flags) AS flagged
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY period_from)
            - row_number() OVER (PARTITION BY sensor_id, value ORDER BY period_from) AS stretch
    FROM raw_readings
)
WHERE value IS NOT NULL
GROUP BY sensor_id, value, stretch
HAVING readings >= 6 AND stuck_until >= stuck_from + INTERVAL 5 HOURS
"""

EMPTY_RUN_STREAKS = """
WITH marked AS (SELECT *, run_id IN (SELECT run_id FROM raw_readings) AS productive FROM load_runs),
numbered AS (
    SELECT *, row_number() OVER ledger AS place, sum(productive::INT) OVER ledger AS streak
    FROM marked WINDOW ledger AS (ORDER BY fetched_at, run_id)
)
SELECT arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS runs,
       count(*) FILTER (status = 'error') AS failed_runs,
       max(place) = (SELECT count(*) FROM load_runs) AS ongoing
FROM numbered WHERE NOT productive
GROUP BY streak HAVING runs >= 3
"""

SOURCE_LAG = f"""
SELECT location_id, date_trunc('month', utc)::DATE AS month, count(*) AS readings,
       list(lag ORDER BY lag)[ceil(0.5 * count(*))::BIGINT] AS median_lag,
       list(lag ORDER BY lag)[ceil(0.95 * count(*))::BIGINT] AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 32400) AS over_9_hours
FROM (
    SELECT location_id, utc,
           floor((epoch_us(load_runs.fetched_at) - epoch_us(period_to)) / 1e6)::BIGINT AS lag
    FROM {labelled_readings_sql()} JOIN load_runs USING (run_id)
)
GROUP BY ALL
"""

LAST_GOOD_READINGS = f"""
WITH readings AS {labelled_readings_sql()},
good AS (
    SELECT location_id, parameter_name, sensor_id, period_from, value, run_id FROM readings
    WHERE {VALID} AND run_id IN (SELECT run_id FROM load_runs WHERE status = 'success')
    QUALIFY row_number() OVER (
        PARTITION BY location_id, parameter_name ORDER BY period_from DESC, sensor_id DESC
    ) = 1
)
SELECT *, (
    SELECT count(*) FROM readings r
    WHERE r.location_id = good.location_id AND r.parameter_name = good.parameter_name
      AND r.period_from > good.period_from
) AS newer_readings
FROM good
"""

COLOCATED_BIAS = f"""
WITH days AS (
    SELECT sensor_id, location_id, parameter_name, unit, utc::DATE AS day, avg(value) AS mean
    FROM {labelled_readings_sql()} WHERE {VALID} GROUP BY ALL
),
compared AS (
    SELECT a.sensor_id, location_id, parameter_name, day, a.mean AS own, avg(b.mean) AS rest
    FROM days a JOIN days b USING (location_id, parameter_name, unit, day)
    WHERE a.sensor_id <> b.sensor_id GROUP BY ALL
)
SELECT sensor_id, location_id, parameter_name, count(*) AS days_compared, avg(rest) AS others_mean,
       avg(own - rest) AS bias, avg(abs(own - rest)) AS mean_abs_difference
FROM compared GROUP BY ALL
"""

PARTICLE_INVERSIONS = f"""
WITH hours AS (
    SELECT location_id, parameter_name, date_trunc('hour', utc) AS hour, {MEAN_RANK} AS mean
    FROM {labelled_readings_sql()} WHERE {VALID} GROUP BY ALL
)
SELECT location_id, date_trunc('month', hour)::DATE AS month, count(*) AS hours_compared,
       count(*) FILTER (fine.mean > coarse.mean) AS hours_inverted,
       hours_inverted / hours_compared AS share
FROM hours fine JOIN hours coarse USING (location_id, hour)
WHERE fine.parameter_name = 'pm25' AND coarse.parameter_name = 'pm10'
GROUP BY 1, 2
"""
