"""DuckDB SQL reference implementations of the compliance reports, used to test the Spark jobs."""

from airshed.ingestion.plain_sql import UPSERTED_READINGS
from airshed.marts.plain_sql import (
    MEAN_RANK,
    USABLE,
    VALID,
    labelled_readings_sql,
    localised_readings_sql,
)

_SERIES_COLUMNS = "location_id, parameter_name"
_RULE_COLUMNS = "averaging_period, limit_value, allowed_exceedances_per_year"
_MEAN_ABOVE_LIMIT = "coalesce(sum(value) > limit_value * count(value), false)"
_IS_BREACHED = "no_of_exceedances > coalesce(allowed_exceedances_per_year, 0)"


def _rules_sql(limits: str = "dim_parameter_limits") -> str:
    return f"(SELECT DISTINCT parameter_name, {_RULE_COLUMNS} FROM {limits})"


def _period(timestamp_col: str) -> str:
    """Return SQL for a reading's averaging key: the reading itself, its day or its year."""
    return f"""CASE averaging_period
        WHEN '1_hour' THEN period_from::TEXT || '|' || sensor_id
        WHEN '24_hours' THEN {timestamp_col}::DATE::TEXT
        WHEN '1_year' THEN ''
    END"""


def _periods_sql(readings: str, limits: str = "dim_parameter_limits") -> str:
    """Return a subquery with one row per series, rule and evaluated period."""
    return f"""(
        SELECT {_SERIES_COLUMNS}, year(utc)::INT AS year, {_RULE_COLUMNS}, {_period("utc")} AS period,
               avg(value) AS mean, {MEAN_RANK} AS mean_rank, {_MEAN_ABOVE_LIMIT} AS above,
               count(DISTINCT date_trunc('hour', utc)) FILTER (value IS NOT NULL) AS hours,
               min(if(averaging_period = '1_hour', utc, date_trunc('day', utc))) AS starts
        FROM {readings} JOIN {_rules_sql(limits)} USING (parameter_name)
        WHERE period IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5, 6, 7
    )"""


def verdicts(readings: str, limits: str = "dim_parameter_limits") -> str:
    """Return SQL that computes exceedance counts and verdicts from labelled readings."""
    return f"""
    SELECT *, CASE
        WHEN NOT {_IS_BREACHED} THEN 'within_limits'
        WHEN allowed_exceedances_per_year IS NOT NULL THEN 'too_many_exceedances'
        ELSE 'annual_mean_exceeded'
    END AS result
    FROM (
        SELECT {_SERIES_COLUMNS}, year, {_RULE_COLUMNS}, count(*) FILTER (above) AS no_of_exceedances
        FROM {_periods_sql(readings, limits)} GROUP BY ALL
    )
    """


def report(
    verdicts_sql: str,
    locations: str = "dim_location",
    parameters: str = "dim_parameter",
) -> str:
    """Return SQL that enriches verdicts with location and pollutant display names."""
    return f"""
    SELECT location_id, location_name, parameter_name, display_name AS parameter_display_name,
           default_unit AS unit, limit_value, averaging_period, year, no_of_exceedances,
           allowed_exceedances_per_year, result
    FROM ({verdicts_sql}) JOIN {locations} USING (location_id) JOIN {parameters} USING (parameter_name)
    """


VERDICTS = verdicts(labelled_readings_sql())

REVISED_VERDICTS = verdicts(labelled_readings_sql(f"({UPSERTED_READINGS})"))

HOURLY_VERDICTS = f"FROM ({VERDICTS}) WHERE averaging_period = '1_hour'"

DAILY_VERDICTS = f"FROM ({VERDICTS}) WHERE averaging_period = '24_hours'"

ANNUAL_VERDICTS = f"FROM ({VERDICTS}) WHERE averaging_period = '1_year'"

LIMIT_EXCEEDANCES = report(VERDICTS)

VERDICT_CHANGES = f"""
SELECT n.* EXCLUDE (no_of_exceedances, result),
       o.no_of_exceedances AS count_before, n.no_of_exceedances AS count_after,
       (coalesce(count_before, 0) > coalesce(n.allowed_exceedances_per_year, 0))
           <> (count_after > coalesce(n.allowed_exceedances_per_year, 0)) AS verdict_changed
FROM ({REVISED_VERDICTS}) n
LEFT JOIN ({VERDICTS}) o
    ON o.location_id = n.location_id AND o.parameter_name = n.parameter_name AND o.year = n.year
   AND o.averaging_period = n.averaging_period AND o.limit_value = n.limit_value
   AND o.allowed_exceedances_per_year IS NOT DISTINCT FROM n.allowed_exceedances_per_year
WHERE count_before IS DISTINCT FROM count_after
"""

DAILY_MEANS = f"""
SELECT {_SERIES_COLUMNS}, year(utc)::INT AS year, utc::DATE AS day,
       avg(value) AS daily_value, count(value) AS value_count,
       avg(value) FILTER (has_flags IS NOT TRUE) AS unflagged_value,
       count(value) FILTER (has_flags IS NOT TRUE) AS unflagged_count
FROM {labelled_readings_sql()} GROUP BY ALL
"""

HOURLY_EXCEEDANCE_READINGS = f"""
SELECT {_SERIES_COLUMNS}, year(utc)::INT AS year, limit_value, allowed_exceedances_per_year,
       sensor_id, period_from, value, has_flags,
       row_number() OVER (
           PARTITION BY {_SERIES_COLUMNS}, year(utc), {_RULE_COLUMNS} ORDER BY period_from, sensor_id
       ) AS nth,
       nth > coalesce(allowed_exceedances_per_year, 0) AS beyond_allowance
FROM {labelled_readings_sql()} JOIN {_rules_sql()} USING (parameter_name)
WHERE averaging_period = '1_hour' AND value > limit_value
"""

ANNUAL_MEAN_MARGINS = f"""
SELECT {_SERIES_COLUMNS}, year(utc)::INT AS year, limit_value, avg(value) AS annual_mean,
       count(value) AS value_count,
       (count(DISTINCT utc::DATE) FILTER (value IS NOT NULL))::INT AS days_with_values,
       avg(value) / nullif(limit_value, 0) AS share_of_limit, {_MEAN_ABOVE_LIMIT} AS exceeded
FROM {labelled_readings_sql()}
JOIN (
    SELECT DISTINCT parameter_name, limit_value FROM dim_parameter_limits
    WHERE averaging_period = '1_year'
) USING (parameter_name)
GROUP BY 1, 2, 3, 4
"""

_PERIODS_WITH_ALLOWANCE = f"""(
    FROM {_periods_sql(labelled_readings_sql())}
    WHERE averaging_period <> '1_year' AND allowed_exceedances_per_year >= 0 AND mean IS NOT NULL
)"""

ALLOWANCE_EXHAUSTION = f"""
SELECT {_SERIES_COLUMNS}, year, {_RULE_COLUMNS}, count(*) AS used,
       greatest(allowed_exceedances_per_year - count(*), 0) AS remaining,
       timezone('UTC', min(starts)) AS first_at,
       timezone('UTC', list(starts ORDER BY starts)[allowed_exceedances_per_year::BIGINT + 1])
           AS breached_at
FROM {_PERIODS_WITH_ALLOWANCE} WHERE above
GROUP BY 1, 2, 3, 4, 5, 6
"""

DECIDING_VALUES = f"""
SELECT {_SERIES_COLUMNS}, year, {_RULE_COLUMNS}, count(*) AS candidates,
       list(mean ORDER BY mean_rank DESC)[allowed_exceedances_per_year::BIGINT + 1]
           AS deciding_value,
       count(*) FILTER (above) > allowed_exceedances_per_year AS breached
FROM {_PERIODS_WITH_ALLOWANCE}
GROUP BY 1, 2, 3, 4, 5, 6
"""

_USABLE_READINGS = f"(SELECT * REPLACE (if({USABLE}, value, NULL) AS value) FROM {labelled_readings_sql()})"

COVERAGE_CHECKED_EXCEEDANCES = f"""
SELECT *, CASE
    WHEN periods_judged = 0 THEN 'insufficient_data'
    WHEN {_IS_BREACHED} THEN 'breached'
    ELSE 'within_limits'
END AS result
FROM (
    SELECT {_SERIES_COLUMNS}, year, {_RULE_COLUMNS},
           count(*) FILTER (hours >= needed) AS periods_judged,
           count(*) FILTER (hours >= needed AND above) AS no_of_exceedances
    FROM {_periods_sql(_USABLE_READINGS)}
    JOIN (VALUES ('1_hour', 1), ('24_hours', 18), ('1_year', 6570)) AS t(averaging_period, needed)
        USING (averaging_period)
    GROUP BY ALL
)
"""

EXCEEDANCES_IN_FORCE = f"""
WITH rules AS (
    SELECT min(limit_id) AS limit_id, * EXCLUDE (limit_id) FROM dim_parameter_limits GROUP BY ALL
),
periods AS (
    SELECT {_SERIES_COLUMNS}, limit_id, year(local)::INT AS year, {_RULE_COLUMNS}, {_period("local")} AS period,
           {_MEAN_ABOVE_LIMIT} AS above
    FROM {localised_readings_sql()} JOIN rules USING (parameter_name, unit)
    WHERE period IS NOT NULL
      AND local::DATE >= valid_from AND (valid_until IS NULL OR local::DATE <= valid_until)
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
SELECT location_id, limit_id, year, parameter_name, averaging_period, limit_value,
       count(*) FILTER (above) AS no_of_exceedances, {_IS_BREACHED} AS breached
FROM periods GROUP BY {_SERIES_COLUMNS}, limit_id, year, {_RULE_COLUMNS}
"""


def _rolling_means_sql(pollutants_sql: str) -> str:
    return f"""(
        WITH present AS (
            FROM {labelled_readings_sql()} WHERE value IS NOT NULL AND parameter_name IN ({pollutants_sql})
        )
        SELECT t.location_id, t.parameter_name, t.utc, sum(value) AS total, count(value) AS n,
               avg(value) AS mean, {MEAN_RANK} AS mean_rank
        FROM (SELECT DISTINCT {_SERIES_COLUMNS}, utc FROM present) t
        JOIN present r ON r.location_id = t.location_id AND r.parameter_name = t.parameter_name
                      AND r.utc BETWEEN t.utc - INTERVAL 7 HOURS AND t.utc
        GROUP BY 1, 2, 3
    )"""


OZONE_DAILY_MAX = f"""
SELECT location_id, utc::DATE AS day, mean AS max_8h_mean, timezone('UTC', utc) AS peak_at,
       n AS window_readings
FROM {_rolling_means_sql("'o3'")}
QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY mean_rank DESC, utc) = 1
"""

EIGHT_HOUR_EXCEEDANCES = f"""
WITH rules AS (FROM {_rules_sql()} WHERE averaging_period = '8_hours_max')
SELECT {_SERIES_COLUMNS}, year(utc)::INT AS year, limit_value, allowed_exceedances_per_year,
       count(DISTINCT utc::DATE) FILTER (total > limit_value * n) AS no_of_exceedances,
       if({_IS_BREACHED}, 'too_many_exceedances', 'within_limits') AS result
FROM {_rolling_means_sql("SELECT parameter_name FROM rules")} JOIN rules USING (parameter_name)
GROUP BY 1, 2, 3, 4, 5
"""

SUSTAINED_EXCEEDANCES = f"""
WITH high AS (
    SELECT {_SERIES_COLUMNS}, limit_value, date_trunc('hour', utc) AS hour, avg(value) AS mean
    FROM {labelled_readings_sql()}
    JOIN (
        SELECT parameter_name, min(limit_value) AS limit_value FROM dim_parameter_limits
        WHERE averaging_period = '1_hour' GROUP BY ALL
    ) USING (parameter_name)
    WHERE {VALID} GROUP BY ALL HAVING {_MEAN_ABOVE_LIMIT}
),
marked AS (
    SELECT *, if(lag(hour) OVER series = hour - INTERVAL 1 HOUR, NULL, hour) AS opens FROM high
    WINDOW series AS (PARTITION BY {_SERIES_COLUMNS} ORDER BY hour)
)
SELECT {_SERIES_COLUMNS}, limit_value, timezone('UTC', since) AS started_at, count(*)::INT AS hours,
       max(mean) AS peak_mean
FROM (SELECT *, max(opens) OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY hour) AS since FROM marked)
GROUP BY ALL HAVING hours >= 3
"""

_EXCEEDING_DAYS = f"""(
    SELECT {_SERIES_COLUMNS}, starts::DATE AS day, limit_value, mean, mean_rank
    FROM {_periods_sql(labelled_readings_sql())} WHERE averaging_period = '24_hours' AND above
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_COLUMNS}, day ORDER BY limit_value) = 1
)"""

EXCEEDANCE_EPISODES = f"""
WITH marked AS (
    SELECT *, if(lag(day) OVER series = day - 1, NULL, day) AS opens FROM {_EXCEEDING_DAYS}
    WINDOW series AS (PARTITION BY {_SERIES_COLUMNS} ORDER BY day)
)
SELECT {_SERIES_COLUMNS}, first_day, max(day) AS last_day, count(*)::INT AS days, limit_value,
       max(mean) AS peak_mean, first(day ORDER BY mean_rank DESC, day) AS peak_day
FROM (SELECT *, max(opens) OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY day) AS first_day FROM marked)
GROUP BY ALL
"""

REGIONAL_EPISODES = f"""
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY parameter_name, day, location_id) AS id,
           {_SERIES_COLUMNS}, day, mean, radians(latitude) AS phi, radians(longitude) AS lam
    FROM {_EXCEEDING_DAYS} JOIN dim_location USING (location_id)
),
links AS MATERIALIZED (
    SELECT * FROM (
        SELECT a.id AS here, b.id AS there FROM hits a JOIN hits b USING ({_SERIES_COLUMNS})
        WHERE abs(a.day - b.day) = 1
        UNION ALL
        SELECT a.id, b.id FROM hits a JOIN hits b USING (parameter_name, day)
        WHERE 2 * 6371 * asin(least(1, sqrt(abs(
            sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2
        )))) <= 25
    )
),
reached(id, origin) AS (
    SELECT id, id FROM hits WHERE id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = id WHERE there > origin
)
SELECT parameter_name, min(day) AS first_day,
       first(location_id ORDER BY day, location_id) AS first_location_id, max(day) AS last_day,
       count(*) AS hits, count(DISTINCT location_id) AS locations, max(mean) AS peak_mean
FROM hits JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY parameter_name, event
"""
