"""Reference DuckDB SQL for the ingestion queries, used by tests to verify the Spark jobs."""

_READING_COLUMNS = """run_id, sensor_id, period_from, period_to, period_interval, value, has_flags,
    percent_complete, fetched_at, source_url"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"


def _json_timestamp_sql(path: str) -> str:
    text = f"(element ->> '{path}')"
    return f"if(regexp_full_match({text}, '{_TIMESTAMP_PATTERN}'), try_cast({text} AS TIMESTAMPTZ), NULL)"


def _json_number_sql(path: str, sql_type: str) -> str:
    return f"""if(json_type(element, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        try_cast(element ->> '{path}' AS {sql_type}), NULL)"""


# CTEs for the deduplicated responses (``documents``) and their parsed results (``elements``).
PARSED_CTES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM api_responses)
),
elements AS (
    SELECT response_id, (place - 1)::INT AS pos, element,
           {_json_timestamp_sql("$.period.datetimeFrom.utc")} AS period_from,
           {_json_timestamp_sql("$.period.datetimeTo.utc")} AS period_to,
           element ->> '$.period.interval' AS period_interval,
           {_json_number_sql("$.value", "DECIMAL(12,6)")} AS value,
           if(json_type(element, '$.flagInfo.hasFlags') = 'BOOLEAN',
              (element ->> '$.flagInfo.hasFlags') = 'true', NULL) AS has_flags,
           {_json_number_sql("$.coverage.percentComplete", "DECIMAL(5,2)")} AS percent_complete
    FROM (
        SELECT response_id, unnest(results) AS element, generate_subscripts(results, 1) AS place
        FROM (SELECT response_id, json_extract(document, '$.results[*]') AS results FROM documents)
    )
)
"""


def validated_responses_ctes(sensors_table: str = "dim_sensor") -> str:
    """Return CTEs for ``responses`` with any rejection reason and the accepted ``flat`` readings."""
    return f"""
    {PARSED_CTES},
    responses AS (
        SELECT *, CASE
            WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM {sensors_table}) THEN 'unknown_sensor'
            WHEN json_type(document, '$.results') NOT IN ('NULL', 'ARRAY') THEN 'bad_results'
            WHEN response_id IN (
                SELECT response_id FROM elements WHERE period_from IS NULL OR period_to IS NULL
            ) THEN 'bad_period'
            WHEN response_id IN (
                SELECT response_id FROM elements
                WHERE ((element ->> '$.value') IS NOT NULL AND value IS NULL)
                   OR ((element ->> '$.flagInfo.hasFlags') IS NOT NULL AND has_flags IS NULL)
                   OR ((element ->> '$.coverage.percentComplete') IS NOT NULL
                       AND percent_complete IS NULL)
            ) THEN 'bad_field'
        END AS reason
        FROM documents
    ),
    flat AS (
        SELECT response_id, pos, {_READING_COLUMNS}
        FROM responses JOIN elements USING (response_id)
        WHERE reason IS NULL
    )
    """


def upsert_readings_sql(target_table: str, source_query: str) -> str:
    """Return SQL for the contents of ``target_table`` after upserting ``source_query``.

    The source must also provide the ``sequence`` and ``pos`` columns.
    """
    return f"""
    SELECT {_READING_COLUMNS} FROM (
        SELECT * REPLACE (first_value(run_id) OVER (
            PARTITION BY sensor_id, period_from ORDER BY is_new, fetched_at, sequence, pos
        ) AS run_id)
        FROM (
            SELECT *, false AS is_new FROM {target_table}
            UNION ALL BY NAME
            SELECT *, true AS is_new FROM ({source_query})
        )
        QUALIFY row_number() OVER (
            PARTITION BY sensor_id, period_from
            ORDER BY fetched_at DESC, is_new DESC, sequence DESC, pos DESC
        ) = 1
    )
    """


FLAT_VERSIONS = "SELECT *, response_id AS sequence FROM flat"

# Only deliveries with both period bounds can be merged.
DELIVERIES_WITH_PERIOD = """(
    SELECT DISTINCT * FROM reading_deliveries
    WHERE period_from IS NOT NULL AND period_to IS NOT NULL
)"""

LATEST_DELIVERIES = f"""(
    FROM {DELIVERIES_WITH_PERIOD}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, period_from ORDER BY fetched_at DESC, delivery_id DESC
    ) = 1
)"""

# The run ledger without its free-text columns. Requires ``validated_responses_ctes``.
LEDGER = """
WITH loaded AS (
    SELECT run_id, min(fetched_at) AS started_at, count(DISTINCT sensor_id) AS sensors,
           if(count(reason) > 0, 'error', 'success') AS outcome,
           (SELECT count(*) FROM flat WHERE flat.run_id = responses.run_id) AS rows_loaded
    FROM responses GROUP BY run_id
)
SELECT run_id, coalesce(fetched_at, started_at) AS fetched_at,
       coalesce(datetime_from, started_at - INTERVAL 168 HOURS) AS datetime_from,
       coalesce(datetime_to, started_at) AS datetime_to,
       coalesce(outcome, status) AS status, loaded.sensors, loaded.rows_loaded
FROM load_runs FULL JOIN loaded USING (run_id)
"""

TRAILING_REQUESTS = """
SELECT *, 'https://air.example/v3/sensors/' || sensor_id || '/measurements' AS url,
       TIMESTAMPTZ '2025-12-29 12:00:00+00' AS datetime_from,
       TIMESTAMPTZ '2026-01-05 12:00:00+00' AS datetime_to,
       1000 AS page_limit
FROM dim_sensor
"""

HISTORY_WINDOWS = """
WITH slices AS (
    SELECT datetime_from,
           least(datetime_from + INTERVAL 720 HOURS, TIMESTAMPTZ '2026-01-03 00:00:00+00')
               AS datetime_to
    FROM range(
        TIMESTAMPTZ '2025-10-01 00:00:00+00', TIMESTAMPTZ '2026-01-03 00:00:00+00',
        INTERVAL 720 HOURS
    ) AS starts(datetime_from)
)
SELECT sensor_id, datetime_from, datetime_to,
       ((epoch(datetime_to) - epoch(datetime_from)) / 3600 - (
           SELECT count(DISTINCT floor(epoch(period_from) / 3600)) FROM raw_readings r
           WHERE r.sensor_id = s.sensor_id
             AND period_from >= datetime_from AND period_from < datetime_to
       ))::INT AS missing_hours
FROM dim_sensor s, slices
WHERE missing_hours > 0
"""

FETCH_OUTCOMES = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY response_id) AS attempt
    FROM (SELECT DISTINCT * FROM api_responses)
    WHERE run_id = (SELECT run_id FROM api_responses ORDER BY fetched_at DESC, run_id DESC LIMIT 1)
),
final AS (
    FROM numbered WHERE attempt <= 3
    QUALIFY attempt = coalesce(
        min(if(error IS NULL, attempt, NULL)) OVER (PARTITION BY sensor_id),
        max(attempt) OVER (PARTITION BY sensor_id)
    )
)
SELECT sensor_id, coalesce(attempt, 0)::INT AS attempts,
       CASE WHEN attempt IS NULL THEN 'unanswered' WHEN error IS NULL THEN 'ok' ELSE 'failed' END
           AS outcome,
       response_id, source_url, body, error
FROM dim_sensor LEFT JOIN final USING (sensor_id)
"""

FLATTENED_RESPONSES = f"WITH {validated_responses_ctes()} FROM flat"

REJECTED_RESPONSES = f"""
WITH {validated_responses_ctes()}
SELECT response_id, run_id, sensor_id, reason FROM responses WHERE reason IS NOT NULL
"""

TRUNCATED_RESPONSES = f"""
WITH {PARSED_CTES}
SELECT response_id, run_id, sensor_id, count(*)::INT AS element_count,
       max(period_to) AS resume_from, fetched_at AS resume_to
FROM documents JOIN elements USING (response_id)
WHERE error IS NULL
GROUP BY ALL
HAVING count(*) >= 1000
"""

INGESTED_READINGS = f"WITH {validated_responses_ctes()} {upsert_readings_sql('raw_readings', FLAT_VERSIONS)}"

INGEST_LEDGER = f"WITH {validated_responses_ctes()} FROM ({LEDGER})"

UPSERTED_READINGS = upsert_readings_sql(
    "raw_readings",
    f"""SELECT *, delivery_id AS sequence, 0 AS pos
    FROM {DELIVERIES_WITH_PERIOD} SEMI JOIN dim_sensor USING (sensor_id)""",
)


def latest_run_readings(
    readings_table: str = "raw_readings", runs_table: str = "load_runs"
) -> str:
    """Return SQL selecting the readings with the ``run_id`` of the latest successful run."""
    return f"""
    SELECT * FROM {readings_table} WHERE run_id = (
        SELECT run_id FROM {runs_table} WHERE status = 'success'
        ORDER BY fetched_at DESC, run_id DESC LIMIT 1
    )
    """


LATEST_RUN_READINGS = latest_run_readings()

RUN_LOAD_COUNTS = """
SELECT run_id, sensor_id, count(DISTINCT delivery_id) AS delivered,
       (sum(count(DISTINCT delivery_id)) OVER (PARTITION BY run_id))::BIGINT AS run_total,
       count(*) OVER (PARTITION BY run_id) AS run_sensors
FROM (FROM (SELECT DISTINCT run_id FROM reading_deliveries), dim_sensor)
LEFT JOIN reading_deliveries USING (run_id, sensor_id)
GROUP BY run_id, sensor_id
"""

COMPACTED_DELIVERIES = f"""
WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER reading AS opens
    FROM (
        SELECT *, to_json([
            period_to::TEXT, period_interval, value::TEXT, has_flags::TEXT, percent_complete::TEXT
        ]) AS content
        FROM {DELIVERIES_WITH_PERIOD}
    )
    WINDOW reading AS (PARTITION BY sensor_id, period_from ORDER BY fetched_at, delivery_id)
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (
        PARTITION BY sensor_id, period_from ORDER BY fetched_at, delivery_id
    ))::INT AS version
    FROM marked
)
SELECT sensor_id, period_from, version, period_to, period_interval, value, has_flags,
       percent_complete, first(run_id ORDER BY fetched_at, delivery_id) AS run_id,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS times_delivered,
       version = max(version) OVER (PARTITION BY sensor_id, period_from) AS is_current
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

REVISION_AUDIT = f"""
WITH compared AS (
    SELECT sensor_id, d.value AS new_value, r.value AS old_value,
           d.has_flags IS TRUE AND r.has_flags IS NOT TRUE AS newly_flagged,
           CASE
               WHEN r.run_id IS NULL THEN 'new'
               WHEN d.fetched_at < r.fetched_at THEN 'stale'
               WHEN d.value IS NOT DISTINCT FROM r.value
                    AND d.has_flags IS NOT DISTINCT FROM r.has_flags THEN 'unchanged'
               ELSE 'revised'
           END AS kind
    FROM {LATEST_DELIVERIES} d LEFT JOIN raw_readings r USING (sensor_id, period_from)
)
SELECT sensor_id,
       count(*) FILTER (kind = 'new') AS new_keys,
       count(*) FILTER (kind = 'stale') AS stale_keys,
       count(*) FILTER (kind = 'unchanged') AS unchanged_keys,
       count(*) FILTER (kind = 'revised') AS revised_keys,
       count(old_value) FILTER (kind = 'revised' AND new_value IS NULL) AS to_null,
       count(*) FILTER (kind = 'revised' AND newly_flagged) AS to_flagged,
       count(*) FILTER (kind = 'revised' AND new_value < 0 AND coalesce(old_value, 0) >= 0)
           AS to_negative,
       max(abs(new_value - old_value)) FILTER (kind = 'revised') AS max_abs_change
FROM compared GROUP BY sensor_id
"""

LOADS_PER_SENSOR = f"""
WITH {validated_responses_ctes()},
added AS (
    FROM ({upsert_readings_sql("raw_readings", FLAT_VERSIONS)})
    ANTI JOIN raw_readings USING (sensor_id, period_from)
)
SELECT run_id, sensor_id, responses, refused, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(new_readings, 0) AS new_readings, latest_period_to
FROM (
    SELECT run_id, sensor_id, count(*) AS responses, count(reason) AS refused
    FROM responses GROUP BY ALL
)
LEFT JOIN (
    SELECT run_id, sensor_id, count(*) AS rows_loaded, max(period_to) AS latest_period_to
    FROM flat GROUP BY ALL
) USING (run_id, sensor_id)
LEFT JOIN (
    SELECT run_id, sensor_id, count(*) AS new_readings FROM added GROUP BY ALL
) USING (run_id, sensor_id)
"""

# Split the timeline at every window boundary, then check each interval's coverage per sensor.
PENDING_REFETCH_WINDOWS = f"""
WITH {validated_responses_ctes()},
windows AS (
    SELECT run_id, datetime_from AS opens, datetime_to AS closes
    FROM ({LEDGER}) SEMI JOIN responses USING (run_id) WHERE opens < closes
),
pieces AS (
    SELECT bound AS starts, lead(bound) OVER (ORDER BY bound) AS ends
    FROM (SELECT opens AS bound FROM windows UNION SELECT closes FROM windows)
),
answers AS (
    SELECT sensor_id, opens, closes, reason IS NULL AS is_accepted,
           reason IS NULL AND coalesce(json_array_length(document, '$.results'), 0) < 1000
               AS settles
    FROM responses JOIN windows USING (run_id)
),
owed AS (
    SELECT s.sensor_id, starts, ends, bool_or(is_accepted) AS is_accepted,
           starts IS DISTINCT FROM lag(ends) OVER (PARTITION BY s.sensor_id ORDER BY starts)
               AS is_first
    FROM dim_sensor s
    CROSS JOIN (FROM pieces SEMI JOIN windows ON opens <= starts AND ends <= closes)
    LEFT JOIN answers a ON a.sensor_id = s.sensor_id AND opens <= starts AND ends <= closes
    GROUP BY s.sensor_id, starts, ends HAVING bool_or(settles) IS NOT TRUE
)
SELECT sensor_id, min(starts) AS datetime_from, max(ends) AS datetime_to,
       CASE bool_or(is_accepted)
           WHEN true THEN 'full_page' WHEN false THEN 'refused' ELSE 'unanswered'
       END AS reason
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY sensor_id ORDER BY starts) AS n FROM owed)
GROUP BY sensor_id, n
"""
