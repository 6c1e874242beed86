"""Reference DuckDB SQL for the warehouse-level jobs, used to compute expected results in tests."""

from airshed.compliance.plain_sql import LIMIT_EXCEEDANCES, report, verdicts
from airshed.dimensions.plain_sql import LOADED_DIMENSIONS
from airshed.ingestion.plain_sql import (
    FLAT_VERSIONS,
    LEDGER,
    latest_run_readings,
    upsert_readings_sql,
    validated_responses_ctes,
)
from airshed.marts.plain_sql import (
    DAILY_STATS,
    LABELLED_DAILY_STATS,
    daily_stats,
    labelled_readings_sql,
)
from airshed.quality.plain_sql import (
    DAILY_ORDER,
    DUPLICATE_KEY_CHECK,
    NEGATIVE_VALUE_CHECK,
    REPORT_ORDER,
    check_result_sql,
)

_DIMENSIONS = ("dim_location", "dim_parameter", "dim_sensor", "dim_parameter_limits")

IMPORTED_INVENTORY = """
FROM (VALUES
    ('staging', 'load_runs', 'table', (SELECT count(*) FROM load_runs)),
    ('staging', 'raw_readings', 'table', (SELECT count(*) FROM raw_readings)),
    ('mart', 'dim_location', 'table', (SELECT count(*) FROM dim_location)),
    ('mart', 'dim_parameter', 'table', (SELECT count(*) FROM dim_parameter)),
    ('mart', 'dim_sensor', 'table', (SELECT count(*) FROM dim_sensor)),
    ('mart', 'dim_parameter_limits', 'table', (SELECT count(*) FROM dim_parameter_limits)),
    ('mart', 'fact_measurement', 'table', 0),
    ('mart', 'parameter_min_max', 'table', 0),
    ('mart', 'v_parameter_min_max', 'view', 0),
    ('mart', 'v_limit_exceedances', 'view', 0),
    ('quality', 'test_results', 'table', 0)
) AS inventory(layer, relation, kind, row_count)
"""

RESET_COUNTS = f"""
SELECT relation,
       CASE relation
           WHEN 'fact_measurement' THEN (SELECT count(*) FROM {labelled_readings_sql()})
           WHEN 'parameter_min_max' THEN (SELECT count(*) FROM ({DAILY_STATS}))
           WHEN 'test_results' THEN 9
           ELSE row_count
       END AS rows_before,
       if(relation IN {_DIMENSIONS}, row_count, 0) AS rows_after
FROM ({IMPORTED_INVENTORY}) WHERE kind = 'table'
"""


def _non_empty_check_sql(subject: str, table: str) -> str:
    return check_result_sql(
        f"{subject}_has_rows", f"SELECT 1 WHERE NOT EXISTS (FROM {table})"
    )


_CHECKS_SQL = " UNION ALL ".join(
    [
        *(_non_empty_check_sql(dimension, dimension) for dimension in _DIMENSIONS),
        _non_empty_check_sql("parameter_values_raw", "raw_readings"),
        DUPLICATE_KEY_CHECK,
        NEGATIVE_VALUE_CHECK,
        check_result_sql("max_min_not_null", "SELECT 1 WHERE false"),
        check_result_sql("no_of_exceedances_not_null", "SELECT 1 WHERE false"),
    ]
)

CHECK_RESULTS = (
    f"SELECT *, max(failed_rows) OVER () = 0 AS gate_passed FROM ({_CHECKS_SQL})"
)

CHECKS_LISTING = f"""
SELECT row_number() OVER (ORDER BY test_name) AS position, * FROM ({_CHECKS_SQL}) ORDER BY position
"""


def _overview_section_sql(
    name: str, relation: str, order_by: str, item: str, detail: str, limit: str = "ALL"
) -> str:
    return f"""(
        SELECT '{name}' AS section, row_number() OVER (ORDER BY {order_by}) AS position,
               concat_ws('|', {item}) AS item, {detail}::TEXT AS detail
        FROM {relation} ORDER BY position LIMIT {limit}
    )"""


OPERATOR_OVERVIEW = " UNION ALL ".join(
    [
        _overview_section_sql(
            "runs", "load_runs", "fetched_at DESC, run_id DESC", "run_id", "status", "5"
        ),
        _overview_section_sql(
            "sensors", "dim_sensor", "sensor_id", "sensor_id", "parameter_name"
        ),
        _overview_section_sql(
            "locations",
            "dim_location",
            "location_name, location_id",
            "location_id",
            "location_name",
        ),
        _overview_section_sql(
            "daily",
            f"({LABELLED_DAILY_STATS})",
            DAILY_ORDER,
            "location_id, parameter_name, measure_date",
            "avg_value",
            "10",
        ),
        _overview_section_sql(
            "exceedances",
            f"({LIMIT_EXCEEDANCES})",
            REPORT_ORDER,
            "location_id, parameter_name, averaging_period, year",
            "no_of_exceedances",
            "10",
        ),
        _overview_section_sql(
            "checks", f"({_CHECKS_SQL})", "test_name", "test_name", "status"
        ),
    ]
)

# Only six checks can fail here: keys are unique after a merge, and correct marts contain no nulls.
FULL_RUN_REPORT = f"""
WITH {LOADED_DIMENSIONS},
{validated_responses_ctes("sensors")},
readings AS ({upsert_readings_sql("raw_readings", FLAT_VERSIONS)}),
ledger AS ({LEDGER})
SELECT *, list_sum([
    (NOT EXISTS (FROM locations))::INT,
    (NOT EXISTS (FROM parameters))::INT,
    (NOT EXISTS (FROM sensors))::INT,
    (NOT EXISTS (FROM limits))::INT,
    (NOT EXISTS (FROM readings))::INT,
    (EXISTS (FROM ({latest_run_readings("readings", "ledger")}) WHERE value < 0))::INT
])::INT AS failed_checks
FROM ({report(verdicts(labelled_readings_sql("readings", "sensors"), "limits"), "locations", "parameters")})
"""

_STATE_AFTER_RUN = "(FROM states WHERE states.position = turns.position)"
_CUMULATIVE_FLAT_READINGS = """
SELECT flat.*, (runs.position, response_id) AS sequence
FROM flat JOIN runs USING (run_id) WHERE runs.position <= turns.position
"""

# The state is fully recomputed for each position; position 0 is the state before the first run.
INCREMENT_METRICS = f"""
WITH {validated_responses_ctes()},
ledger AS ({LEDGER}),
runs AS (
    SELECT run_id, row_number() OVER (ORDER BY min(fetched_at), run_id) AS position
    FROM responses GROUP BY run_id
),
turns AS (SELECT position FROM runs UNION ALL SELECT 0),
states AS MATERIALIZED (FROM turns, LATERAL ({upsert_readings_sql("raw_readings", _CUMULATIVE_FLAT_READINGS)})),
days AS MATERIALIZED (FROM turns, LATERAL ({daily_stats(_STATE_AFTER_RUN)})),
reports AS MATERIALIZED (FROM turns, LATERAL ({report(verdicts(labelled_readings_sql(_STATE_AFTER_RUN)))})),
days_before AS (SELECT * REPLACE (position + 1 AS position) FROM days),
changed AS (
    SELECT DISTINCT position, location_id, parameter_name, measure_date
    FROM ((FROM days EXCEPT FROM days_before) UNION ALL (FROM days_before EXCEPT FROM days))
),
latest AS (
    SELECT turns.position, arg_max(run_id, (ledger.fetched_at, run_id)) AS run_id
    FROM ledger LEFT JOIN runs USING (run_id) LEFT JOIN load_runs USING (run_id) CROSS JOIN turns
    WHERE if(runs.position <= turns.position, ledger.status, load_runs.status) = 'success'
    GROUP BY ALL
),
figures AS (
    SELECT run_id, position, status, rows_loaded,
           (SELECT count(*) FROM states SEMI JOIN dim_sensor USING (sensor_id)
            WHERE position = runs.position) AS fact_count,
           (SELECT count(*) FROM days WHERE position = runs.position) AS daily_rows,
           (SELECT count(*) FROM changed WHERE position = runs.position) AS daily_changed,
           (SELECT coalesce(sum(avg_value), 0) FROM days
            WHERE position = runs.position)::DECIMAL(22,6) AS daily_avg_sum,
           (SELECT coalesce(sum(no_of_exceedances), 0) FROM reports
            WHERE position = runs.position)::BIGINT AS exceedances,
           (SELECT count(*) FROM states SEMI JOIN latest USING (position, run_id)
            WHERE position = runs.position AND value < 0) AS negative_values
    FROM runs JOIN ledger USING (run_id)
),
checked AS (
    SELECT *, list_sum([
        {", ".join(f"(NOT EXISTS (FROM {dimension}))::INT" for dimension in _DIMENSIONS)},
        (position NOT IN (SELECT position FROM states))::INT,
        (negative_values > 0)::INT
    ])::INT AS failed_checks
    FROM figures
)
SELECT *, CASE
    WHEN status = 'error' THEN 'load_failed' WHEN failed_checks > 0 THEN 'checks_failed' ELSE 'ok'
END AS outcome
FROM checked
"""
