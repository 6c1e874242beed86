"""The main report: exceedances of hourly, daily and annual limits per location and year.

All three averaging periods are computed in one scan. Readings are first pre-aggregated to a sum
and count per series, day and ``exceeded_limit``, the highest hourly limit that a value exceeds.
Only these aggregates are shuffled or joined to rules. They can be added, subtracted and persisted.

Each step is a Spark SQL template with named inputs. The functions below run them on DataFrames,
and ``build_report_sql`` chains the same templates as CTEs to define the warehouse view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.operators.joins import broadcast_if_small
from airshed.operators.series import SERIES, with_series

_RULES_SQL = """
SELECT DISTINCT parameter_name, averaging_period, limit_value, allowed_exceedances_per_year
FROM {limits}
WHERE averaging_period IN ('1_hour', '24_hours', '1_year')
"""

_WITH_DAY_SQL = """
SELECT * EXCEPT (period_from),
       date_from_unix_date(int(floor(unix_seconds(period_from) / 86400))) AS day
FROM {measured}
"""

# Collect the few distinct hourly limits of all pollutants into one sorted array (``ladder``) to
# look up a value's highest exceeded limit without a join. Appending the value and sorting, instead
# of using a lambda, keeps the scan in whole-stage codegen.
_EXCEEDED_LIMIT_SQL = """
SELECT * EXCEPT (ladder),
       CASE WHEN value > get(ladder, 0) THEN
           get(ladder, int(array_position(sort_array(array_append(ladder, value)), value)) - 2)
       END AS exceeded_limit
FROM (
    SELECT *, (
        SELECT sort_array(collect_set(CAST(limit_value AS decimal(12,6))))
        FROM {limits}
        WHERE averaging_period = '1_hour'
    ) AS ladder
    FROM {dated}
)
"""

_AGGREGATES_SQL = """
SELECT * EXCEPT (value), sum(value) AS total, count(value) AS n FROM {marked} GROUP BY ALL
"""

_JOIN_RULES_SQL = "SELECT * FROM {tallies} JOIN {rules} USING (parameter_name)"

# Compare means as ``total > limit * n`` to avoid rounding errors.
_COUNTS_SQL = """
SELECT * EXCEPT (day, total, n, n_above),
       year(day) AS year,
       CASE averaging_period
           WHEN '1_hour' THEN sum(n_above)
           WHEN '24_hours' THEN count_if(total > limit_value * n)
           WHEN '1_year' THEN if(sum(total) > limit_value * sum(n), 1, 0)
       END AS no_of_exceedances
FROM (
    SELECT * EXCEPT (exceeded_limit, total, n),
           sum(if(exceeded_limit >= limit_value, n, 0)) AS n_above,
           sum(total) AS total,
           sum(n) AS n
    FROM {ruled}
    GROUP BY ALL
)
GROUP BY ALL
"""

_VERDICTS_SQL = """
SELECT location_id, parameter_name, year, averaging_period, limit_value,
       allowed_exceedances_per_year, no_of_exceedances,
       CASE
           WHEN no_of_exceedances <= coalesce(allowed_exceedances_per_year, 0) THEN 'within_limits'
           WHEN allowed_exceedances_per_year IS NULL THEN 'annual_mean_exceeded'
           ELSE 'too_many_exceedances'
       END AS result
FROM {counts}
"""

_REPORT_SQL = """
SELECT location_id, location_name, parameter_name, display_name AS parameter_display_name,
       default_unit AS unit, limit_value, averaging_period, year, no_of_exceedances,
       allowed_exceedances_per_year, result
FROM {verdicts}
JOIN {locations} USING (location_id)
JOIN {parameters} USING (parameter_name)
"""


def _run_sql(statement: str, **inputs: DataFrame) -> DataFrame:
    return next(iter(inputs.values())).sparkSession.sql(statement, **inputs)


def with_exceeded_limit(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the highest hourly limit, across all pollutants, that ``value`` strictly exceeds."""
    return _run_sql(_EXCEEDED_LIMIT_SQL, dated=df, limits=limits)


def aggregate_values(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Sum and count ``value`` by ``exceeded_limit`` and all other columns, including ``day``."""
    return _run_sql(_AGGREGATES_SQL, marked=with_exceeded_limit(df, limits))


def aggregate_fact_daily(fact: DataFrame, limits: DataFrame) -> DataFrame:
    """Aggregate the fact table per series and UTC day, including flagged and negative values."""
    return aggregate_values(
        _run_sql(_WITH_DAY_SQL, measured=fact.select(*SERIES, "period_from", "value")),
        limits,
    )


def aggregate_readings_daily(
    readings: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Aggregate staged readings per sensor and UTC day, then join sensors to add the series key."""
    readings_with_day = _run_sql(
        _WITH_DAY_SQL, measured=readings.select("sensor_id", "period_from", "value")
    )
    return with_series(aggregate_values(readings_with_day, limits), sensors).drop(
        "sensor_id"
    )


def count_exceedances(aggregates_with_rules: DataFrame) -> DataFrame:
    """Count exceedances per year from daily aggregates joined to their rules.

    ``no_of_exceedances`` counts values strictly above the limit: readings for an hourly rule,
    daily means for a daily rule, and the year's mean of readings for an annual rule.
    """
    return _run_sql(_COUNTS_SQL, ruled=aggregates_with_rules)


def join_rules(aggregates: DataFrame, limits: DataFrame) -> DataFrame:
    """Join each aggregate to every distinct hourly, daily or annual rule for its pollutant."""
    rules = broadcast_if_small(_run_sql(_RULES_SQL, limits=limits))
    return _run_sql(_JOIN_RULES_SQL, tallies=aggregates, rules=rules)


def evaluate_compliance(aggregates: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the exceedance count and verdict per series, year and distinct rule."""
    return _run_sql(
        _VERDICTS_SQL, counts=count_exceedances(join_rules(aggregates, limits))
    )


def verdicts(readings: DataFrame, sensors: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the exceedance count and verdict per series, distinct rule and UTC year with data."""
    return evaluate_compliance(
        aggregate_readings_daily(readings, sensors, limits), limits
    )


def build_report(
    verdicts_df: DataFrame, locations: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Enrich verdicts with display names, dropping unknown locations and pollutants."""
    return _run_sql(
        _REPORT_SQL, verdicts=verdicts_df, locations=locations, parameters=parameters
    )


def build_report_sql(fact: str, limits: str, locations: str, parameters: str) -> str:
    """Build the report as a single SQL statement over the given catalog tables."""
    ctes = {
        "rules": _RULES_SQL,
        "measured": "SELECT location_id, parameter_name, period_from, value FROM {fact}",
        "dated": _WITH_DAY_SQL,
        "marked": _EXCEEDED_LIMIT_SQL,
        "tallies": _AGGREGATES_SQL,
        "ruled": _JOIN_RULES_SQL,
        "counts": _COUNTS_SQL,
        "verdicts": _VERDICTS_SQL,
    }
    cte_sql = ", ".join(f"{name} AS ({statement})" for name, statement in ctes.items())
    return f"WITH {cte_sql} {_REPORT_SQL}".format(
        fact=fact,
        limits=limits,
        locations=locations,
        parameters=parameters,
        **{name: name for name in ctes},
    )
