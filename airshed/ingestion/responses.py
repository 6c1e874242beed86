"""Parse and validate API responses entirely in the JVM."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    exists,
    explode_outer,
    from_json,
    lit,
    octet_length,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from airshed.functions.json_values import (
    as_boolean,
    as_timestamp,
    as_number,
    has_inexact_numbers,
    is_single_json_object,
    is_present,
    with_envelope,
)
from airshed.ingestion.requests import PAGE_LIMIT
from airshed.operators.joins import join_lookup
from airshed.tables import READINGS, RESPONSES

RESULTS_PATH = "$[0].results"

# The subset of the API schema that is read. Variants preserve the JSON type, which distinguishes
# the string "12.5" from the number 12.5.
RESULTS_SCHEMA = """array<struct<
    value: variant,
    period: struct<
        datetimeFrom: struct<utc: string>,
        datetimeTo: struct<utc: string>,
        interval: string
    >,
    flagInfo: struct<hasFlags: variant>,
    coverage: struct<percentComplete: variant>
>>"""

_NUMBER_FIELDS = {
    "value": lambda element: element["value"],
    "percent_complete": lambda element: element["coverage"]["percentComplete"],
}
_NUMBERS_SCHEMA = """results array<struct<
    value: {value}, coverage: struct<percentComplete: {percent_complete}>
>>""".format(**READINGS.types)

# Reason code for a full page whose window cannot be split any further.
FULL_PAGE = "full_page"

_CHECKED_FIELDS = ("value", "has_flags", "percent_complete")


def _parse_reading(element: Column) -> Column:
    period = element["period"]
    value, flag, coverage = raw_fields = (
        element["value"],
        element["flagInfo"]["hasFlags"],
        element["coverage"]["percentComplete"],
    )
    return struct(
        as_timestamp(period["datetimeFrom"]["utc"]).alias("period_from"),
        as_timestamp(period["datetimeTo"]["utc"]).alias("period_to"),
        period["interval"].alias("period_interval"),
        as_number(value, READINGS.types["value"]).alias("value"),
        as_boolean(flag).alias("has_flags"),
        as_number(coverage, READINGS.types["percent_complete"]).alias(
            "percent_complete"
        ),
        *(
            is_present(field).alias(f"{name}_given")
            for name, field in zip(_CHECKED_FIELDS, raw_fields)
        ),
    )


def _reparse_as_decimals(readings: Column) -> Column:
    """Reparse numbers as decimals for the rare body that loses precision as a variant."""

    def select_decimals_for_doubles(element: Column, decimals: Column) -> Column:
        return struct(
            *(
                when(
                    schema_of_variant(get_field(element)) == "DOUBLE",
                    get_field(decimals),
                ).alias(name)
                for name, get_field in _NUMBER_FIELDS.items()
            )
        )

    def apply_decimals(reading: Column, decimals: Column) -> Column:
        result = reading
        for name in _NUMBER_FIELDS:
            result = result.withField(name, coalesce(decimals[name], reading[name]))
        return result

    elements = try_variant_get("envelope", RESULTS_PATH, RESULTS_SCHEMA)
    exact_numbers = zip_with(
        elements,
        from_json("body", _NUMBERS_SCHEMA)["results"],
        select_decimals_for_doubles,
    )
    reparsed = zip_with(readings, exact_numbers, apply_decimals)
    return coalesce(when(has_inexact_numbers(col("body")), reparsed), readings)


def _is_missing_period(reading: Column) -> Column:
    return reading["period_from"].isNull() | reading["period_to"].isNull()


def _has_unparsed_field(reading: Column) -> Column:
    parse_failures = (
        reading[f"{name}_given"] & reading[name].isNull() for name in _CHECKED_FIELDS
    )
    return reduce(or_, parse_failures)


def parse_responses(responses: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add typed ``readings`` to each response, or the ``reason`` for rejecting the whole response.

    The reason is the first match among ``fetch_error``, ``not_json_object``, ``unknown_sensor``,
    ``bad_results``, ``bad_period`` and ``bad_field``. Only rejected responses keep their body.
    Materialize the result before filtering it, or Spark parses each body again for the filter.
    """
    envelope = col("envelope")
    readings = col("readings")
    has_results = is_present(try_variant_get(envelope, RESULTS_PATH, "variant"))
    reason = (
        when(col("error").isNotNull(), "fetch_error")
        .when(~is_single_json_object(envelope), "not_json_object")
        .when(col("is_known").isNull(), "unknown_sensor")
        .when(readings.isNull() & has_results, "bad_results")
        .when(exists(readings, _is_missing_period), "bad_period")
        .when(exists(readings, _has_unparsed_field), "bad_field")
    )
    elements = try_variant_get(envelope, RESULTS_PATH, RESULTS_SCHEMA)
    known_sensors = sensors.select("sensor_id", lit(True).alias("is_known"))
    is_rejected = col("reason").isNotNull()
    return (
        with_envelope(
            join_lookup(
                responses, known_sensors, "sensor_id", "left", spread_by="response_id"
            )
        )
        .withColumn("readings", transform(elements, _parse_reading))
        .withColumn("readings", _reparse_as_decimals(readings))
        .withColumn("reason", reason)
        .withColumn("body", when(is_rejected, col("body")))
        .withColumn("readings", when(~is_rejected, readings))
        .select(*RESPONSES.columns, "reason", "readings")
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected responses with their bodies and reasons."""
    return parsed.filter(col("reason").isNotNull()).drop("readings").distinct()


def flatten(parsed: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per reading, with lineage and array index ``pos``."""
    lineage_columns = ["response_id", "run_id", "sensor_id", "fetched_at", "source_url"]
    return (
        parsed.select(*lineage_columns, posexplode("readings").alias("pos", "reading"))
        .select(*lineage_columns, "pos", "reading.*")
        .select("response_id", "pos", *READINGS.columns)
    )


def is_full_page() -> Column:
    """Return whether a parsed response is accepted but hit the page limit, so may be truncated."""
    return coalesce(array_size("readings") >= PAGE_LIMIT, lit(False))


def truncated_responses(responses: DataFrame) -> DataFrame:
    """Return possibly truncated responses (full pages), each with the window left to fetch."""
    envelope = col("envelope")
    elements = when(
        is_single_json_object(envelope),
        try_variant_get(envelope, RESULTS_PATH, "array<variant>"),
    )
    period_ends = transform(
        "elements",
        lambda element: as_timestamp(
            try_variant_get(element, "$.period.datetimeTo.utc", "string")
        ),
    )
    return (
        # Skip bodies too short for a full page: an element and its comma take at least two bytes.
        responses.filter(
            col("error").isNull() & (octet_length("body") >= 2 * PAGE_LIMIT)
        )
        .transform(with_envelope)
        # The generator blocks predicate pushdown, so each body is parsed only once.
        .withColumn("elements", explode_outer(array(elements)))
        .filter(array_size("elements") >= PAGE_LIMIT)
        .select(
            "response_id",
            "run_id",
            "sensor_id",
            array_size("elements").alias("element_count"),
            array_max(period_ends).alias("resume_from"),
            col("fetched_at").alias("resume_to"),
        )
        .distinct()
    )
