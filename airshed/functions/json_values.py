"""Strict JSON parsing. Invalid input yields null instead of raising an error."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    ltrim,
    regexp_replace,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from airshed.functions.clock import add_hours

# The sentinel is random so that a payload cannot spoof the end of the envelope.
_END_MARKER = uuid4().hex

_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)\z"
)
_INEXACT_NUMBER_PATTERN = r":\s*+-?(?:[\d.]{38}|[\d.]++[eE])"
_HUGE_EXPONENT_PATTERN = r":\s*+-?[\d.]++[eE][+-]?0*+\d{5}"
# The last period of a day may end at 24:00.
_END_OF_DAY_PATTERN = r"T24(?=[0:.,]+[Z+-])"


def with_envelope(rows: DataFrame) -> DataFrame:
    """Add ``envelope``, a variant array of the parsed ``body`` (``$[0]``) and an end marker.

    Spark stops parsing after the first JSON value. Wrapping it in an array exposes trailing text.

    For duplicate keys, the last value is used. Spark only supports this through a config option,
    so this function enables it on the session of ``rows`` as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_object = ltrim("body", lit(" \t\r\n")).startswith("{")
    parsed = try_parse_json(concat(lit("["), "body", lit(f',"{_END_MARKER}"]')))
    return rows.withColumn("envelope", when(is_object, parsed))


def is_single_json_object(envelope: Column) -> Column:
    """Check whether the envelope's body is a single JSON object with no trailing content."""
    return try_variant_get(envelope, "$[1]", "string").eqNullSafe(_END_MARKER)


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL NULL nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def has_inexact_numbers(text: Column) -> Column:
    """Check whether JSON text may contain numbers that a variant would round to a double.

    These are numbers with an exponent or very many digits. Text containing an exponent of five or
    more digits is excluded, since expanding such a number could take minutes.
    """
    return text.rlike(_INEXACT_NUMBER_PATTERN) & ~text.rlike(_HUGE_EXPONENT_PATTERN)


def as_number(value: Column, decimal_type: str) -> Column:
    """Cast a JSON number to ``decimal_type`` from its digits, rounding half away from zero."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        value.try_cast(decimal_type),
    )


def as_boolean(value: Column) -> Column:
    """Cast a JSON ``true`` or ``false`` to a boolean. Any other value yields null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _parse_iso_timestamp(text: Column) -> Column:
    normalized = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.${fraction}0${zone}"
    )
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds)
        .try_cast("timestamp")
    )


def as_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Naive timestamps yield null."""
    start_of_day = _parse_iso_timestamp(
        regexp_replace(text, _END_OF_DAY_PATTERN, "T00")
    )
    return coalesce(_parse_iso_timestamp(text), add_hours(start_of_day, 24))
