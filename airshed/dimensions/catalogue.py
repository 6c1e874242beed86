"""Convert the source API's catalogue of locations and sensors into dimension updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    posexplode,
    try_variant_get,
    when,
)

from airshed.functions.json_values import is_single_json_object, with_envelope
from airshed.ingestion.requests import PAGE_LIMIT
from airshed.ingestion.responses import RESULTS_PATH
from airshed.tables import LOCATION_UPDATES, SENSOR_UPDATES, STAGING, Table

PAGES = Table(
    STAGING,
    "catalogue_pages",
    {"page": "bigint", "body": "string", "error": "string"},
    key=("page",),
    optional=("body", "error"),
)

# Fields read from each catalogue entry. A field that cannot be cast to its type becomes null,
# and dimension validation then rejects the entry.
ENTRIES_SCHEMA = """array<struct<
    id: string,
    name: string,
    timezone: string,
    country: struct<code: string>,
    coordinates: struct<latitude: decimal(9,4), longitude: decimal(9,4)>,
    sensors: array<struct<id: string, parameter: struct<name: string, units: string>>>
>>"""

# update_id is page * stride + position within the page, so later entries take precedence.
_PAGE_ID_STRIDE = 1 << 20


def build_page_requests(
    spark: SparkSession, base_url: str, first_page: int, last_page: int
) -> DataFrame:
    """Build one request per catalogue page from ``first_page`` to ``last_page``, inclusive."""
    url_prefix = lit(f"{base_url.rstrip('/')}/locations?limit={PAGE_LIMIT}&page=")
    return spark.range(first_page, last_page + 1).select(
        col("id").alias("page"), concat(url_prefix, "id").alias("source_url")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's parsed ``entries``, or a ``reason`` if fetching or parsing failed."""
    envelope = col("envelope")
    failure_reason = (
        when(col("error").isNotNull(), "fetch_error")
        .when(~is_single_json_object(envelope), "not_json_object")
        .when(col("entries").isNull(), "bad_results")
    )
    return (
        with_envelope(pages)
        .withColumn("entries", try_variant_get(envelope, RESULTS_PATH, ENTRIES_SCHEMA))
        .select(*PAGES.columns, "entries", failure_reason.alias("reason"))
    )


def extract_catalogue_updates(valid_pages: DataFrame) -> dict[Table, DataFrame]:
    """Extract location and sensor updates from successfully parsed pages."""
    entries = valid_pages.select(
        "page", posexplode("entries").alias("place", "entry")
    ).select(
        (col("page") * _PAGE_ID_STRIDE + col("place")).alias("update_id"), "entry.*"
    )
    location_updates = entries.select(
        "update_id",
        col("id").alias("location_id"),
        col("name").alias("location_name"),
        "coordinates.latitude",
        "coordinates.longitude",
        col("country.code").alias("country_code"),
        "timezone",
    )
    sensor_updates = entries.withColumn("sensor", explode("sensors")).select(
        "update_id",
        col("sensor.id").alias("sensor_id"),
        col("sensor.parameter.name").alias("parameter_name"),
        col("id").alias("location_id"),
        col("sensor.parameter.units").alias("unit"),
    )
    return {LOCATION_UPDATES: location_updates, SENSOR_UPDATES: sensor_updates}
