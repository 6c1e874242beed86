"""The materialized compliance report, refreshed incrementally without rescanning the history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.compliance.exceedances import aggregate_fact_daily, evaluate_compliance
from airshed.compliance.rules import ALLOWANCE, RULE_COLUMNS, VERDICT_KEY
from airshed.functions.means import CONCENTRATION_TYPE
from airshed.operators.series import SERIES
from airshed.sources.warehouse import Warehouse, get_week_partitions_between
from airshed.tables import FACT, LIMITS, MART, Table

DAILY_COUNTS = Table(
    MART,
    "day_tallies",
    {
        **FACT.types_of(*SERIES),
        "day": "date",
        "exceeded_limit": CONCENTRATION_TYPE,
        "total": "decimal(22,6)",
        "n": "bigint",
    },
    key=(*SERIES, "day", "exceeded_limit"),
    optional=("exceeded_limit", "total"),
    weekly_by="day",
)

EXCEEDANCE_REPORT = Table(
    MART,
    "limit_exceedances",
    {
        **FACT.types_of(*SERIES),
        "year": "int",
        **LIMITS.types_of(*RULE_COLUMNS),
        "no_of_exceedances": "bigint",
        "result": "string",
    },
    key=tuple(VERDICT_KEY),
    optional=(ALLOWANCE,),
)


def rebuild_report(warehouse: Warehouse) -> None:
    """Rebuild the daily counts and report from the full fact table. Required after rule changes."""
    limits = warehouse.read(LIMITS)
    warehouse.overwrite(
        DAILY_COUNTS, aggregate_fact_daily(warehouse.read(FACT), limits)
    )
    warehouse.overwrite(
        EXCEEDANCE_REPORT, evaluate_compliance(warehouse.read(DAILY_COUNTS), limits)
    )


def refresh_report(warehouse: Warehouse, weeks: Collection[date]) -> None:
    """Incrementally refresh the report for rewritten week partitions of the fact table.

    The weeks are re-aggregated and their years are re-evaluated from the daily counts, so a
    revision can also lower an exceedance count.
    """
    limits = warehouse.read(LIMITS)
    warehouse.overwrite_weeks(
        DAILY_COUNTS, aggregate_fact_daily(warehouse.read(FACT, weeks), limits), weeks
    )

    years = {
        day.year for monday in weeks for day in (monday, monday + timedelta(days=6))
    }
    partitions = {
        week
        for year in years
        for week in get_week_partitions_between(date(year, 1, 1), date(year, 12, 31))
    }
    daily_counts = warehouse.read(DAILY_COUNTS, partitions).filter(
        F.year("day").isin(years)
    )
    results = evaluate_compliance(daily_counts, limits)
    warehouse.update(
        EXCEEDANCE_REPORT,
        lambda existing: existing.filter(~col("year").isin(years)).unionByName(results),
    )
