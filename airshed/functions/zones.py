"""Validation of time zone names."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import expr


@cache
def _quoted_zone_names() -> str:
    names = sorted(available_timezones())
    if not names:
        raise RuntimeError(
            "No IANA time zone database was found; install the tzdata package."
        )
    return ", ".join(f"'{name}'" for name in names)


def is_known_zone(column: str = "timezone") -> Column:
    """Check whether the column exactly matches an IANA time zone name that Spark supports.

    Spark alone would also accept offsets and abbreviations such as ``+02:00`` and ``PST``.
    """
    return expr(
        f"`{column}` IN ({_quoted_zone_names()}) "
        f"AND try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, `{column}`) IS NOT NULL"
    )
