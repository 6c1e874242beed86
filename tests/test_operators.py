"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations, groupby
from random import Random
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rand

from airshed.functions.clock import SECONDS_PER_DAY, floor_div
from airshed.functions.measures import Measure
from airshed.operators import local_time
from airshed.operators.components import with_component
from airshed.operators.ordering import (
    collapse_consecutive_runs,
    value_at,
    with_position,
    with_running_count,
)
from airshed.operators.proximity import EARTH_RADIUS_KM, link_nearby
from airshed.tables import LOCATIONS
from tests.rows import HOUR, at, make_df, location, values


@pytest.mark.parametrize("slice_size", [1, 7, 1_000])
def test_running_count_is_independent_of_slice_size(spark, slice_size):
    random = Random(slice_size)
    rows = [
        (random.choice(["a", "a", None]), t, random.randint(1, 4))
        for t in range(-40, 60)
    ]
    counted_df = with_running_count(
        spark.createDataFrame(rows, "key string, t bigint, weight int"),
        keys=["key"],
        order=["t"],
        slice_by=floor_div(col("t"), slice_size),
        weight=col("weight"),
    )

    def cumulative_weight(key, max_t) -> int:
        return sum(
            weight for row_key, t, weight in rows if row_key == key and t <= max_t
        )

    assert values(counted_df, "t", "running", "group_size") == [
        (t, cumulative_weight(key, t), cumulative_weight(key, math.inf))
        for key, t, _ in rows
    ]
    expanded = [t for key, t, weight in rows if key == "a" for _ in range(weight)]
    agg_exprs = [
        value_at(lit(position), "t") for position in (1, 30, len(expanded) + 1)
    ]
    assert tuple(counted_df.filter("key = 'a'").agg(*agg_exprs).first()) == (
        *expanded[0:30:29],
        None,
    )


def test_positions_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text_df = spark.range(0, 500, numPartitions=5).select(
        col("id").cast("string").alias("text")
    )
    actual = values(with_position(text_df, [desc("text")]), "position", "text")
    assert actual == list(
        enumerate(sorted(map(str, range(500)), reverse=True), start=1)
    )


@pytest.mark.parametrize("min_rows", [1, 3])
@pytest.mark.parametrize("slice_size", [1, 2, 9, 1_000])
def test_consecutive_runs_are_independent_of_slice_size(spark, slice_size, min_rows):
    random = Random(slice_size)
    rows = [
        (key, t, random.choice([1, 1, 1, 2, None, None]))
        for key in "ab"
        for t in range(200)
    ]
    expected = []
    for (key, content), run_rows in groupby(rows, lambda row: (row[0], row[2])):
        times = [t for _, t, _ in run_rows]
        if len(times) >= min_rows and times[0] % 5:
            expected.append((key, times[0], content, len(times)))

    runs_df = collapse_consecutive_runs(
        spark.createDataFrame(rows, "key string, t bigint, content int"),
        keys=["key"],
        order=["t"],
        content=["content"],
        slice_by=floor_div(col("t"), slice_size),
        measures={"since": Measure(F.min, "t")},
        having=col("since") % 5 != 0,
        min_rows=min_rows,
    )
    assert values(runs_df, "key", "since", "content", "rows") == expected


def reference_connected_components(vertices, edges) -> set[frozenset]:
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if component_by_vertex[a] is not component_by_vertex[b]:
            merged = component_by_vertex[a] | component_by_vertex[b]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_vertex.values()))


def test_connected_components_of_long_chain_star_and_isolated_vertices(spark):
    random = Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 500)]
    edges += [
        (random.randrange(600, 700), random.randrange(600, 700)) for _ in range(60)
    ]
    labelled_df = with_component(
        spark.range(720).toDF("vertex"),
        spark.createDataFrame(edges * 2, "a bigint, b bigint"),
    )
    vertices_by_component = defaultdict(set)
    for vertex, component in values(labelled_df):
        vertices_by_component[component].add(vertex)
    assert set(
        map(frozenset, vertices_by_component.values())
    ) == reference_connected_components(range(720), edges)


def great_circle_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def scattered(random: Random) -> list[tuple[float, float]]:
    """Generate sparse points around the equator, the antimeridian and the North Pole."""
    uniform = random.uniform
    return [
        *((uniform(-1, 1), uniform(-1, 1)) for _ in range(110)),
        *((uniform(40, 42), (uniform(179, 181) + 180) % 360 - 180) for _ in range(80)),
        *((uniform(89, 90), uniform(-180, 180)) for _ in range(60)),
    ]


def near_misses(random: Random) -> list[tuple[float, float]]:
    """Generate three dense lines of points spaced close to the 25 km distance threshold.

    The first two lines are a few metres too far apart; the last two are just within range.
    """
    return [
        (lat, random.uniform(0, 0.2)) for lat in (0, 0.2249, 0.4497) for _ in range(120)
    ]


@pytest.mark.parametrize(
    "layout, splits", [(scattered, 20), (near_misses, 20), (near_misses, 1)]
)
def test_link_nearby_matches_all_pairs_connectivity(spark, monkeypatch, layout, splits):
    monkeypatch.setattr("airshed.operators.proximity._SPLITS", splits)
    points = [
        (1_000 * day + n, day, float(lat), float(lon))
        for day in (0, 1)
        for n, (lat, lon) in enumerate(layout(Random(day)))
    ]
    reference_edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and great_circle_km(a[2:], b[2:]) <= 25
    ]
    schema = "vertex bigint, day int, latitude double, longitude double"
    edges = values(link_nearby(spark.createDataFrame(points, schema), ["day"], 25))
    vertices = [point[0] for point in points]
    assert reference_connected_components(
        vertices, edges
    ) == reference_connected_components(vertices, reference_edges)


def test_link_nearby_avoids_quadratic_edge_count_in_dense_area(spark):
    dense_points_df = spark.range(20_000).select(
        col("id").alias("vertex"),
        (rand(1) * 0.3).alias("latitude"),
        (rand(2) * 0.3).alias("longitude"),
    )
    assert link_nearby(dense_points_df, [], 25).count() < 25_000


def test_local_time_matches_zoneinfo_over_full_year_and_outside_offset_table(spark):
    zones = [
        "Europe/Tallinn",
        "America/St_Johns",
        "Australia/Lord_Howe",
        "Africa/Casablanca",
    ]
    timestamps = [at("2024-01-01 00:40") + n * 5 * HOUR for n in range(1_760)]
    timestamps += [at("1990-07-01 22:10"), at("2040-01-01 22:10")]
    rows = [(zone, ts) for zone in zones[:3] for ts in timestamps]
    rows += [(zones[3], ts) for ts in timestamps[:-1]]
    localised_df = local_time.localise_fact(
        spark.createDataFrame(rows, "location_id string, period_from timestamp"),
        make_df(spark, LOCATIONS, [location(zone, zone) for zone in zones]),
    )
    expected_times = [
        (zone, ts, ts.astimezone(ZoneInfo(zone))) for zone, ts in sorted(rows)
    ]
    assert values(
        localised_df, "location_id", "period_from", "local_date", "local_hour"
    ) == [
        (zone, ts, local_ts.date(), local_ts.hour)
        for zone, ts, local_ts in expected_times
    ]


def test_no_utc_offset_changes_and_reverts_within_one_offset_table_week():
    days = range(7 * local_time.FIRST_WEEK, 7 * local_time.LAST_WEEK + 8)
    midnights = [
        datetime.fromtimestamp(day * SECONDS_PER_DAY, timezone.utc) for day in days
    ]
    for zone in map(ZoneInfo, available_timezones()):
        offsets = [midnight.astimezone(zone).utcoffset() for midnight in midnights]
        for week_start in range(0, len(offsets) - 7, 7):
            week_offsets = offsets[week_start : week_start + 8]
            assert week_offsets[0] != week_offsets[-1] or len(set(week_offsets)) == 1, (
                zone,
                midnights[week_start],
            )
