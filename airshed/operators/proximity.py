"""Spatial linking of nearby points on the globe, without all-pairs comparison in dense areas.

Points are bucketed into a grid of cubes whose diagonal is the linking distance, so all points in a
cube are linked and one edge per point is enough. Two neighbouring cubes then need only one edge,
found by a coarse-to-fine search: a pair of bounding boxes is linked if their sample points are
within range, pruned if their bounds are too far apart, and otherwise split into smaller boxes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    shiftright,
    sin,
    struct,
)

from airshed.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Each split halves a box twice along every axis. At maximum depth, a box is nanometres wide.
_BITS_PER_SPLIT = 2
_SPLITS = 20


def _with_cartesian_coordinates(
    points: DataFrame, keys: Sequence[str], chord_km: float
) -> DataFrame:
    """Convert to 3D coordinates, which need no special handling of the poles or the date line."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    min_cell_size = (
        chord_km / math.sqrt(3) * (1 - 1e-9) / (1 << _BITS_PER_SPLIT * _SPLITS)
    )
    return points.select(
        *keys,
        "vertex",
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    ).withColumn(
        "spot",
        struct(*(floor(col(axis) / min_cell_size).alias(axis) for axis in _AXES)),
    )


def _ancestor_cell(
    cell: Column, levels: int, offset: Sequence[int] = (0, 0, 0)
) -> Column:
    """Return the ancestor ``levels`` splits above ``cell``, after shifting it by ``offset``."""
    return struct(
        *(
            shiftright(cell[axis] + delta, _BITS_PER_SPLIT * levels).alias(axis)
            for axis, delta in zip(_AXES, offset)
        )
    )


def _build_bounding_boxes(
    points: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Return the bounding box and one sample point of each non-empty cell after ``depth`` splits.

    At maximum depth every distinct position gets its own box, so no pair stays unresolved.
    """
    cell = _ancestor_cell(col("spot"), _SPLITS - depth).alias("cell")
    return (
        points.groupBy(*keys, cell, *(_AXES if depth == _SPLITS else ()))
        .agg(
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(struct("vertex", *_AXES)).alias("sample"),
        )
        .select(*keys, struct("cell", "low", "high", "sample").alias("box"))
    )


def _is_within_distance(deltas: Sequence[Column], chord_km: float) -> Column:
    return reduce(add, (delta * delta for delta in deltas)) <= chord_km * chord_km


def _boxes_within_distance(chord_km: float) -> Column:
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    ]
    return _is_within_distance(gaps, chord_km)


def _samples_within_distance(chord_km: float) -> Column:
    return _is_within_distance(
        [col(f"a.sample.{axis}") - col(f"b.sample.{axis}") for axis in _AXES], chord_km
    )


def _key_by_parent(boxes: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    parent = _ancestor_cell(col("box.cell"), 1)
    return boxes.select(*keys, parent.alias("parent"), col("box").alias(side))


def _find_neighbour_pairs(cubes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return candidate pairs of cubes, covering the linking range of two cubes along each axis.

    That range overlaps at most eight parent cells, which bounds the number of candidates per cube.
    """
    corners = [
        _ancestor_cell(col("box.cell"), 1, offset)
        for offset in product((-2, 2), repeat=3)
    ]
    parents = explode(array_distinct(array(*corners)))
    return (
        cubes.select(*keys, parents.alias("parent"), col("box").alias("a"))
        .join(_key_by_parent(cubes, keys, "b"), [*keys, "parent"])
        .filter(col("a.cell") < col("b.cell"))
        .select(*keys, array("a.cell", "b.cell").alias("cubes"), "a", "b")
    )


def _expand_to_child_pairs(
    pairs: DataFrame, boxes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for side in ("a", "b"):
        pairs = (
            pairs.withColumn("parent", col(f"{side}.cell"))
            .drop(side)
            .join(_key_by_parent(boxes, keys, side), [*keys, "parent"])
        )
    return pairs.drop("parent")


def link_nearby(
    points: DataFrame, keys: Sequence[str], distance_km: float
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as linking all nearby pairs.

    ``points`` has ``vertex``, ``latitude`` and ``longitude``. Two points are nearby if they have
    the same ``keys`` and their great-circle distance is at most ``distance_km``.
    """
    if distance_km < 0.01:
        raise ValueError("The linking distance must be at least ten metres.")
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    points = materialize(_with_cartesian_coordinates(points, keys, chord_km))
    cubes = materialize(_build_bounding_boxes(points, keys, depth=0))

    representatives = cubes.select(
        *keys, "box.cell", col("box.sample.vertex").alias("b")
    )
    edges = (
        points.withColumn("cell", _ancestor_cell(col("spot"), _SPLITS))
        .join(representatives, [*keys, "cell"])
        .select(col("vertex").alias("a"), "b")
    )

    pairs = _find_neighbour_pairs(cubes, keys)
    for depth in count(1):
        pairs = materialize(pairs.filter(_boxes_within_distance(chord_km)))
        linked = pairs.filter(_samples_within_distance(chord_km))
        edges = edges.union(linked.select("a.sample.vertex", "b.sample.vertex"))
        unresolved = pairs.join(
            linked.select(*keys, "cubes"), [*keys, "cubes"], "left_anti"
        )
        if unresolved.isEmpty():
            return edges
        pairs = _expand_to_child_pairs(
            unresolved, _build_bounding_boxes(points, keys, depth), keys
        )
