"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). The graph shrinks by a constant factor per iteration, so even a chain of a million vertices
needs only about twenty iterations, and no vertex's adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from airshed.sources.scratch import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the smallest hash among itself and its neighbours."""
    endpoints = array("a", "b")
    return (
        edges.withColumn("vertex", explode(endpoints))
        .withColumn("near", explode(endpoints))
        .groupBy("vertex")
        .agg(min_by("near", xxhash64(lit(seed), "near")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.select(col("vertex").alias(endpoint), "leader")
        edges = (
            edges.join(endpoint_leaders, endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _deduplicate_edges(edges)


def with_component(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, a label two rows share if and only if their ``vertex`` is connected.

    ``edges`` is undirected, with endpoint columns ``a`` and ``b``.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    # Propagate labels back from the smallest graph, so each join is only as large as its
    # iteration. A leader belongs to its own component, so distinct components never share a label.
    labelled = None
    for leaders in reversed(
        [vertices.withColumn("leader", col("vertex")), *leader_mappings]
    ):
        if labelled is not None:
            roots = labelled.select(
                col("vertex").alias("leader"), col("leader").alias("_top")
            )
            leaders = leaders.join(roots, "leader", "left").withColumn(
                "leader", coalesce("_top", "leader")
            )
        labelled = leaders
    return labelled.select(*vertices.columns, col("leader").alias("component"))
