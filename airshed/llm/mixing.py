"""Mix sources to target weights using balanced sampling (the cube method).

A source's target determines the expected number of copies of each of its documents. The integer
part is always included. The fractional part is an inclusion probability, rounded with the cube
method of Deville and Tillé (2004). The *flight phase* applies a random walk to the probabilities
that preserves the source's expected word and document counts, until all but two are 0 or 1. The
*landing phase* rounds those two.

The flight phase runs on bounded blocks of a source, then repeats on blocks of the undecided units,
so no task processes more than one block at a time regardless of source size. Sampling does not
involve the document text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from airshed.llm.words import WORD_PATTERN, count_matches
from airshed.llm.workers import ship_library
from airshed.operators.joins import join_lookup
from airshed.operators.ordering import with_position
from airshed.sources.scratch import materialize

BLOCK_UNITS = 4096

# Balancing constraints: word and document counts. A flight leaves at most this many units undecided.
_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9

# Weights by source (0 if unlisted), or a sequence cycled over the sorted sources (nulls last).
type Weights = Mapping[str | None, float] | Sequence[float]


def _is_fractional[V: (float, np.ndarray, Column)](prob: V) -> V:
    return (prob > _TOLERANCE) & (prob < 1 - _TOLERANCE)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, row_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Round all but at most two ``probs`` to 0 or 1, preserving each expectation and both totals.

    A sampling unit consists of ``row_counts`` documents of the same size. Any three undecided units
    have a direction in the null space of the two constraints. Large units are processed first, so
    mostly small ones remain for the landing phase.
    """
    order = np.argsort(-sizes * row_counts, kind="stable")
    draws = np.random.default_rng(seed).random(len(order)).tolist()
    probs, sizes, row_counts = probs.tolist(), sizes.tolist(), row_counts.tolist()
    active: list[int] = []
    for unit, draw in zip(order.tolist(), draws):
        active = [i for i in (*active, unit) if _is_fractional(probs[i])]
        if len(active) <= _NUM_CONSTRAINTS:
            continue
        a, b, c = (sizes[i] for i in active)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        deltas = [
            (i, delta / row_counts[i]) for i, delta in zip(active, direction) if delta
        ]
        max_forward = min(((delta > 0) - probs[i]) / delta for i, delta in deltas)
        max_backward = min((probs[i] - (delta < 0)) / delta for i, delta in deltas)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, delta in deltas:
            probs[i] += step * delta
    return np.array(probs)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Round the undecided ``probs``, minimizing the error in word count, then in document count."""
    undecided = np.flatnonzero(_is_fractional(probs))

    def compute_errors(choice: tuple[int, ...]) -> tuple[float, float]:
        row_deltas = (choice - probs[undecided]) * row_counts[undecided]
        return abs(row_deltas @ sizes[undecided]), abs(row_deltas.sum())

    rounded = probs.round()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_errors)
    return rounded


def _sample_block(block: pa.Table, seed: int) -> pa.Table:
    block = block.sort_by("unit")
    probs, sizes, row_counts = (
        block[name].to_numpy() for name in ("chance", "size", "rows")
    )
    n_blocks = block["n_blocks"][0].as_py()
    block_seed = (
        int.from_bytes(block["unit"][0].as_py()) + (n_blocks << 128) + (seed << 192)
    )
    probs = run_flight_phase(probs, sizes, row_counts, block_seed)
    probs = run_landing_phase(probs, sizes, row_counts) if n_blocks == 1 else probs
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if not isinstance(weights, Mapping):
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_index]
        return with_position(sources, [source.asc_nulls_last()]).withColumn(
            "weight", weight
        )
    weight_cases = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(28,15)"))).cast("double"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (
            total_size * budget - capped_size * max_epochs
        ) / uncapped_weight
        prev_n_capped = n_capped


def _sample_copy_counts(
    units: DataFrame, sources: DataFrame, seed: int, block_units: int
) -> DataFrame:
    """Return each ``unit`` with its source's size and target and its sampled ``copies`` count."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    source_stats = sources.select(
        "origin",
        "source_size",
        "target",
        floor(rate).alias("certain"),
        (rate - floor(rate)).alias("chance"),
        ceil(col("n_units") / block_units).alias("n_blocks"),
    )

    def sample(block: pa.Table) -> pa.Table:
        return _sample_block(block, seed)

    pending = join_lookup(units, source_stats, "origin", spread_by="unit")
    decided = []
    while not decided or not pending.isEmpty():
        blocks = pending.withColumn("block", pmod(xxhash64("unit"), col("n_blocks")))
        sampled = materialize(
            blocks.groupBy("origin", "block").applyInArrow(sample, blocks.schema)
        )
        is_undecided = _is_fractional(col("chance"))
        decided.append(sampled.filter(~is_undecided))
        next_n_blocks = ceil(col("n_blocks") * _NUM_CONSTRAINTS / block_units)
        pending = sampled.filter(is_undecided).withColumn("n_blocks", next_n_blocks)
    copies = (col("certain") + F.round("chance")).cast("int")
    return reduce(DataFrame.union, decided).select(
        "unit", "size", "source_size", "target", copies.alias("copies")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    *,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` to each document.

    ``budget`` times the total word count is allocated across the sources by ``weights``. Each target
    is capped at ``max_epochs`` times the source's size, and the excess goes to the other sources. A
    source's sampled word count differs from its target by at most half its largest document. The
    result depends on the rows and the ``seed``, but not on row order or partitioning.

    A null text has size 0, and a source with no words is not sampled. A null source is treated like
    any other. Rows with the same ``source``, ``doc_id`` and ``text`` are all counted, and are
    sampled as one unit. All rows and all other columns are preserved.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget, max_epochs, seed) < 0
        or block_units < 2 * _NUM_CONSTRAINTS
    ):
        raise ValueError(
            "A mix needs weights, no negative amounts, and blocks of four at least."
        )
    ship_library(docs.sparkSession)
    key_json = to_json(struct("source", "doc_id", xxhash64("text").alias("text")))
    unit_key = unhex(md5(key_json)).alias("unit")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    units = materialize(
        docs.groupBy(
            unit_key, source_key, count_matches("text", WORD_PATTERN).alias("size")
        ).agg(count("*").alias("rows"))
    )
    sources = units.groupBy("origin").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        count("*").alias("n_units"),
    )
    sources = _with_targets(
        materialize(_with_source_weights(sources, weights)), budget, max_epochs
    )
    plan = _sample_copy_counts(units, sources, seed, block_units)
    row = reduce(
        lambda acc, name: acc.withField(name, plan[name]), plan.columns[1:], col("row")
    )
    planned = docs.select(struct("*").alias("row"), unit_key).join(plan, "unit")
    return planned.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` specifies."""
    wrapped = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    planned = plan_mix(wrapped, weights, budget, max_epochs, seed=seed)
    return planned.select(inline(array_repeat("original", col("copies"))))
