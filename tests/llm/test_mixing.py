"""Tests for source mixing: target sizes against exact fractions, and cube method balance."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from airshed.llm import queries
from airshed.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from airshed.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, make_docs_df, random_text


def compute_exact_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }
    return capped


def assert_balanced(plan_rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row["size"] == len(corpus.split_words(row.text)) and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in rows
        )
        sampled_words = sum(row["size"] * row.copies for row in rows)
        assert (
            abs(sampled_words - target) <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        expected_docs = len(rows) * target / (sizes[source] or 1)
        assert abs(sum(row.copies for row in rows) - expected_docs) <= 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(3)
    probabilities = rng.random(12)
    sizes = rng.integers(0, 4, 12) * 50
    row_counts = rng.integers(1, 3, 12)
    samples = np.array(
        [
            run_flight_phase(probabilities, sizes, row_counts, seed)
            for seed in range(4000)
        ]
    )
    np.testing.assert_allclose(samples @ row_counts, probabilities @ row_counts)
    np.testing.assert_allclose(
        samples @ (sizes * row_counts), probabilities @ (sizes * row_counts)
    )
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.03)
    assert (np.abs(samples - samples.round()) > 1e-9).sum(axis=1).max() <= 2


def test_landing_phase_minimizes_word_count_error():
    selection = run_landing_phase(
        np.array([1.0, 0.4, 0.3, 0.0]), np.array([9, 100, 50, 9]), np.ones(4)
    )
    assert selection.tolist() == [1, 0, 1, 0]


def test_skewed_source_is_balanced_across_blocks_and_deterministic(spark, configure):
    rng = random.Random(19)
    sources = rng.choices(
        ["hot", "a", "B", "é", "", None, "😀", "ﬁ"], [9, 3, 1, 2, 1, 2, 1, 4], k=700
    )
    rows = [
        (doc_id, random_text(rng, int(rng.expovariate(0.02))), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_docs_df(
        spark, [*rows, (700, None, "silent"), (701, random_text(rng, 20_000), "a")]
    )
    plan_df = plan_mix(docs, (3, 1, 2), 1.5, 2, block_units=16)
    assert_balanced(plan_df.collect())
    configure({MAX_BROADCAST_BYTES_CONF: "0"})
    rerun_df = plan_mix(docs.repartition(7), (3, 1, 2), 1.5, 2, block_units=16)
    assert collect_by_doc_id(rerun_df, "copies") == collect_by_doc_id(plan_df, "copies")


def test_sample_corpus_is_balanced(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    plan_rows = queries.source_mix(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(plan_rows) == docs.count()
    assert all(row.taken == row["size"] * row.copies for row in plan_rows)
    assert_balanced(plan_rows)


def test_upsampling_duplicates_entire_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "d e f g h", "unnamed"),
    ]
    docs = corpus.with_colliding_columns(make_docs_df(spark, rows))
    mixed_df = mix_sources(docs, {"x": 4, None: 1})
    weighted_rows = [row for row in docs.collect() if row.source != "unnamed"]
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(weighted_rows * 2)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_docs_df(spark, []), (1,)).collect() == []
