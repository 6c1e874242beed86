"""Tests for the toxicity classifier's FTRL update rule and accuracy on held-out documents."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    ftrl_update,
    train_toxicity,
    with_toxicity,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, make_docs_df, numbered, random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(17)
    config = TrainingConfig(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    values = np.array([1, 1, 0.5, 0.5, 2, 0.1])
    for _ in range(200):
        features = rng.sample(range(6), 3)
        label = int(0 in features)
        weights = dict.fromkeys(features, 0.0)
        for i in features:
            if abs(z[i]) > config.l1:
                denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
                weights[i] = -(z[i] - math.copysign(config.l1, z[i])) / denominator
        error = (
            1 / (1 + math.exp(-sum(weights[i] * values[i] for i in features))) - label
        )
        for i in features:
            gradient = error * values[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * weights[i]
            n[i] += gradient**2
        ftrl_update(state, np.array(features), values[features], label, config)
    np.testing.assert_allclose(state, [z, n])


def test_learns_skip_gram_pattern_with_sparse_model(spark, tmp_path):
    rng = random.Random(18)

    # Synthetic data: both classes contain both words, so only word order determines the label.
    def make_text(is_toxic: int) -> str:
        first, last = ("you", "gronk") if is_toxic else ("gronk", "you")
        return f"{random_text(rng, 15)} {first} {random_text(rng, 1)} {last}! {random_text(rng, 15)}"

    true_labels = [int(n % 4 == 0) for n in range(900)]
    docs = numbered(spark, map(make_text, true_labels))
    labels = spark.createDataFrame(enumerate(true_labels[:700]), LABELS_SCHEMA)
    config = TrainingConfig(max_examples=600, shard_examples=200)
    model = train_toxicity(docs, labels, config)
    scores = collect_by_doc_id(with_toxicity(docs, model), "score")
    assert [int(scores[n] >= 0.5) for n in range(700, 900)] == true_labels[700:]
    assert len(model.weights) < 100

    retrained = train_toxicity(
        docs.repartition(5).union(docs), labels.repartition(3), config
    )
    retrained.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    sample_texts = pa.array([make_text(1), make_text(0), ""])
    assert loaded.score(sample_texts) == model.score(sample_texts)


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pydict()
    actual = collect_by_doc_id(
        queries.toxicity_scores(spark, large_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    outcomes = [
        (label, actual[n][2])
        for n, label in zip(labels["doc_id"], labels["toxic"])
        if actual[n][0]
    ]
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0))
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((0, 1))


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "one", None), (3, "one")]
    labels = [(n, n % 2) for n in range(20)] + [(None, 1), (2, None), (4, 1), (5, 7)]
    docs = corpus.with_colliding_columns(make_docs_df(spark, rows))
    result = with_toxicity(
        docs, train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    scored = result["text", "score"].collect()
    assert len(scored) == len(rows) and result.columns == docs.columns
    assert dict(scored)[None] == dict(scored)[""]
    assert all(0 <= score <= 1 for _, score in scored)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_scores_are_one_half_without_training_examples(spark, texts):
    docs = numbered(spark, texts)
    model = train_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_by_doc_id(with_toxicity(docs, model), "score") == dict.fromkeys(
        range(len(texts)), 0.5
    )
