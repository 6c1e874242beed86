"""Toxicity classifier: logistic regression on hashed n-grams and skip-grams with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). It
uses per-coordinate learning rates, and L1 regularization keeps most weights at exactly zero, so the
model is small enough to broadcast. FTRL processes one example at a time, so training is distributed
by parameter averaging: shards train in parallel from a shared state, and their states are averaged
after each epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from airshed.llm import arrays
from airshed.llm.workers import ship_library
from airshed.session import run_concurrently
from airshed.sources.scratch import materialize

# Word offsets for each feature type: unigram, bigram, and bigrams that skip one and two words.
_SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these lengths act as stems, so inflected forms share a feature.
_STEM_LENGTHS = (5, 7)
_PREFILTER_BITS = 22
# Critical value of the likelihood-ratio test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83

# A label and the indices of the features present in the text.
type _Example = tuple[int, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_examples`` labelled documents are used, sampled by the hash of their id. A feature
    must occur in at least ``min_toxic`` toxic examples to enter the vocabulary. ``max_features``
    caps the vocabulary size, and with it everything that is broadcast or collected. A feature has
    value 1 if it is significantly associated with one class and ``faint_value`` otherwise, so that
    thousands of ordinary words in a long text do not outweigh a rare insult. The last four fields
    are the standard FTRL hyperparameters.
    """

    max_examples: int = 50_000
    max_features: int = 1 << 18
    min_toxic: int = 2
    faint_value: float = 0.15
    shard_examples: int = 8192
    epochs: int = 4
    passes_per_epoch: int = 3
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 2.0
    l2: float = 0.0


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the document index, hash and stem hashes of each lowercased alphanumeric word."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN\pM]+"
    )
    is_word = pc.binary_length(token_parts.flatten()).to_numpy() > 0
    words = token_parts.flatten().filter(is_word)
    counts = np.bincount(
        pc.list_parent_indices(token_parts).to_numpy()[is_word],
        minlength=len(token_parts),
    )
    token_ids = encoded.indices.to_numpy()
    word_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[token_ids], counts[token_ids]
    )
    doc_indices = np.repeat(
        pc.list_parent_indices(tokens).to_numpy(), counts[token_ids]
    )
    stems = (
        pc.utf8_slice_codeunits(words, 0, stem_length) for stem_length in _STEM_LENGTHS
    )
    return doc_indices, *(
        arrays.hash_strings(form)[word_indices] for form in (words, *stems)
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and signed feature hashes of ``texts`` for each feature type."""
    doc_indices, word_hashes, *stem_hashes = _hash_words(texts)
    for hashes in stem_hashes:
        yield doc_indices, hashes.view(np.int64)
    for seed, offsets in enumerate(_SKIP_GRAM_OFFSETS, 1):
        n_grams = max(len(word_hashes) - offsets[-1], 0)
        hashes = np.full(n_grams, seed, np.uint64)
        for offset in offsets:
            hashes = arrays.mix64(hashes + word_hashes[offset:][:n_grams])
        is_within_doc = doc_indices[:n_grams] == doc_indices[offsets[-1] :]
        yield doc_indices[:n_grams][is_within_doc], hashes[is_within_doc].view(np.int64)


def _extract_distinct_features(texts: pa.Array) -> pa.ListArray:
    doc_indices, hashes = map(np.concatenate, zip(*_extract_features(texts)))
    order = np.lexsort((hashes, doc_indices))
    order = order[arrays.mark_run_starts(doc_indices[order], hashes[order])]
    offsets = np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[order])


@dataclass
class _Vocabulary:
    """Feature hashes sorted in ascending order."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes & (len(prefilter) - 1)] = True
        return prefilter

    def found_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct vocabulary indices of the features present in each text."""
        size, flat_indices = max(len(self.hashes), 1), []
        for doc_indices, hashes in _extract_features(texts):
            hits = np.flatnonzero(self._sieve[hashes & (len(self._sieve) - 1)])
            feature_ids = np.searchsorted(self.hashes, hashes[hits]) % size
            flat_indices.append(
                (doc_indices[hits] * size + feature_ids)[
                    self.hashes[feature_ids] == hashes[hits]
                ]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        doc_indices, feature_ids = np.divmod(
            flat_indices[arrays.mark_run_starts(flat_indices)], size
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_ids.astype(np.int32)
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass
class ToxicityModel:
    """Sparse linear model: sorted feature hashes, their non-zero ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.features)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        feature_ids = self._vocabulary.found_in(texts)
        weights = self.weights[feature_ids.flatten().to_numpy()]
        margins = np.bincount(
            pc.list_parent_indices(feature_ids).to_numpy(), weights, len(texts)
        )
        return pa.array(_sigmoid(margins + self.bias))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table. The row with a null feature holds the bias."""
        features = pa.array([*self.features.tolist(), None], pa.int64())
        table = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.bias)}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        weights = table["weight"].to_numpy()
        return cls(
            table["feature"].drop_null().to_numpy(), weights[:-1], float(weights[-1])
        )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute weights from the FTRL sums of adjusted (``z``) and squared (``n``) gradients."""
    soft_thresholded = z.clip(-config.l1, config.l1) - z
    return soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    config: TrainingConfig,
) -> None:
    """Update ``state`` (rows z and n) in place from one example. ``features`` must be distinct."""
    z, n = state[0][features], state[1][features]
    weights = _compute_ftrl_weights(z, n, config)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    new_n = n + gradient**2
    state[0][features] = (
        z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
    )
    state[1][features] = new_n


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    return (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )


def _build_examples(docs: DataFrame, sample: DataFrame, n_shards: int) -> DataFrame:
    """Partition the sampled texts by ``shard``. A broadcast join avoids shuffling the corpus."""
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return (
        texts.join(broadcast(sample), "doc_id")
        .select("toxic", "text", xxhash64("doc_id", "text").alias("place"))
        .withColumn("shard", pmod("place", n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .distinct()
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> _Vocabulary:
    @arrow_udf("array<bigint>")
    def hash_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_extract_distinct_features, arrays.iter_text_batches(batches))

    top_features = (
        examples.filter(col("toxic") == 1)
        .select(explode(hash_features("text")).alias("feature"))
        .groupBy("feature")
        .count()
        .filter(col("count") >= config.min_toxic)
        .orderBy(desc("count"), "feature")
        .limit(config.max_features)
    )
    return _Vocabulary(np.sort(top_features.toArrow()["feature"].to_numpy()))


def _map_reduce_shards(
    shards: list[DataFrame],
    map_fn: Callable[[list[_Example]], np.ndarray],
    reduce_fn: Callable[..., np.ndarray],
) -> np.ndarray:
    """Map each shard to a two-row array with ``map_fn``, then apply ``reduce_fn`` in one task."""

    def serialize(array: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[array.astype(np.float32).tobytes()]], ["numbers"])

    def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {
            sort_key.as_py(): (toxic.as_py(), features.values.to_numpy())
            for batch in batches
            for sort_key, toxic, features in zip(
                batch["place"], batch["toxic"], batch["features"]
            )
        }
        if examples:
            yield serialize(
                map_fn([examples[sort_key] for sort_key in sorted(examples)])
            )

    def reduce_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sort so that floating-point rounding does not depend on task completion order.
        results = sorted(
            result.as_py() for batch in batches for result in batch["numbers"]
        )
        yield serialize(
            reduce_fn([np.frombuffer(result, np.float32) for result in results], axis=0)
        )

    schema = "numbers binary"
    jobs = (
        partial(materialize, shard.coalesce(1).mapInArrow(map_shard, schema))
        for shard in shards
    )
    results = reduce(DataFrame.union, run_concurrently(shards[0].sparkSession, *jobs))
    [(serialized,)] = results.coalesce(1).mapInArrow(reduce_results, schema).collect()
    return np.frombuffer(serialized, np.float32).reshape(2, -1).astype(float)


def _compute_feature_values(
    shards: list[DataFrame], n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Return each feature's input value. The last entry is the bias, present in every example."""

    def count_features(examples: list[_Example]) -> np.ndarray:
        counts = np.zeros((2, n_features + 1))
        for label, features in examples:
            counts[label][np.append(features, -1)] += 1
        return counts

    counts = _map_reduce_shards(shards, count_features, np.sum)
    expected = np.outer(counts[:, -1] / counts[:, -1].sum(), counts.sum(axis=0))
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    is_significant = (
        2 * (counts * np.log(ratios)).sum(axis=0)[:-1] >= _CHI_SQUARED_THRESHOLD
    )
    return np.append(np.where(is_significant, 1, config.faint_value), 1)


def _run_epoch(
    shards: list[DataFrame],
    state: np.ndarray,
    values: np.ndarray,
    epoch: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the mean of the resulting states."""
    broadcast_params = shards[0].sparkSession.sparkContext.broadcast((state, values))

    def train_shard(examples: list[_Example]) -> np.ndarray:
        local_state = broadcast_params.value[0].copy()
        feature_values = broadcast_params.value[1]
        rng = np.random.default_rng(epoch)
        for _ in range(config.passes_per_epoch):
            rng.shuffle(examples)
            for label, features in examples:
                with_bias = np.append(features, -1)
                ftrl_update(
                    local_state, with_bias, feature_values[with_bias], label, config
                )
        return local_state

    mean_state = _map_reduce_shards(shards, train_shard, np.mean)
    broadcast_params.unpersist()
    return mean_state


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Other label values and null ids are ignored, conflicting labels resolve to toxic, and duplicate
    rows count once. With no training examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sample = materialize(_sample_labels(labels, config))
    n_shards = max(-(-sample.count() // config.shard_examples), 1)
    examples = materialize(_build_examples(docs, sample, n_shards))
    if examples.isEmpty():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    vocabulary = spark.sparkContext.broadcast(_select_features(examples, config))

    @arrow_udf("array<int>")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.value.found_in, arrays.iter_text_batches(batches))

    encoded = materialize(
        examples.withColumn("features", encode_features("text")).drop("text")
    )
    shards = [encoded.filter(col("shard") == shard_id) for shard_id in range(n_shards)]
    values = _compute_feature_values(shards, len(vocabulary.value.hashes), config)
    state = np.zeros((2, len(values)))
    for epoch in range(config.epochs):
        state = _run_epoch(shards, state, values, epoch, config)
    weights = _compute_ftrl_weights(*state, config) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocabulary.value.hashes[nonzero], weights[nonzero], float(weights[-1])
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed only from the full ``text``.

    Text that is null or has no words is scored from the bias alone. All rows and other columns are
    preserved, and no shuffle is required.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(broadcast_model.value.score, arrays.iter_text_batches(batches))

    return docs.withColumn("score", score(make_valid_utf8("text")))
