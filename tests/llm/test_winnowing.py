"""Tests for winnowing fingerprints against a pure-Python rolling hash reference."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from airshed.llm import winnowing
from airshed.llm.winnowing import BASE, MODULUS, WINDOW, K, fingerprint
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, numbered, random_text


def reference_winnow(tokens: list[str], k: int, window: int) -> list[tuple[int, int]]:
    if not tokens:
        return []
    digests = (xxhash.xxh64_digest(token.encode(), seed=42) for token in tokens)
    token_hashes = [int.from_bytes(digest, signed=True) % MODULUS for digest in digests]
    token_hashes += [0] * (k - len(token_hashes))
    kgram_hashes, rolling_hash = [], 0
    for i, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rolling_hash * BASE
            + token_hash
            - (token_hashes[i - k] * BASE**k if i >= k else 0)
        ) % MODULUS
        kgram_hashes += [rolling_hash] * (i >= k - 1)
    selected_positions = {
        min(
            range(start, min(start + window, len(kgram_hashes))),
            key=lambda i: (kgram_hashes[i], -i),
        )
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    }
    return [(i, kgram_hashes[i]) for i in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(K, WINDOW), (1, 3), (6, 1)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, k, window):
    rng = random.Random(9)
    texts = [
        random_text(rng, n, vocab_size) for n in range(30) for vocab_size in (1, 2, 500)
    ]
    texts.append(random_text(rng, 60_000))
    actual = collect_by_doc_id(
        winnowing.with_fingerprint(numbered(spark, texts), k, window), "fingerprint"
    )
    assert actual == {
        n: reference_winnow(text.split(), k, window) for n, text in enumerate(texts)
    }


def test_detects_long_shared_passages_and_ignores_short_ones(spark):
    rng = random.Random(10)
    rows = []
    for n in range(200):
        passage = random_text(rng, K + WINDOW - 1 if n % 2 else K - 1)
        padding_a, padding_b = (
            " ".join(f"{prefix}{i}" for i in range(20 + n)) for prefix in "xy"
        )
        rows.append(
            (
                n,
                f"{padding_a} {passage} {padding_a}",
                f"y {padding_b} {passage} {padding_b}",
            )
        )
    pairs = spark.createDataFrame(rows, "doc_id bigint, a string, b string")
    shared = winnowing.shared_positions(fingerprint("a"), fingerprint("b"))
    for n, positions in collect_by_doc_id(
        pairs.withColumn("shared", shared), "shared"
    ).items():
        assert bool(positions) == bool(n % 2)
        assert all(20 + n <= position < 20 + n + WINDOW for position in positions)


def test_similarity_ignores_case_and_punctuation(spark):
    text = random_text(random.Random(11), 400)
    other_text = random_text(random.Random(12), 400)
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (None, "?!"),
        (text, other_text),
        (text, None),
    ]
    rows = [
        (n, *pair) for n, pair in enumerate([*pairs, (text, f"{text} {other_text}")])
    ]
    result = spark.createDataFrame(
        rows, "doc_id bigint, a string, b string"
    ).withColumn("likeness", winnowing.likeness(fingerprint("a"), fingerprint("b")))
    assert collect_by_doc_id(result, "likeness") == {
        0: 1,
        1: 1,
        2: 0,
        3: 0,
        4: pytest.approx(0.5, abs=0.1),
    }


def test_preserves_columns_and_is_deterministic_on_edge_cases(spark):
    docs = corpus.with_colliding_columns(
        corpus.make_docs_df(
            spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS * 2]
        )
    )
    result = winnowing.with_fingerprint(docs)
    assert result.columns == [*docs.columns, "fingerprint"]
    formatted = result.select(
        "text", winnowing.format_fingerprint(col("fingerprint"))
    ).collect()
    assert len(formatted) == 2 * len(set(formatted)) == 2 * len(corpus.EDGE_CASE_TEXTS)
    assert dict(formatted)[None] == dict(formatted)[""] == ""
    assert winnowing.with_fingerprint(docs.limit(0)).collect() == []
