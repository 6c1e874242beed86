"""Tests for the Jaccard similarity join, using a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.jaccard import drop_near_duplicates, jaccard_join
from airshed.llm.set_filters import RankedSets
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    make_docs_df,
    numbered,
    random_text,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_jaccard(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in corpus.split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            not min_size
            or min_size * threshold.denominator < max_size * threshold.numerator
        ):
            continue
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (min_size + max_size - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                node: min_label if label == max_label else label
                for node, label in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def make_near_duplicate_corpus() -> list[str | None]:
    rng = random.Random(1)
    texts = corpus.EDGE_CASE_TEXTS * 2
    frequent_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 90)
    chain_text = random_text(rng, 200)
    texts += [frequent_text] * 40 + [
        apply_random_edits(rng, frequent_text, rng.randrange(1, 5)) for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(25))}" for _ in range(40)
    ]
    for _ in range(25):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    texts += [random_text(rng, rng.randrange(1, 30), vocabulary=3) for _ in range(80)]
    texts += [
        long_text := random_text(rng, 40_000),
        apply_random_edits(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [
        (5, "0.8", {}),
        (3, "0.9", {"chunk_bytes": 50_000, "block_documents": 7}),
        (1, "1", {"block_documents": 1}),
    ],
)
def test_links_and_components_match_brute_force(spark, width, threshold, sizes):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(numbered(spark, texts), width, float(threshold), **sizes)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force_jaccard(
        dict(enumerate(texts)), width, Fraction(threshold)
    )


def test_components_match_brute_force_when_large_groups_are_connected_first(spark):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(
        numbered(spark, texts), count_links=False, block_documents=4
    )
    expected = brute_force_jaccard(dict(enumerate(texts)), 5, Fraction(4, 5))
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_jaccard(
        dict(zip(documents["doc_id"], documents["text"])), 3, Fraction(9, 10)
    )
    assert (
        collect_by_doc_id(queries.similar_documents(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    result_df = jaccard_join(numbered(spark, texts), width=1, threshold=0.9)
    assert collect_by_doc_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(7, 10), Fraction(1)])
def test_candidate_filters_have_no_false_negatives(threshold):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randrange(1, 15))) for _ in range(200)]
    sizes = np.array([len(s) for s in sets])
    ranked_sets = RankedSets(sizes, pa.array(map(sorted, sets)), threshold)
    for probe_index, probe_set in enumerate(sets):
        expected = [
            i
            for i, other in enumerate(sets)
            if len(probe_set & other) >= threshold * len(probe_set | other)
        ]
        assert ranked_sets.similar_to(probe_index, first=0).tolist() == expected


def test_deduplication_handles_duplicate_ids_nulls_and_empty_texts(spark):
    text = random_text(random.Random(3), 60)
    rows = [
        (-4, text),
        (-4, text),
        (7, text),
        (7, "a"),
        (None, text),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    docs = corpus.with_colliding_columns(make_docs_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "-4",
        "-4",
        "10",
        "8",
        "9",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(numbered(spark, [])).collect() == []
