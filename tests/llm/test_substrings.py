"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.induced_sort import SUFFIX_DTYPE, iter_suffixes_descending
from airshed.llm.spilling import MemoryLimits, SpillingQueue
from airshed.llm.substrings import remove_duplicate_substrings
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    make_docs_df,
    numbered,
    random_text,
)


def brute_force_repeated_substrings(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (window := data[offset : offset + length]) in seen:
                removed_mask[offset : offset + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (len(data), sum(removed_mask), spans, kept_bytes)
    return result


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.tuples(st.text("ab\0é", min_size=1), st.integers(1, 6)), max_size=6
    ),
    cap=st.sampled_from([1, 4, 300]),
    memory=st.sampled_from(
        [MemoryLimits(), MemoryLimits(5, 16), MemoryLimits(40, 400)]
    ),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, cap, memory):
    data = "".join(part * repeats for part, repeats in parts).encode()
    blocks = iter_suffixes_descending(np.frombuffer(data, np.uint8), cap, memory)
    suffix_array = sorted(
        range(len(data)), key=lambda offset: data[offset:], reverse=True
    )
    lcp = [
        min(len(commonprefix([data[a:], data[b:]])), cap)
        for a, b in pairwise(suffix_array)
    ]
    assert [row for block in blocks for row in block.tolist()] == list(
        zip(suffix_array, [0, *lcp])
    )


def test_sort_peak_memory_is_well_below_suffix_array_size():
    text = np.random.default_rng(0).integers(0, 4, 1_500_000, np.uint8)
    tracemalloc.start()
    count = sum(
        map(len, iter_suffixes_descending(text, 50, MemoryLimits(1 << 12, 1 << 15)))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text)
    assert peak_bytes < SUFFIX_DTYPE.itemsize * len(text) / 3


def test_spilling_queue_pops_in_sorted_order():
    keys = np.random.default_rng(1).permutation(20_000)
    queue = SpillingQueue(MemoryLimits(100, 256))
    for run in np.split(keys, 400):
        queue.push(np.sort(run).view([("key", np.int64)]))
    popped = []
    while queue:
        popped.append(queue.pop()["key"])
    assert np.concatenate(popped).tolist() == list(range(20_000))
    assert max(map(len, popped)) <= 200


def make_repetitive_corpus() -> list[str | None]:
    rng = random.Random(4)
    frequent_text = random_text(rng, 120)
    passage = random_text(rng, 40)
    line = random_text(rng, 11)
    texts = (
        corpus.EDGE_CASE_TEXTS * 2
        + [frequent_text] * 10
        + ["é" * 130 + random_text(rng, 5), "x" + "é" * 70]
    )
    texts += [
        apply_random_edits(rng, frequent_text, rng.randrange(1, 8)) for _ in range(30)
    ]
    texts += [
        f"{random_text(rng, n)} {passage} {random_text(rng, 30 - n)}" for n in range(30)
    ]
    texts += [
        f"{random_text(rng, 9, vocabulary=2)} {line} {random_text(rng, 9, 2)}"
        for _ in range(60)
    ]
    texts += [passage[:99], passage[:100], passage[3:104], passage[:50], passage[50:]]
    texts += [
        f"{random_text(rng, 9)} {random_text(rng, 1) * n} {random_text(rng, 9)}"
        for n in range(10, 40)
    ]
    texts += [(long_text := random_text(rng, 30_000)) + long_text[5000:9000]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "plan"),
    [
        (100, {}),
        (100, {"chunk_bytes": 20_000, "memory": MemoryLimits(300, 2000)}),
        (100, {"chunk_bytes": 60_000, "hot_magnitude": 4}),
        (17, {"chunk_bytes": 100_000}),
        (1, {}),
    ],
)
def test_removed_bytes_match_brute_force(spark, length, plan):
    texts = make_repetitive_corpus()
    result = remove_duplicate_substrings(numbered(spark, texts), length, **plan)
    actual = collect_by_doc_id(result, "n_bytes", "n_removed", "spans", "kept")
    assert actual == brute_force_repeated_substrings(dict(enumerate(texts)), length)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_repeated_substrings(
        dict(zip(table["doc_id"], table["text"])), 100
    )
    result = queries.repeated_passages(spark, sample_dir)
    assert collect_by_doc_id(result, *result.columns[1:]) == {
        doc_id: (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    }


def test_handles_duplicate_ids_and_nulls(spark):
    rows = [
        (-1, "abcdef"),
        (-1, "abcdef"),
        (2, "a"),
        (2, "xabcdex"),
        (None, "abcdef"),
        (3, None),
    ]
    result = remove_duplicate_substrings(
        corpus.with_colliding_columns(make_docs_df(spark, rows)), length=4
    )
    assert collect_by_doc_id(result, "kept") == {
        -1: b"abcdef",
        2: b"xx",
        None: b"abcdef",
        3: b"",
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    actual = collect_by_doc_id(
        remove_duplicate_substrings(numbered(spark, texts)), "n_bytes", "kept"
    )
    assert actual == dict.fromkeys(range(len(texts)), (0, b""))
