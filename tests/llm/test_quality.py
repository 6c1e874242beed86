"""Tests for quality metrics, policies and rule ablations, using pure-Python references."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airshed.llm import quality, queries
from airshed.llm.quality import RULES, Policy, Rule
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    make_docs_df,
    numbered,
    random_text,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    texts = corpus.EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "x\nx\n \n \nx \nx\r\n\nx",
        "#1 *a* <b>|&%$ 😀",
    ]
    texts += [
        random_text(rng, rng.randrange(80), rng.randrange(2, 9)) for _ in range(100)
    ]
    texts += [random_text(rng, 200_000, vocabulary=200)]
    actual = collect_by_doc_id(
        quality.build_rule_ledger(numbered(spark, texts)), *BASE_METRIC_COLUMNS
    )
    assert actual == dict(enumerate(map(counted, texts)))


def test_sample_corpus_metrics_match_reference_and_good_documents_are_kept(
    spark, sample_dir
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    actual = collect_by_doc_id(
        queries.quality_verdicts(spark, sample_dir),
        *BASE_METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    for doc_id, text in zip(documents["doc_id"], documents["text"]):
        *metrics, base_failed, kept = actual[doc_id]
        assert tuple(metrics) == counted(text)
        assert base_failed == (metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        assert not (base_failed and kept)
    label_prediction_pairs = [
        (is_good, actual[doc_id][-1])
        for doc_id, is_good in zip(labels["doc_id"], labels["quality"])
    ]
    good_rows = [
        actual[doc_id]
        for doc_id, is_good in zip(labels["doc_id"], labels["quality"])
        if is_good
    ]
    assert all(kept or base_failed for *_, base_failed, kept in good_rows)
    assert label_prediction_pairs.count(
        (0, True)
    ) <= 0.1 * label_prediction_pairs.count((0, False))


def test_each_rule_flags_only_its_target_text(spark):
    rng = random.Random(6)
    good_text = random_text(rng, 50)
    texts = {
        None: good_text,
        "too_short": random_text(rng, 49),
        "repeated_phrases": f"{good_text} {good_text}",
        "many_symbols": good_text + "#" * 6,
        "repeated_lines": "\nok\nok\n".join(random_text(rng, 20) for _ in range(6)),
        "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
        "long_words": " ".join(word * 4 for word in good_text.split()),
        "few_letters": good_text + "".join(f" {n}." for n in range(30)),
        "shouting": good_text.upper(),
        "cut_off_lines": "...\n".join(random_text(rng, 12) for _ in range(5)),
        "broken_encoding": good_text + "\ufffd" * 9,
    }
    failures = collect_by_doc_id(
        quality.build_rule_ledger(numbered(spark, texts.values())), "failures"
    )
    expected_masks = {None: 0} | {rule.name: 1 << rule.bit for rule in RULES}
    assert {
        name: failures[doc_id] for doc_id, name in enumerate(texts)
    } == expected_masks


def test_policies_and_ablations_require_only_ledger_columns(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, rng.randrange(99), rng.getrandbits(9) & rng.getrandbits(9))
        for doc_id in range(300)
    ]
    ledger_df = spark.createDataFrame(
        rows, "doc_id bigint, n_words bigint, failures bigint"
    )
    actual = {
        (row[0], row[1]): row[2:]
        for row in quality.compute_rule_ablations(ledger_df).collect()
    }
    for policy in quality.POLICIES:
        kept_ids = {
            doc_id for doc_id, _, failures in rows if not failures & policy.mask
        }
        assert (
            collect_by_doc_id(
                quality.apply_policy(ledger_df, policy).filter("kept"), "kept"
            ).keys()
            == kept_ids
        )
        for rule in policy.rules:
            ablated_mask = policy.mask & ~(1 << rule.bit)
            failure_masks = [
                failures for _, _, failures in rows if failures >> rule.bit & 1
            ]
            recovered_sizes = [
                n_words
                for doc_id, n_words, failures in rows
                if not failures & ablated_mask and doc_id not in kept_ids
            ]
            implied_mask = sum(
                1 << bit
                for bit in range(10)
                if all(mask & ablated_mask & 1 << bit for mask in failure_masks)
            )
            expected = (
                len(kept_ids),
                len(failure_masks),
                len(recovered_sizes),
                sum(recovered_sizes),
                implied_mask if failure_masks else None,
            )
            assert actual[policy.version, rule.name] == expected


def test_filter_preserves_rows_and_computes_metrics_once(spark):
    good_text = random_text(random.Random(8), 80)
    docs = corpus.with_colliding_columns(
        make_docs_df(
            spark, [(1, good_text), (1, good_text), (None, good_text, None), (2, None)]
        )
    )
    filtered_df = quality.filter_by_policy(docs)
    assert Counter(filtered_df.collect()) == Counter(
        docs.filter("text IS NOT NULL").collect()
    )
    plan = corpus.get_physical_plan(filtered_df)
    assert plan.count("[#*$%&|<>]") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_rule_ablations(
            quality.build_rule_ledger(numbered(spark, []))
        ).collect()
        == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.filter_by_policy(
            numbered(spark, []), Policy(9, (RULES[0], Rule(0, "other", "true")))
        )
