"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from airshed.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, make_docs_df, random_text

# Synthetic address, not real PII.
EMAIL_ADDRESS = "jo.doe@mail.example.com"


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(20)
    base_text = random_text(rng, 200)
    pii_text = f"{random_text(rng, 97)} Mr Weber {EMAIL_ADDRESS}"
    rows = [
        (0, base_text.upper()),
        (1, base_text),
        (2, base_text),
        (3, apply_random_edits(rng, base_text, 2)),
    ]
    rows += [
        (4, pii_text),
        (5, "too short"),
        (6, None),
        (7, ""),
        (None, random_text(rng, 100), None),
    ]
    rows += [
        (8, duplicate_text := random_text(rng, 100)),
        (8, duplicate_text),
        (9, random_text(rng, 30_000), "books"),
    ]
    docs = corpus.with_colliding_columns(make_docs_df(spark, rows)).withColumn(
        "n_chars", length("text")
    )

    outputs, stage_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == docs.dtypes
        stage_df = materialize(stage(spark, stage_df, ""))
        outputs[name] = stage_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([1, 2, 3, 4, None, 8, 8, 9])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([1, 4, None, 8, 8, 9])
    )
    [changed_row] = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert changed_row.doc_id == 4 and changed_row.n_chars == len(changed_row.text)
    assert EMAIL_ADDRESS not in changed_row.text and "Weber" not in changed_row.text
    assert (
        id_counts["source_mix"]
        == id_counts["bpe_encoding"]
        == Counter([1, 4, None, 8, 8] * 2 + [9])
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in outputs["bpe_encoding"])


@pytest.mark.parametrize("rows", [[], [(1, random_text(random.Random(21), 60))]])
def test_pipeline_runs_end_to_end_from_data_directory(spark, tmp_path, rows):
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in result_df.collect()} == {doc_id for doc_id, _ in rows}
