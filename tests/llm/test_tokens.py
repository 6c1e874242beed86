"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm import bpe, pieces, queries
from airshed.llm.arrays import slices_by_size
from airshed.llm.pieces import has_safe_boundaries, resolve_tokenizer_path
from airshed.llm.token_counts import TokenCounter, with_token_count
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, make_docs_df, numbered, random_text

TOKENIZER_FILES = [queries.ENCODING_TOKENIZER, queries.COUNTING_TOKENIZER]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def encode_to_ids(tokenizer: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(14)
    fragments = [
        *"     \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b\u0301aAeΣİß19!.'",
        "'s",
        "'LL",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "</w>", "the"]
    fragments += ["각", "\u1100", "\u1161", "😀", "“", "。"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    unicode_chars = [
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    ]
    texts += ["".join(rng.choices(unicode_chars, k=3) + [" "]) * 2 for _ in range(2000)]
    return [
        *texts,
        random_text(rng, 4000).replace(" ", ""),
        "a" * 20_001,
        "!" * 500,
        " " * 900 + "x",
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_decode_and_count_match_reference(name):
    texts = make_edge_case_texts()
    tokenizer = load_reference_tokenizer(name)
    codec = bpe.BytePairCodec(resolve_tokenizer_path(name))
    expected = encode_to_ids(tokenizer, texts)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)
    counts = TokenCounter(resolve_tokenizer_path(name)).count(pa.array(texts))
    assert counts.to_pylist() == [len(token_ids) for token_ids in expected]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_reference(name):
    ids = (
        np.random.default_rng(2).integers(0, [60_000, 300, 300] * 4, (500, 12)).tolist()
    )
    decoded = bpe.BytePairCodec(resolve_tokenizer_path(name)).decode(
        pa.array([*ids, None, [None, -1]])
    )
    assert decoded.to_pylist() == [
        *load_reference_tokenizer(name).decode_batch(ids, False),
        "",
        "",
    ]


def test_byte_level_round_trip_is_lossless(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, random_text(random.Random(15), 400_000)]
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    result = bpe.decode(
        bpe.encode(corpus.with_colliding_columns(numbered(spark, texts)), path), path
    )
    assert collect_by_doc_id(result, "decoded", "row") == {
        n: (t or "", "row") for n, t in enumerate(texts)
    }


def test_sample_corpus_encoding_matches_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    tokenizer = load_reference_tokenizer(queries.ENCODING_TOKENIZER)

    def summarize_encoding(ids: list[int]) -> tuple:
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    result = queries.encoded_documents(spark, sample_dir)
    expected = map(summarize_encoding, encode_to_ids(tokenizer, table["text"]))
    assert collect_by_doc_id(result, *result.columns[1:]) == dict(
        zip(table["doc_id"], expected)
    )
    assert corpus.get_physical_plan(result).count("both(") == 1


def test_sample_corpus_token_counts_match_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encoded = encode_to_ids(
        load_reference_tokenizer(queries.COUNTING_TOKENIZER), table["text"]
    )
    assert collect_by_doc_id(
        queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in zip(table["doc_id"], table["text"], encoded)
    }


def test_sentencepiece_token_counts_match_reference(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = corpus.EDGE_CASE_TEXTS + make_edge_case_texts()
    model = SentencePieceProcessor(model_file=str(path))
    actual = collect_by_doc_id(
        with_token_count(numbered(spark, texts), path, batch_bytes=2000), "n_tokens"
    )
    assert actual == {n: len(model.encode(text or "")) for n, text in enumerate(texts)}


def test_detects_whether_sentencepiece_model_merges_within_words():
    def make_stub_model(scores: dict[str, float]) -> SimpleNamespace:
        return SimpleNamespace(
            get_piece_size=lambda: len(scores),
            id_to_piece=lambda _: [token.replace(" ", "\u2581") for token in scores],
            get_score=lambda _: list(scores.values()),
        )

    path = resolve_tokenizer_path("piece_bpe_32k.model")
    assert pieces.merges_within_words(SentencePieceProcessor(model_file=str(path)))
    assert not pieces.merges_within_words(make_stub_model({" ": 0.0, " of the": -1.0}))
    assert not pieces.merges_within_words(make_stub_model({" ": -2.5, " of": -3.25}))


@pytest.mark.parametrize(
    "texts", [[], ["", ""], ["x ", "x  x", " x x", "x\u2581 x \u2581", ""]]
)
def test_sentencepiece_count_accounts_for_piece_position(texts):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=str(path))
    counts = TokenCounter(path).count(pa.array(texts, pa.string()))
    assert counts.to_pylist() == [len(model.encode(text)) for text in texts]


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, ""), (1, "")]])
def test_preserves_rows_with_null_or_empty_text(spark, rows):
    docs = corpus.with_colliding_columns(make_docs_df(spark, rows))
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    result = bpe.round_trip(with_token_count(docs, path), path)
    assert result["n_bytes", "n_tokens", "ids", "decoded"].collect() == [
        (0, 0, [], "")
    ] * len(rows)


def test_tokenizer_that_merges_across_spaces_has_no_safe_boundaries():
    definitions = [
        resolve_tokenizer_path(name).read_text(encoding="utf-8")
        for name in TOKENIZER_FILES
    ]
    assert all(map(has_safe_boundaries, definitions))
    modified_definition = json.loads(definitions[1])
    modified_definition["pre_tokenizer"]["use_regex"] = False
    assert not has_safe_boundaries(json.dumps(modified_definition))


def test_batches_are_balanced_by_size():
    batches = slices_by_size(np.array([4, 4, 3, 50, 0, 10, 1]), limit=10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_cache_overflow_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_PIECES", 4)
    cached_lengths = pieces.BatchCache(lambda batch: [len(piece) for piece in batch])
    for count in range(40):
        assert cached_lengths(["x" * n for n in range(count)]) == list(range(count))
