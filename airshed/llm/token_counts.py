"""Token counting without materializing the tokens.

An Arrow UDF reads texts in batches of similar byte size and splits them at safe boundaries. The
tokenizer encodes the distinct pieces in batches and only their token counts are retained, so its
memory usage does not grow with the length of a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airshed.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    slices_by_size,
    iter_text_batches,
)
from airshed.llm.pieces import (
    Pieces,
    BatchCache,
    has_safe_boundaries,
    merges_within_words,
)
from airshed.llm.words import null_to_empty
from airshed.llm.workers import ship_library

# Tokenizer output takes on the order of a hundred bytes per character, so keep each call small.
_MAX_CHARS_PER_CALL = 1 << 16
# Placeholder for the text preceding a piece. Any word works.
_DUMMY_PREFIX = "a"


class TokenCounter:
    """Count tokens using a ``tokenizers`` file (.json) or a SentencePiece model (.model).

    No BOS or EOS tokens are added, and truncation and padding are disabled. Texts are only split
    if the tokenizer is known to respect safe boundaries.
    """

    def __init__(self, path: str | Path) -> None:
        self._content = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        if self._is_json:
            self._splits = has_safe_boundaries(self._content.decode())
        else:
            self._splits = merges_within_words(
                SentencePieceProcessor(model_proto=self._content)
            )

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._content)
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _lengths(self) -> BatchCache[int]:
        return BatchCache(self._encoded_lengths)

    def _encoded_lengths(self, pieces: list[str]) -> list[int]:
        lengths = []
        for batch_slice in slices_by_size(
            np.fromiter(map(len, pieces), np.int64), _MAX_CHARS_PER_CALL
        ):
            if self._is_json:
                encoded = self._library.encode_batch_fast(
                    pieces[batch_slice], add_special_tokens=False
                )
            else:
                encoded = self._library.encode(pieces[batch_slice], num_threads=1)
            lengths.extend(map(len, encoded))
        return lengths

    def _lengths_in_place(self, pieces: Pieces) -> np.ndarray:
        """Return the number of tokens each piece contributes to its text."""
        if self._is_json:
            return np.array(self._lengths(pieces.distinct), np.int64)[pieces.numbers]
        # SentencePiece alters the start of a text, so all but the first piece get a dummy prefix.
        needs_prefix = np.ones(len(pieces.numbers) + 1, np.int64)
        needs_prefix[pieces.firsts] = 0
        keys, inverse = np.unique(
            2 * pieces.numbers + needs_prefix[:-1], return_inverse=True
        )
        inputs = [
            _DUMMY_PREFIX * (key % 2) + pieces.distinct[key // 2]
            for key in keys.tolist()
        ]
        *lengths, prefix_length = self._lengths([*inputs, _DUMMY_PREFIX])
        return (np.array(lengths, np.int64) - keys % 2 * prefix_length)[inverse]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pieces = Pieces.of(texts, self._splits, after_ascii=not self._is_json)
        return pa.array(
            np.diff(lengths_to_offsets(self._lengths_in_place(pieces))[pieces.firsts])
        )


def with_token_count(
    docs: DataFrame, tokenizer_path: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for ``text``, using the tokenizer at ``tokenizer_path``.

    The file is read on the driver and broadcast to the executors. Null text is treated as empty and
    counts as 0. Special token strings in the text follow the tokenizer library's own handling. All
    rows and other columns are preserved, and no shuffle is required.
    """
    ship_library(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_path)
    )

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core, so disable the tokenizer's own thread pool.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from map(
            broadcast_counter.value.count, iter_text_batches(batches, batch_bytes)
        )

    n_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(make_valid_utf8("text"))}
    )
