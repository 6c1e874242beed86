"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

The file's normalizer and pre-tokenizer split the text into words. Merges are applied here, on a
contiguous array of ranks, and produce the same ids as the library. Each task encodes a distinct
piece of text once, and Arrow reassembles the documents from the encoded pieces.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from airshed.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slices_by_size,
    iter_text_batches,
)
from airshed.llm.pieces import Pieces, BatchCache, has_safe_boundaries
from airshed.llm.workers import ship_library

# Repeatedly scanning for the lowest rank is quadratic, so longer words are merged using a heap.
SHORT_WORD_LENGTH = 48

# Sentinel ranks for a token pair with no merge rule and for the end of a word.
_NO_MERGE, _WORD_END = 1 << 30, (1 << 30) + 1
_UNKNOWN_ID = -1

_UNSUPPORTED_OPTIONS = (
    "dropout continuing_subword_prefix byte_fallback ignore_merges fuse_unk".split()
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """Lookup table of BPE merge rules, built from (left, right, merged) ids in rank order.

    ``made[rank]`` is the token id produced by the merge with that rank.
    """

    def __init__(self, merge_rules: list[tuple[int, int, int]]) -> None:
        left, right, self.made = np.array(merge_rules, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``_NO_MERGE`` if it has no rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    @cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """Mapping from a pair of ids to its merge rank, for scalar lookups."""
        pairs = (divmod(pair, 1 << 32) for pair in self._pairs[:-1].tolist())
        return dict(zip(pairs, self._ranks.tolist()))


def merge_short_words(
    token_ids: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, ...]:
    """Apply merges to a batch of concatenated words and return the new token ids and word lengths.

    ``ranks[n]`` is the rank of the pair starting at token n. Each pass merges the leftmost
    lowest-ranked pair in every word, then recomputes only the ranks of the two adjacent pairs.
    """
    token_ids, lengths, nonempty_words = (
        token_ids.copy(),
        lengths.copy(),
        np.flatnonzero(lengths),
    )
    ranks = merges.ranks(token_ids, np.roll(token_ids, -1))
    ranks[np.cumsum(lengths[nonempty_words]) - 1] = _WORD_END
    while True:
        starts = lengths_to_offsets(lengths[nonempty_words])[:-1]
        best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
        can_merge = best_pairs >> 32 < _NO_MERGE
        if not can_merge.any():
            return token_ids, lengths
        positions = best_pairs[can_merge] & 0xFFFFFFFF
        token_ids[positions + 1] = merges.made[ranks[positions]]
        token_ids = np.delete(token_ids, positions)
        ranks = np.delete(ranks, positions)
        lengths[nonempty_words[can_merge]] -= 1
        positions -= np.arange(len(positions))
        adjacent = np.concatenate([positions - 1, positions])
        adjacent = adjacent[ranks[adjacent] != _WORD_END]
        ranks[adjacent] = merges.ranks(token_ids[adjacent], token_ids[adjacent + 1])


def merge_long_word(token_ids: list[int], merges: MergeTable) -> list[int]:
    """Apply merges to one word in O(n log n) time.

    Tokens keep their positions, and those consumed by a merge are replaced with ``_UNKNOWN_ID``.
    """
    padded_ids = [_UNKNOWN_ID, *token_ids, _UNKNOWN_ID]
    prev_pos = list(range(-1, len(padded_ids) - 1))
    next_pos = list(range(1, len(padded_ids) + 1))

    def get_pair_rank(pos: int) -> int:
        return merges.rank_of.get(
            (padded_ids[pos], padded_ids[next_pos[pos]]), _NO_MERGE
        )

    heap = sorted((get_pair_rank(pos), pos) for pos in range(len(padded_ids) - 1))
    while heap[0][0] != _NO_MERGE:
        min_rank, pos = heapq.heappop(heap)
        if min_rank == get_pair_rank(pos):
            padded_ids[pos], padded_ids[next_pos[pos]] = (
                int(merges.made[min_rank]),
                _UNKNOWN_ID,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return padded_ids[1:-1]


def _drop_unknown_tokens(
    token_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_known = token_ids != _UNKNOWN_ID
    return token_ids[is_known], np.diff(
        lengths_to_offsets(is_known)[lengths_to_offsets(lengths)]
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Printable bytes represent themselves. The rest, and the space, use code points from U+0100 up.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable_map = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return printable_map | {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}


class BytePairCodec:
    """A BPE tokenizer over Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._model = config["model"]
        decoder = config["decoder"]
        if (
            self._model["type"] != "BPE"
            or any(self._model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in _TOKEN_OPTIONS
            )
            or not config["pre_tokenizer"]
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError(
                f"{path} is not a plain word-end or byte-level BPE tokenizer."
            )
        self._decodes_bytes = bool(decoder)
        self._splits = has_safe_boundaries(config_json)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._steps = json.dumps(
            {**config, "model": {**self._model, "vocab": {}, "merges": []}}
        )

    @cached_property
    def _merges(self) -> MergeTable:
        vocab = self._model["vocab"]
        raw_merges = self._model["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        return MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._steps)

    @cached_property
    def _packed_ids(self) -> BatchCache[bytes]:
        return BatchCache(self._encode_pieces)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Decoded bytes of each token, indexed by id. Unused ids are null."""
        id_to_token = {
            token_id: token
            for token, token_id in (self._model["vocab"] | self._added).items()
        }
        char_to_byte = _build_char_to_byte_map() if self._decodes_bytes else {}
        token_bytes = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(token_bytes, pa.binary())

    def _normalized(self, segments: list[str]) -> list[str]:
        if (normalizer := self._library.normalizer) is None:
            return segments
        if self._splits:
            # These normalizers never look across a NUL, so join segments on it to save calls.
            batches = ("\0".join(batch) for batch in batched(segments, 256))
            normalized = "\0".join(map(normalizer.normalize_str, batches)).split("\0")
            if len(normalized) == len(segments):
                return normalized
        return list(map(normalizer.normalize_str, segments))

    def _symbols(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return the token id of each character in ``words``, applying any end-of-word suffix."""
        vocab = self._model["vocab"]
        suffixes = ("", self._model["end_of_word_suffix"] or "")
        codes = 2 * np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes[np.cumsum(lengths) - 1] += 1
        code_to_id = np.full(
            codes.max(initial=0) + 1, vocab.get(self._model["unk_token"], _UNKNOWN_ID)
        )
        for code in np.flatnonzero(np.bincount(codes)):
            code_to_id[code] = vocab.get(
                chr(code // 2) + suffixes[code % 2], code_to_id[code]
            )
        return code_to_id[codes]

    def _encode_plain(self, segments: list[str]) -> list[bytes]:
        """Encode segments that contain no special tokens, returning packed int32 ids for each."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        words, segment_offsets = [], [0]
        for segment in self._normalized(segments):
            words += [word for word, _ in pre_tokenize(segment)]
            segment_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        token_ids, lengths = _drop_unknown_tokens(
            self._symbols(words, lengths), lengths
        )
        is_long = lengths > SHORT_WORD_LENGTH
        for start, length in zip(
            lengths_to_offsets(lengths)[:-1][is_long], lengths[is_long]
        ):
            word_ids = token_ids[start : start + length]
            word_ids[:] = merge_long_word(word_ids.tolist(), self._merges)
        token_ids, lengths = merge_short_words(
            *_drop_unknown_tokens(token_ids, lengths), self._merges
        )
        packed = to_binary_array(
            token_ids.astype(np.int32), lengths_to_offsets(lengths)[segment_offsets]
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # Each split alternates between plain text (even indices) and special tokens (odd indices).
        split_pieces = list(map(self._added_pattern.split, pieces))
        plain_ids = iter(
            self._encode_plain(
                [segment for segments in split_pieces for segment in segments[::2]]
            )
        )

        def interleave_special_ids(segments: list[str]) -> bytes:
            special_ids = (
                np.int32(self._added[token]).tobytes() for token in segments[1::2]
            )
            return next(plain_ids) + b"".join(
                special_id + next(plain_ids) for special_id in special_ids
            )

        return [
            next(plain_ids) if len(segments) == 1 else interleave_special_ids(segments)
            for segments in split_pieces
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text are encoded; none are added."""
        pieces = Pieces.of(texts, self._splits)
        packed = self._packed_ids(pieces.distinct)
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64)) // ids.itemsize
        )
        ids_per_piece = pa.ListArray.from_arrays(offsets.astype(np.int32), ids).take(
            pieces.numbers
        )
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(pieces.firsts), ids_per_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids.

        If the tokenizer has no decoder, tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_out_of_range = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=is_out_of_range))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_bytes.drop_null()
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        raw_texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def _broadcast_codec(
    docs: DataFrame, tokenizer_path: str | Path
) -> Broadcast[BytePairCodec]:
    ship_library(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text")


def encode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using the tokenizer file at ``tokenizer_path``.

    The file is read on the driver and broadcast to the executors. Null text yields an empty array.
    All rows and all other columns are preserved, and no shuffle is needed.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec.value.encode, iter_text_batches(batches))

    return docs.withColumn("ids", encode_udf(_valid_utf8_text()))


def decode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty arrays yield an empty string."""
    codec = _broadcast_codec(docs, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            for row_slice in slices_by_size(lengths, BATCH_BYTES // 2):
                yield codec.value.decode(ids[row_slice])

    return docs.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one UDF, so rows are sent to Python only once."""
    codec = _broadcast_codec(docs, tokenizer_path)

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(codec.value.encode, iter_text_batches(batches)):
            yield pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

    result = round_trip_udf(_valid_utf8_text())
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
