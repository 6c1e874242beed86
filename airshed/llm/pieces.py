"""Split texts at guaranteed token boundaries so that each distinct piece is encoded only once.

A *safe boundary* is the position before a space that is not followed by whitespace or a special
token. Supported tokenizers never normalise or merge across one, so tokenizing a text is equivalent
to concatenating the tokens of its pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from airshed.llm.arrays import get_string_buffers, to_binary_array

# Possible first bytes of a special token or a UTF-8 encoded whitespace character.
_SPECIAL_TOKEN_START_BYTES = b"<["
_MAYBE_NON_WORD_BYTE = np.isin(
    np.arange(256), [*_SPECIAL_TOKEN_START_BYTES, *range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))

# The symbol that SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"

# Tokenizer pipeline steps that never operate across word boundaries.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_REMEMBERED_PIECES = 400_000
_MAX_CACHED_LENGTH = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the tokenizers' folder, or set TOKENIZER_DIR.")
    return Path(folder, name)


def _steps(stage: dict | None, name: str) -> list[dict]:
    return stage.get(name, [stage]) if stage else []


def _splits_on_whitespace(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True)
    if step["type"] == "Split" and step["invert"] and step["behavior"] == "Removed":
        # Only regex matches are kept, so it suffices to check that no match can contain a space.
        remaining_pattern = step["pattern"].get("Regex", " ").replace(r"[^\s", "")
        remaining_pattern = remaining_pattern.replace(r"\p{L}", "").replace(
            r"\p{N}", ""
        )
        return not set(remaining_pattern) & set(" .^$(\\-")
    return step["type"] in _WHITESPACE_PRE_TOKENIZERS


def _is_standalone_token(token: dict) -> bool:
    content = token["content"].encode()
    consumes_spaces = token["lstrip"] or token["rstrip"] or b" " in content
    return content[0] in _SPECIAL_TOKEN_START_BYTES and not consumes_spaces


def has_safe_boundaries(tokenizer_json: str) -> bool:
    """Return whether the tokenizer in ``tokenizer_json`` is known to respect safe boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or not _splits_on_whitespace(pre_tokenizers[0]):
        return False
    drops_spaces = pre_tokenizers[0]["type"] != "ByteLevel"
    return all(map(_is_standalone_token, config["added_tokens"])) and all(
        step["type"] in _LOCAL_NORMALIZERS
        or (drops_spaces and step == _COLLAPSE_WHITESPACE)
        for step in _steps(config["normalizer"], "normalizers")
    )


def merges_within_words(model: SentencePieceProcessor) -> bool:
    """Return whether a SentencePiece model respects safe boundaries that follow visible ASCII.

    The model must merge by rank (BPE), as indicated by integer scores, and must never merge a word
    with the following space.
    """
    ids = list(range(model.get_piece_size()))
    tokens = model.id_to_piece(ids)
    spans_words = any(_SPACE_MARK in token.lstrip(_SPACE_MARK) for token in tokens)
    has_ranks = all(score.is_integer() for score in model.get_score(ids))
    return has_ranks and _SPACE_MARK in tokens and not spans_words


@dataclass
class Pieces:
    """Dictionary-encoded pieces: text n is ``distinct[numbers[firsts[n] : firsts[n + 1]]]``."""

    distinct: list[str]
    numbers: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split: bool = True, after_ascii: bool = False
    ) -> Pieces:
        """Split non-null ``texts`` at every safe boundary, or keep them whole if ``split`` is false.

        If ``after_ascii`` is set, split only at boundaries that follow a visible ASCII character.
        """
        offsets, data = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if split:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            if after_ascii:
                spaces = spaces[_IS_VISIBLE_ASCII[data[spaces - 1]]]
            is_boundary[spaces[~_MAYBE_NON_WORD_BYTE[data[spaces + 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )


class BatchCache[V]:
    """Memoize a batch function over pieces, keeping results for short pieces in a bounded cache."""

    def __init__(self, compute: Callable[[list[str]], Sequence[V]]) -> None:
        self._compute = compute
        self._known: dict[str, V] = {}

    def __call__(self, pieces: list[str]) -> list[V]:
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([pieces[i] for i in miss_indices])
        ):
            results[i] = result
            if len(pieces[i]) <= _MAX_CACHED_LENGTH:
                self._known[pieces[i]] = result
        if len(self._known) > _REMEMBERED_PIECES:
            # Frequent pieces tend to appear early, so keep the oldest entries and evict the rest.
            self._known = dict(islice(self._known.items(), _REMEMBERED_PIECES // 2))
        return results
