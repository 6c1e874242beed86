"""Document fingerprinting by winnowing, implemented with built-in Spark functions.

The algorithm follows Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting" (2003). Each k-gram of tokens gets a Karp-Rabin hash, and the minimum of every
``window`` consecutive hashes is selected, with ties going to the rightmost. Two texts that share
``k + window - 1`` consecutive tokens are therefore guaranteed to share a selected hash within that
passage, while shared passages shorter than ``k`` tokens produce no match.

Tokens are lowercased runs of letters and digits, or single characters in scripts written without
spaces. Fingerprints are therefore insensitive to case, whitespace and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from airshed.llm.words import let, null_to_empty

K = 4
WINDOW = 8

# Thai, Lao, kana and the common CJK ideographs.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPT_RANGES}]|[a-z[\pL\pN\pM&&[^{_UNSPACED_SCRIPT_RANGES}]]]+"
)

# A prime modulus and a base whose product fits in a signed 64-bit integer.
MODULUS = (1 << 55) - 55
BASE = 251


def _count_windows(values: Column, width: int) -> Column:
    """Return the number of sliding windows of size ``width``, or 1 if the array is shorter."""
    return greatest(size(values) - (width - 1), lit(1))


def rolling_hashes(token_hashes: Column, k: int = K) -> Column:
    """Return the Karp-Rabin hash of each k-gram of ``token_hashes``, which must be below ``MODULUS``.

    All k-grams are hashed together: each pass extends every hash by one token. Inputs shorter than
    ``k`` are zero-padded.
    """

    def update_hash(acc: Column, token_hash: Column) -> Column:
        return (acc * BASE + coalesce(token_hash, lit(0))) % MODULUS

    def hash_kgrams(values: Column) -> Column:
        hashes = values
        for step in range(1, k):
            hashes = zip_with(
                hashes, F.slice(values, step + 1, size(values)), update_hash
            )
        return F.slice(hashes, 1, _count_windows(values, k))

    return let(token_hashes, hash_kgrams)


def select_fingerprints(hashes: Column, window: int = WINDOW) -> Column:
    """Select the rightmost minimum of each window, as distinct ``position`` and ``hash`` structs.

    Hashes are compared by their upper 31 bits. These form the high bits of a sort key from which
    the position is subtracted, so a plain minimum breaks ties to the right. The sliding minimum is
    computed by repeatedly doubling the window width.
    """

    def pack_key(value: Column, position: Column) -> Column:
        return shiftleft(shiftright(value, MODULUS.bit_length() - 31), 32) - position

    def widen_windows(minima: Column, step: int) -> Column:
        def min_with_shifted(values: Column) -> Column:
            shifted = F.slice(values, step + 1, size(values))
            return zip_with(values, shifted, lambda x, y: least(x, y))

        return let(minima, min_with_shifted)

    def select_minima(values: Column) -> Column:
        def unpack_key(key: Column) -> Column:
            position = (-key).bitwiseAND(0xFFFFFFFF).cast("int")
            return struct(position.alias("position"), values[position].alias("hash"))

        minima, width = transform(values, pack_key), 1
        while width < window:
            step = min(width, window - width)
            minima = widen_windows(minima, step)
            width = width + step
        return transform(
            array_distinct(F.slice(minima, 1, _count_windows(values, window))),
            unpack_key,
        )

    return let(hashes, select_minima)


def fingerprint(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return the fingerprint of ``text``, ordered by ``position`` (a zero-based token index).

    Text shorter than one window or one k-gram yields a single entry. Text that is null or has no
    tokens yields an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("A k-gram needs a token at least, and a window a hash.")
    tokens = regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: pmod(xxhash64(token), MODULUS))
    return select_fingerprints(rolling_hashes(token_hashes, k), window)


def with_fingerprint(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """Add a ``fingerprint`` of each row's ``text``. All rows and other columns are preserved."""
    return docs.withColumn("fingerprint", fingerprint("text", k, window))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = transform(
        entries, lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"]))
    )
    return array_join(pairs, " ")


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    intersection = array_intersect(left_hashes, right_hashes)
    union = array_union(left_hashes, right_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the k-gram positions in fingerprint ``left`` whose hash also appears in ``right``."""
    return let(
        array_intersect(left["hash"], right["hash"]),
        lambda shared: F.filter(
            left, lambda entry: array_contains(shared, entry["hash"])
        )["position"],
    )
