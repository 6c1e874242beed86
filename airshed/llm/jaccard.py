"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (2008):

1. Count shingle frequencies across the corpus and sort each document's shingles rarest first. Two
   similar sets must share a shingle in their short prefixes, so a document whose prefix contains
   only shingles unique to it is pruned. This eliminates most documents.
2. Collapse documents that differ only in unique shingles (same ``twin`` key) into one
   representative.
3. Pack the representatives into bounded *blocks* of likely neighbours, and join the blocks on their
   prefix shingles using the length and positional filters.
4. Process each block pair (a *tile*) as one small unit of work: apply the prefix, length,
   positional and suffix filters, verify each remaining candidate once and emit one row per document.

Similar pairs (*links*) are never materialized as individual rows, so a large near-duplicate cluster
adds evenly distributed work but no extra output. That work is quadratic in the cluster size only
when links are counted. Otherwise a few block pairs connect the cluster first, and documents that
are already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from airshed.llm import arrays
from airshed.llm.chunks import CHUNK_BYTES, DocumentChunks
from airshed.llm.lookups import salted_lookup_join
from airshed.llm.set_filters import RankedSets, min_overlap, prefix_lengths
from airshed.operators.components import with_component
from airshed.operators.joins import join_lookup, get_shuffle_partitions
from airshed.sources.scratch import materialize

BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 1 << 18
# Up to this many blocks per family, comparing all pairs is cheaper than connecting them first.
_MAX_BLOCKS_FOR_ALL_PAIRS = 8

# A ranked shingle stores its hash in this many low bits and its frequency magnitude above them.
_HASH_BITS = 57

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, shared array<bigint>, twin binary, family bigint"
)
_LINKS_SCHEMA = "a bigint, b bigint, n_links bigint"


@dataclass
class _Shingles:
    """The distinct shingles of each document in a chunk, concatenated in document order."""

    ids: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def _sort_segments_in_place(values: np.ndarray, lengths: np.ndarray) -> None:
    for start, stop in pairwise(arrays.lengths_to_offsets(lengths).tolist()):
        values[start:stop].sort()


def _extract_shingles(ids: np.ndarray, texts: pa.Array, width: int) -> _Shingles:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_words = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(ids)
    )
    # Zero-pad each document so that one with fewer than `width` words still yields one shingle.
    starts = arrays.lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[arrays.concat_ranges(starts[:-1], n_words)] = arrays.hash_strings(
        tokens.flatten()
    )[is_word]
    keys = word_hashes[:-width]
    for shift in range(1, width):
        keys = keys * arrays.GOLDEN_GAMMA + word_hashes[shift : shift - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    keys = arrays.mix64(keys[arrays.concat_ranges(starts[:-1], counts)])
    doc_indices = arrays.lengths_to_segment_ids(counts)
    _sort_segments_in_place(keys, counts)
    is_first = arrays.mark_run_starts(doc_indices, keys)
    return _Shingles(
        ids, np.bincount(doc_indices[is_first], minlength=len(ids)), keys[is_first]
    )


def _build_ranked_sets(
    shingles: _Shingles, magnitudes: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Return the shingles that each document shares with other documents, rarest first.

    The list is empty if there are too few to reach the threshold. ``family`` is their minimum hash
    (MinHash), which similar documents usually have in common.
    """
    ids, sizes = shingles.ids, shingles.sizes
    doc_indices = arrays.lengths_to_segment_ids(sizes)
    lengths = np.bincount(doc_indices[magnitudes > 0], minlength=len(ids))
    lengths[prefix_lengths(sizes, lengths, threshold) <= 0] = 0
    keep_mask = (magnitudes > 0) & (lengths > 0)[doc_indices]
    hashes = (shingles.keys[keep_mask] >> (64 - _HASH_BITS)).astype(np.int64)
    ranked = magnitudes[keep_mask].astype(np.int64) << _HASH_BITS | hashes
    _sort_segments_in_place(ranked, lengths)

    offsets = arrays.lengths_to_offsets(lengths)
    can_collapse = lengths >= min_overlap(sizes, sizes, threshold)
    set_keys = [None] * len(ids)
    families = [None] * len(ids)
    for row in np.flatnonzero(lengths):
        segment = slice(offsets[row], offsets[row + 1])
        id_suffix = b"" if can_collapse[row] else ids[row].tobytes()
        set_keys[row] = (
            xxhash.xxh3_128_digest(ranked[segment], seed=int(sizes[row])) + id_suffix
        )
        families[row] = hashes[segment].min()
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "shared": pa.ListArray.from_arrays(offsets.astype(np.int32), ranked),
            "twin": pa.array(set_keys, pa.binary()),
            "family": pa.array(families, pa.int64()),
        }
    )


def _materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return one representative (lowest ``doc_id``) per ``twin`` key, with its document count."""
    return (
        sets.filter(col("twin").isNotNull())
        .groupBy("twin", "family", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shared").alias("shared"),
        )
    )


def _pack_blocks(representatives: DataFrame, block_documents: int) -> DataFrame:
    """Pack representatives into blocks by ``family``, splitting large families by ``turn``."""
    blocks_needed = greatest(
        count("*") / block_documents, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    block_counts = representatives.groupBy("family").agg(
        ceil(blocks_needed).alias("n_blocks")
    )
    large_families = materialize(block_counts.filter(col("n_blocks") > 1))
    block_index = pmod(xxhash64("twin"), coalesce("n_blocks", lit(1)))
    member = struct("doc_id", "twin", "copies", "n_shingles", "shared")
    return materialize(
        join_lookup(representatives, large_families, "family", "left", spread_by="twin")
        .groupBy("family", block_index.alias("turn"))
        .agg(collect_list(member).alias("members"))
        .withColumn("block", xxhash64("family", "turn"))
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, threshold: Fraction, skip_own_family: bool
) -> DataFrame:
    """Return the distinct block pairs (``block < other``) that may contain similar documents.

    The overlap of two sets is at most the number of shingles left in each, starting from the first
    one they share. This bounds the size of a set that can match on that shingle (``reach``). The
    bound equals the length filter at the first position and tightens at each later one.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("n_shingles")
    length = F.size("shared").cast("bigint")

    def int_div(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(divisor))

    prefix = F.slice(
        "shared", 1, (length - int_div(size * numerator - 1, denominator)).cast("int")
    )
    max_match_size = (
        int_div((col("length") - col("pos")) * (numerator + denominator), numerator)
        - size
    )
    postings = (
        blocks.select("family", "block", inline("members"))
        .select("family", "block", size, length.alias("length"), prefix.alias("prefix"))
        .select("*", posexplode("prefix").alias("pos", "shingle"))
        .groupBy("shingle", "family", "block")
        .agg(F.min(size).alias("least"), F.max(max_match_size).alias("reach"))
    )
    other_postings = postings.toDF(
        "shingle", "other_family", "other", "other_least", "other_reach"
    )
    if skip_own_family:
        # Join at the family level first so that pairs within a family are never generated.
        families = postings.select("shingle", "family").distinct()
        cross_family = other_postings.join(families, "shingle").filter(
            "family <> other_family"
        )
        joined = postings.join(cross_family, ["shingle", "family"])
    else:
        joined = postings.join(other_postings, "shingle")
    candidates = joined.filter(
        "block < other AND least <= other_reach AND other_least <= reach"
    )
    return candidates.select("block", "other").distinct()


def _compare_tile(
    members: pa.Array, others: pa.Array, threshold: Fraction
) -> np.ndarray:
    """Return the id, tile-local component id and link count of each document that has a link."""
    docs = pa.concat_arrays([members, others])
    ids = docs.field("doc_id").to_numpy()
    copies = docs.field("copies").to_numpy()
    sets = RankedSets(
        docs.field("n_shingles").to_numpy(), docs.field("shared"), threshold
    )
    n_links = np.zeros(len(docs), np.int64)
    labels = np.arange(len(docs))
    for doc in range(min(len(members), len(docs) - 1)):
        matches = sets.similar_to(doc, first=len(members) if len(others) else doc + 1)
        n_links[doc] += copies[matches].sum()
        n_links[matches] += copies[doc]
        should_merge = np.zeros(len(docs), bool)
        should_merge[labels[matches]] = True
        labels[should_merge[labels]] = labels[doc]
    return np.stack([ids, ids[labels], n_links])[:, n_links > 0]


def _compare_tile_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["members"], batch["others"])
        edges = [
            _compare_tile(members.values, others.values, threshold)
            for members, others in tiles
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b", "n_links"])


def _find_similarity_edges(
    blocks: DataFrame, pairs: DataFrame, threshold: Fraction, also_within: bool
) -> DataFrame:
    """Compare documents across each block pair, and within each block if ``also_within`` is set."""
    block_members = blocks.select("block", "members")
    tiles = (
        pairs.join(block_members, "block")
        .join(block_members.toDF("other", "others"), "other")
        .repartition(get_shuffle_partitions(blocks), "block", "other")
        .select("members", "others")
    )
    if also_within:
        empty_members = F.slice("members", 1, 0)
        tiles = tiles.union(
            blocks.filter(F.size("members") > 1).select("members", empty_members)
        )
    return materialize(
        tiles.mapInArrow(
            partial(_compare_tile_batches, threshold=threshold), _LINKS_SCHEMA
        )
    )


def _with_components(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    representatives = blocks.select(inline("members"))
    return with_component(representatives.withColumn("vertex", col("doc_id")), edges)


def _find_spanning_edges(
    blocks: DataFrame, threshold: Fraction, block_documents: int
) -> DataFrame:
    """Find enough edges to preserve the connected components, at a cost linear in cluster size.

    The blocks of a family form a binary tree, and each is compared with its parent. Each resulting
    component is repacked as one family, so only cross-family comparisons remain.
    """
    parent = xxhash64("family", shiftright("turn", 1)).alias("other")
    tree_pairs = blocks.filter(col("turn") > 0).select("block", parent)
    initial_edges = _find_similarity_edges(
        blocks, tree_pairs, threshold, also_within=True
    )
    connected = _with_components(blocks, initial_edges).withColumn(
        "family", col("component")
    )
    blocks = _pack_blocks(connected, block_documents)
    pairs = _find_candidate_block_pairs(blocks, threshold, skip_own_family=True)
    return initial_edges.union(
        _find_similarity_edges(blocks, pairs, threshold, also_within=False)
    )


def _summarize_duplicate_groups(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``twin`` key's component id (lowest ``doc_id``) and per-document link count."""
    labelled = materialize(_with_components(blocks, edges).drop("shared"))
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    external_links = edges.groupBy(col("a").alias("doc_id")).agg(
        F.sum("n_links").alias("outside")
    )
    n_links = coalesce("outside", lit(0)) + col("copies") - 1
    return (
        salted_lookup_join(labelled, component_ids, ["component"], spread_by="doc_id")
        .join(external_links, "doc_id", "left")
        .select("twin", "component_id", n_links.alias("n_links"))
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    its connected component, including its own) and, if ``count_links`` is set, ``n_links``.
    ``chunk_bytes`` and ``block_documents`` affect the execution plan but never the result.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words forms one shingle; a
    null text or one without words has no shingles and matches nothing. Rows that share a ``doc_id``
    are treated as one document, using the maximum of their texts. Rows with a null id are omitted.
    Other columns are ignored. Shingles are compared by their 57-bit hashes.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be in (0, 1]."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = _materialize_and_clean_shuffles(
        DocumentChunks(docs, chunk_bytes).with_frequencies(
            partial(_extract_shingles, width=width),
            partial(_build_ranked_sets, threshold=exact_threshold),
            _SETS_SCHEMA,
        )
    )
    blocks = _pack_blocks(_group_identical_sets(sets), block_documents)
    if count_links or blocks.filter(col("turn") >= _MAX_BLOCKS_FOR_ALL_PAIRS).isEmpty():
        pairs = _find_candidate_block_pairs(
            blocks, exact_threshold, skip_own_family=False
        )
        edges = _find_similarity_edges(blocks, pairs, exact_threshold, also_within=True)
    else:
        edges = _find_spanning_edges(blocks, exact_threshold, block_documents)
    doc_keys = sets.select("doc_id", "n_shingles", "twin")
    result = salted_lookup_join(
        doc_keys,
        _summarize_duplicate_groups(blocks, edges),
        ["twin"],
        spread_by="doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the lowest id in each component found by ``jaccard_join``.

    Rows with a null id or no words are always kept. Rows that share an id are kept or dropped
    together.
    """
    components = jaccard_join(docs, width, threshold, count_links=False)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.alias("doc").join(
        duplicate_ids.alias("later"), expr("doc.doc_id = later.doc_id"), "anti"
    )
