"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``length`` bytes. A suffix array of the whole corpus would not fit on
one machine, so windows are sharded such that identical windows land in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of the short substrings it contains.
   Windows that share an anchor position form a *segment*, so all windows in a segment are distinct.
   Segments whose anchor is unique in the corpus need no further processing.
2. The remaining segments are shuffled by anchor. Identical segments are deduplicated to the
   earliest occurrence, first per chunk and then per shard, so a passage found in every document
   costs no more than a rare one. Hot anchors are split to avoid skew: each of their windows is
   partitioned by its own hash.
3. Each shard sorts the suffixes of its segments by external induced sorting. Adjacent suffixes with
   a common prefix of ``length`` bytes start with the same window, and all but the earliest are
   duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, first, lag, last, lit, octet_length, when

from airshed.llm import arrays
from airshed.llm.chunks import CHUNK_BYTES, DocumentChunks
from airshed.llm.induced_sort import iter_suffixes_descending
from airshed.llm.spilling import MemoryLimits, SpillableArray
from airshed.llm.words import null_to_empty

# Anchors with at least 2 ** HOT_MAGNITUDE segments (a few megabytes) are split to avoid skew.
HOT_MAGNITUDE = 15
# Number of windows hashed at a time, small enough to fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_SEGMENTS_PER_BATCH = 1 << 17

_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint"
_SPAN_ARRAY_TYPE = "array<struct<start:bigint, stop:bigint>>"
# A segment's end offset in the shard text, its source document and its end offset in that document.
_LOCATION_DTYPE = np.dtype(
    [("end", np.int64), ("doc_id", np.int64), ("stop", np.int64)]
)


@dataclass
class _Segments:
    """A chunk's concatenated texts, with each segment's start offset, window count and anchor."""

    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the anchor at each."""
    hashes, gram_size = data.astype(np.uint64), 1
    while gram_size * 2 <= length // 3:
        factor = np.uint64(pow(int(arrays.GOLDEN_GAMMA), gram_size, 1 << 64))
        hashes = hashes[:-gram_size] * factor + hashes[gram_size:]
        gram_size = gram_size * 2
    hashes = arrays.mix64(hashes)
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    position_bits = (_SCAN_WINDOWS + length).bit_length()
    minima = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    width, target_width = 1, length - gram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    run_starts = np.flatnonzero(arrays.mark_run_starts(minima))
    return run_starts, arrays.mix64(hashes[minima[run_starts] % (1 << position_bits)])


def _build_segments(ids: np.ndarray, texts: pa.Array, length: int) -> _Segments:
    offsets, data = arrays.get_string_buffers(texts)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _SCAN_WINDOWS):
        windows, block_anchors = _find_anchors(
            data[offset : offset + _SCAN_WINDOWS + length - 1], length
        )
        run_starts.append(offset + windows)
        anchors.append(block_anchors)
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    # Windows starting at or after a document's limit would extend into the next document.
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, limits]))
    bounds = bounds[arrays.mark_run_starts(bounds)]
    is_within_doc = (
        bounds[:-1] < limits[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][is_within_doc]
    n_windows = np.diff(bounds)[is_within_doc]
    keys = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return _Segments(ids, offsets, data, starts, n_windows, keys)


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per document. Offsets are relative to the chunk start."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_span_start = arrays.mark_run_starts(doc_indices)
    is_span_start[1:] |= starts[1:] > max_stops[:-1]
    return (
        doc_indices[is_span_start],
        starts[is_span_start],
        max_stops[np.roll(is_span_start, -1)],
    )


def _find_candidate_segments(
    segments: _Segments, magnitudes: np.ndarray, length: int, hot_magnitude: int
) -> pa.Table:
    """Return a chunk's candidate segments, plus known duplicate spans with a null ``segment``."""
    byte_windows = sliding_window_view(
        np.pad(segments.data, (0, 2 * length)), 2 * length
    )
    duplicate_spans = [np.empty((2, 0), np.int64)]

    def deduplicate(
        starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        content = byte_windows[starts][np.arange(2 * length) < sizes[:, None]]
        encoded = arrays.to_binary_array(
            content, arrays.lengths_to_offsets(sizes)
        ).dictionary_encode()
        is_first = arrays.mark_run_starts(
            np.maximum.accumulate(encoded.indices.to_numpy())
        )
        duplicate_spans.append(np.stack([starts, starts + sizes])[:, ~is_first])
        return is_first, encoded.dictionary

    def get_doc_indices(starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(segments.offsets, starts, "right") - 1

    def build_table(
        starts: np.ndarray, stops: np.ndarray, anchors: np.ndarray, content: pa.Array
    ):
        doc_indices = get_doc_indices(starts)
        doc_starts = segments.offsets[doc_indices]
        columns = [
            segments.ids[doc_indices],
            starts - doc_starts,
            stops - doc_starts,
            anchors.view(np.int64),
        ]
        return pa.table(
            [*columns, content], ["doc_id", "start", "stop", "anchor", "segment"]
        )

    def iter_candidates(rows: np.ndarray) -> Iterator[pa.Table]:
        starts = segments.starts[rows]
        n_windows = segments.n_windows[rows]
        is_first, content = deduplicate(starts, n_windows + length - 1)
        is_cold = magnitudes[rows] < hot_magnitude
        cold = np.flatnonzero(is_first & is_cold)
        hot = np.flatnonzero(is_first & ~is_cold)
        stops = starts[cold] + n_windows[cold] + length - 1
        anchors = segments.keys[rows[cold]]
        yield build_table(
            starts[cold], stops, anchors, content.filter(is_cold[is_first])
        )
        for batch_slice in arrays.slices_by_size(n_windows[hot], _SEGMENTS_PER_BATCH):
            windows = arrays.concat_ranges(
                starts[hot[batch_slice]], n_windows[hot[batch_slice]]
            )
            is_first, content = deduplicate(windows, np.full(len(windows), length))
            windows = windows[is_first]
            yield build_table(
                windows, windows + length, arrays.hash_strings(content), content
            )

    candidate_rows = np.flatnonzero(magnitudes)
    tables = []
    for offset in range(0, len(candidate_rows), _SEGMENTS_PER_BATCH):
        tables.extend(
            iter_candidates(candidate_rows[offset : offset + _SEGMENTS_PER_BATCH])
        )
    starts, stops = np.hstack(duplicate_spans)
    doc_indices, starts, stops = _merge_spans(get_doc_indices(starts), starts, stops)
    partition_keys = arrays.mix64(segments.ids[doc_indices].astype(np.uint64))
    tables.append(
        build_table(starts, stops, partition_keys, pa.nulls(len(starts), pa.binary()))
    )
    return pa.concat_tables(tables)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Convert duplicate segments to spans, and drop segments whose anchor has no other segment."""
    segment = col("segment")
    anchor_window = Window.partitionBy("anchor").orderBy(segment, "doc_id", "start")
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = segment.isNull() | segment.eqNullSafe(
        lag(segment).over(anchor_window)
    )
    is_singleton = (
        first(segment).over(full_window).eqNullSafe(last(segment).over(full_window))
    )
    return (
        segments.withColumns({"is_repeat": is_duplicate, "is_alone": is_singleton})
        .filter("is_repeat OR NOT is_alone")
        .select(
            "doc_id", "start", "stop", when(~col("is_repeat"), segment).alias("segment")
        )
    )


def _mark_repeats(
    text: np.ndarray, locations: np.ndarray, length: int, memory: MemoryLimits
) -> np.ndarray:
    """Return a mask of the shard text positions whose window also occurs earlier in the corpus."""
    is_duplicate = memory.zeros(len(text), bool)
    # A group of identical windows can span blocks, so carry over the last group's earliest window.
    carryover = np.empty(0, np.int64)
    for block in iter_suffixes_descending(text, length, memory):
        positions = np.append(carryover, block["position"])
        is_group_start = np.append(
            np.ones(len(carryover), bool), block["common"] < length
        )
        groups = np.cumsum(is_group_start)
        last_group = groups[-1]
        may_have_duplicate = ~is_group_start | np.append(~is_group_start[1:], True)
        positions = positions[may_have_duplicate]
        groups = groups[may_have_duplicate]

        location = locations.take(np.searchsorted(locations["end"], positions, "right"))
        remaining_bytes = location["end"] - positions
        order = np.lexsort(
            (location["stop"] - remaining_bytes, location["doc_id"], groups)
        )
        order = order[remaining_bytes[order] >= length]
        positions = positions[order]
        groups = groups[order]
        is_earliest = arrays.mark_run_starts(groups)
        is_duplicate[positions[~is_earliest]] = True
        carryover = positions[is_earliest & (groups == last_group)]
    return is_duplicate


def _find_shard_spans(
    batches: Iterator[pa.RecordBatch], length: int, memory: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans: those already known and those found by suffix sorting."""
    text = SpillableArray(memory, np.uint8)
    locations = SpillableArray(memory, _LOCATION_DTYPE)
    size = 0
    for batch in batches:
        yield batch.filter(batch["segment"].is_null()).drop_columns("segment")
        segments = batch.drop_null()
        if len(segments):
            offsets, data = arrays.get_string_buffers(segments["segment"])
            source_columns = [segments[name].to_numpy() for name in ("doc_id", "stop")]
            locations.append(
                np.rec.fromarrays(
                    [size + offsets[1:], *source_columns], _LOCATION_DTYPE
                )
            )
            text.append(data)
            size += len(data)
    locations = locations.finish()
    is_duplicate = _mark_repeats(text.finish(), locations, length, memory)
    for block in memory.blocks(size):
        positions = block.start + np.flatnonzero(is_duplicate[block])
        segment_indices = np.searchsorted(locations["end"], positions, "right")
        is_span_start = arrays.mark_run_starts(
            segment_indices, positions - np.arange(len(positions))
        )
        location = locations.take(segment_indices[is_span_start])
        shift = location["stop"] - location["end"]
        span = (
            positions[is_span_start] + shift,
            positions[np.roll(is_span_start, -1)] + shift + length,
        )
        yield pa.record_batch(
            [location["doc_id"].copy(), *span], ["doc_id", "start", "stop"]
        )


def _remove_spans(ids: np.ndarray, texts: pa.Array, spans: pa.Table) -> pa.Table:
    offsets, data = arrays.get_string_buffers(texts)
    doc_indices = np.searchsorted(ids, spans["doc_id"].to_numpy())
    starts, stops = (
        spans[name].to_numpy() + offsets[doc_indices] for name in ("start", "stop")
    )
    doc_indices, starts, stops = _merge_spans(doc_indices, starts, stops)
    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(doc_indices, stops - starts, len(ids)).astype(np.int64)
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], stops - offsets[doc_indices]], ["start", "stop"]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(ids) + 1)).astype(
        np.int32
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(span_offsets, removed_spans),
            "kept": arrays.to_binary_array(
                data[keep_mask], arrays.lengths_to_offsets(n_bytes - n_removed)
            ),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    *,
    memory: MemoryLimits = MemoryLimits(),
    chunk_bytes: int = CHUNK_BYTES,
    hot_magnitude: int = HOT_MAGNITUDE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as UTF-8 byte offsets
    (``start`` inclusive, ``stop`` exclusive) and the remaining bytes in ``kept``. That column is
    binary because a span boundary may split a multi-byte character. The keyword-only arguments
    affect the execution plan but never the result.

    Null text is treated as empty. Rows sharing a ``doc_id`` are treated as one document, using the
    maximum of their texts. Rows with a null id cannot be ordered, so their text is returned intact.
    Other columns are ignored.
    """
    if length < 1:
        raise ValueError("A repeat has one byte at least.")
    chunks = DocumentChunks(docs, chunk_bytes)
    segments = chunks.with_frequencies(
        partial(_build_segments, length=length),
        partial(_find_candidate_segments, length=length, hot_magnitude=hot_magnitude),
        f"{_SPAN_SCHEMA}, anchor bigint, segment binary",
    )
    shards = _deduplicate_segments(segments.repartition(chunks.count, "anchor"))
    spans = shards.mapInArrow(
        partial(_find_shard_spans, length=length, memory=memory), _SPAN_SCHEMA
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {_SPAN_ARRAY_TYPE}, kept binary"
    text_bytes = null_to_empty("text").cast("binary")
    null_id_docs = docs.filter(col("doc_id").isNull()).select(
        col("doc_id").cast("bigint"),
        octet_length(text_bytes),
        lit(0),
        array().cast(_SPAN_ARRAY_TYPE),
        text_bytes,
    )
    return chunks.with_rows(spans, _remove_spans, schema).union(null_id_docs)
