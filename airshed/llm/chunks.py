"""Hash-partition a corpus into chunks of a few megabytes and count keys across all chunks.

Counting n-grams with one row per occurrence, then joining the counts back, shuffles many times the
size of the corpus. Instead, each chunk sends each distinct key once, as four bytes in a packed
array, and receives one byte back. A key found in every document thus costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from pyspark.sql.group import GroupedData

from airshed.llm.arrays import get_string_buffers, to_binary_array, mark_run_starts
from airshed.llm.words import null_to_empty
from airshed.llm.workers import ship_library
from airshed.operators.joins import get_shuffle_partitions

CHUNK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that chunks of empty documents are bounded too.
_ROW_BYTES = 64


class KeyedChunk(Protocol):
    """A chunk as parsed by an operator. ``keys`` are uniformly distributed uint64 hashes."""

    keys: np.ndarray


def _extract_documents(chunk: pa.Table) -> tuple[np.ndarray, pa.Array]:
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "descending")])
    chunk = chunk.filter(mark_run_starts(chunk["doc_id"].to_numpy()))
    return chunk["doc_id"].to_numpy(), chunk["text"].combine_chunks()


def _build_key_lookups(chunk_id: int, keys: np.ndarray, num_buckets: int) -> pa.Table:
    """Pack a chunk's distinct keys and their counts, bucketed by each key's upper 32 bits."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    bucket_ids = ((distinct_keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
    offsets = np.append(np.flatnonzero(mark_run_starts(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "asker": np.full(len(offsets) - 1, chunk_id),
            "tags": to_binary_array(distinct_keys.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _answers(lookups: pa.Table) -> pa.Table:
    """Return ``floor(log2(total count))`` for each key in one bucket's lookups."""
    offsets, tags = get_string_buffers(lookups["tags"].combine_chunks())
    _, counts = get_string_buffers(lookups["counts"].combine_chunks())
    _, key_indices = np.unique(tags.view(np.uint32), return_inverse=True)
    log_counts = np.log2(np.bincount(key_indices, counts.view(np.uint32))).astype(
        np.uint8
    )[key_indices]
    packed = to_binary_array(log_counts, offsets // np.dtype(np.uint32).itemsize)
    return lookups.select(["bucket", "asker"]).append_column("magnitudes", packed)


class DocumentChunks:
    """Documents with a non-null ``doc_id``, hash-partitioned by that id into ``count`` chunks.

    A chunk's contents are independent of the input partitioning, so a retried task sees the same
    chunk. Callbacks receive the ids in ascending order along with their texts. Null text is treated
    as empty, and rows are deduplicated by id, keeping the lexicographically greatest text.
    """

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> None:
        ship_library(docs.sparkSession)
        self._docs = docs.select(
            col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        ).filter(col("doc_id").isNotNull())
        total_bytes = (
            self._docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        self.count = total_bytes // chunk_bytes + 1
        self._tasks = min(self.count, get_shuffle_partitions(docs))

    def _grouped(self, df: DataFrame, group_id: Column) -> GroupedData:
        """Group by ``group_id``, assigning groups to partitions round-robin.

        With so few groups, hash partitioning would give some tasks twice the load.
        """
        grouped_df = df.withColumn("group", group_id.cast("int"))
        return grouped_df.repartitionById(self._tasks, "group").groupBy("group")

    def _by_chunk(self, df: DataFrame) -> GroupedData:
        return self._grouped(df, pmod(xxhash64("doc_id"), self.count))

    def with_frequencies[K: KeyedChunk](
        self,
        parse_fn: Callable[[np.ndarray, pa.Array], K],
        process_fn: Callable[[K, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the rows of ``process_fn(parse_fn(ids, texts), log_counts)`` for every chunk.

        ``log_counts`` holds ``floor(log2(count))`` of each key's corpus-wide count, and is
        consistent across chunks. About one key in ten thousand collides with another, so a value
        may be an overestimate but never an underestimate: 0 guarantees that a key is unique.
        """
        num_buckets = self.count

        def build_lookups(chunk: pa.Table) -> pa.Table:
            return _build_key_lookups(
                chunk["group"][0].as_py(),
                parse_fn(*_extract_documents(chunk)).keys,
                num_buckets,
            )

        def process_chunk(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
            parsed_chunk = parse_fn(*_extract_documents(chunk))
            log_counts = b"".join(
                frequencies.sort_by("bucket")["magnitudes"].to_pylist()
            )
            _, key_indices = np.unique(parsed_chunk.keys, return_inverse=True)
            return process_fn(
                parsed_chunk, np.frombuffer(log_counts, np.uint8)[key_indices]
            )

        lookups_df = self._by_chunk(self._docs).applyInArrow(
            build_lookups, "bucket bigint, asker bigint, tags binary, counts binary"
        )
        frequencies_df = self._grouped(lookups_df, col("bucket")).applyInArrow(
            _answers, "bucket bigint, asker bigint, magnitudes binary"
        )
        cogrouped = self._by_chunk(self._docs).cogroup(
            self._grouped(frequencies_df, col("asker"))
        )
        return cogrouped.applyInArrow(process_chunk, schema)

    def with_rows(
        self,
        df: DataFrame,
        process_fn: Callable[[np.ndarray, pa.Array, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the rows of ``process_fn(ids, texts, chunk_rows)`` for every chunk.

        ``chunk_rows`` holds the rows of ``df`` whose ``doc_id`` hashes to that chunk.
        """

        def process_chunk(chunk: pa.Table, chunk_rows: pa.Table) -> pa.Table:
            return process_fn(*_extract_documents(chunk), chunk_rows)

        return (
            self._by_chunk(self._docs)
            .cogroup(self._by_chunk(df))
            .applyInArrow(process_chunk, schema)
        )
