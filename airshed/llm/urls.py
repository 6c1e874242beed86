"""URL filtering with host and path allow/block rules, for rule lists of any size.

Spark sorts the rules by the 64-bit xxhash of ``host + path`` and writes them to part files of
bounded size. The files are distributed to every executor and memory-mapped, so all of its workers
share them. A URL is looked up under each combination of parent domain and rule path length: a
vectorised binary search matches the digests, and a string comparison rules out hash collisions.

If the rule list is too large for an executor, it stays in shared storage and the URLs are matched
with a shuffle join instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from airshed.llm.arrays import lengths_to_segment_ids, concat_ranges, mark_run_starts
from airshed.llm.lookups import salted_lookup_join
from airshed.llm.words import let, null_to_empty
from airshed.llm.workers import ship_library
from airshed.sources import files
from airshed.sources.scratch import materialize, get_scratch_root

VERDICTS = ("allow", "block")

# Maximum index size on each executor's local disk, on the order of a hundred million rules.
MAX_INDEX_BYTES = 8 << 30
RULES_PER_PART = 1 << 20
# Bytes per stored rule for its digest, string offset and verdict.
_RULE_OVERHEAD = 13

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _digest(key: Column, bits: int) -> Column:
    return shiftright(xxhash64(key), 64 - bits)


@dataclass(frozen=True)
class RuleIndex:
    """Names of the sorted part files on the executors, plus the metadata to build lookup keys.

    If the rule list is too large to distribute, ``parts`` is empty and ``unsent`` holds the rules.
    """

    parts: tuple[str, ...]
    path_lengths: tuple[int, ...]
    max_labels: int
    digest_bits: int
    unsent: DataFrame | None = None


def build_index(
    rules: DataFrame,
    *,
    part_rules: int = RULES_PER_PART,
    max_bytes: int = MAX_INDEX_BYTES,
    digest_bits: int = 64,
) -> RuleIndex:
    """Sort ``rules`` (``host``, ``path``, ``verdict``) and distribute them to the executors.

    A null path is treated as empty and matches every URL on the host. If duplicate rules conflict,
    ``block`` takes precedence. A missing host or unknown verdict raises ``ValueError``. Lists larger
    than ``max_bytes`` are not distributed, and lowering ``digest_bits`` causes more hash collisions;
    neither affects the verdicts.

    The part files remain in shared storage because executors that start later also fetch them.
    """
    spark = rules.sparkSession
    host = _ascii_lower(col("host"))
    path = null_to_empty("path")
    verdict = col("verdict")
    is_valid = host.rlike("^[^/]+$") & path.rlike("^(/|$)") & verdict.isin(*VERDICTS)
    entries = materialize(
        rules.groupBy(concat(host, path).alias("rule")).agg(
            F.max(verdict == "block").alias("blocks"),
            F.max(F.length(path)).alias("path_length"),
            F.max(regexp_count(host, lit(r"\.")) + 1).alias("labels"),
            F.min(is_valid.eqNullSafe(True)).alias("is_sound"),
        )
    )
    index_bytes, path_lengths, max_labels, all_valid = entries.agg(
        F.sum(octet_length("rule") + _RULE_OVERHEAD),
        sort_array(collect_set("path_length")),
        F.max("labels"),
        F.min("is_sound"),
    ).first()
    if all_valid is False:
        raise ValueError(
            "A rule needs a host, a path that starts with / if any, and a verdict."
        )
    metadata = tuple(path_lengths), max_labels or 1, digest_bits
    if (index_bytes or 0) > max_bytes:
        return RuleIndex((), *metadata, unsent=entries.select("rule", "blocks"))

    index_dir = f"{get_scratch_root(spark)}/airshed-url-rules/{uuid4().hex}"
    digests = entries.select(
        _digest(col("rule"), digest_bits).alias("digest"), "rule", "blocks"
    )
    digests.orderBy("digest").write.option("maxRecordsPerFile", part_rules).parquet(
        index_dir
    )
    parts = tuple(
        name for name in files.list_names(spark, index_dir) if name.startswith("part-")
    )
    for name in parts:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{index_dir}/{name}"))
    return RuleIndex(parts, *metadata)


def _mmap_part(name: str) -> pa.RecordBatch:
    """Memory-map a part file, converting it from Parquet to Arrow IPC on first use per executor."""
    parquet_path = Path(SparkFiles.get(name))
    arrow_path = parquet_path.with_suffix(".arrow")
    if not arrow_path.exists():
        part = pq.ParquetFile(parquet_path).read()
        tmp_path = f"{arrow_path}.{uuid4().hex}"
        with pa.ipc.new_file(tmp_path, part.schema) as writer:
            writer.write(
                pa.record_batch([c.combine_chunks() for c in part.columns], part.schema)
            )
        os.replace(tmp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(str(arrow_path))).get_batch(0)


def _find_first_match(
    candidates: pa.ListArray, parts: list[pa.RecordBatch]
) -> pa.StructArray:
    """Return the first matching ``rule`` and its ``blocks`` flag for each list of candidates."""
    flattened = candidates.flatten()
    keys = flattened.field("key")
    digests = flattened.field("digest").to_numpy()
    order = np.argsort(digests)
    digests = digests[order]
    is_match, is_blocked = np.zeros((2, len(flattened) + 1), bool)
    for part in filter(len, parts):
        part_digests = part["digest"].to_numpy()
        in_range = slice(
            digests.searchsorted(part_digests[0]),
            digests.searchsorted(part_digests[-1], "right"),
        )
        starts = np.searchsorted(part_digests, digests[in_range])
        counts = np.searchsorted(part_digests, digests[in_range], "right") - starts
        key_indices = order[in_range][lengths_to_segment_ids(counts)]
        rules = part.take(concat_ranges(starts, counts))
        is_equal = pc.equal(keys.take(key_indices), rules["rule"]).to_numpy(
            zero_copy_only=False
        )
        is_match[key_indices[is_equal]] = True
        is_blocked[key_indices[is_equal]] = rules["blocks"].to_numpy(
            zero_copy_only=False
        )[is_equal]

    matches = np.flatnonzero(is_match)
    row_indices = lengths_to_segment_ids(pc.list_value_length(candidates).to_numpy())[
        matches
    ]
    best = np.full(len(candidates), -1)
    best[row_indices[mark_run_starts(row_indices)]] = matches[
        mark_run_starts(row_indices)
    ]
    fields = keys.take(pa.array(best, mask=best < 0)), pa.array(
        is_blocked[best], mask=best < 0
    )
    return pa.StructArray.from_arrays(fields, ["rule", "blocks"])


def _build_candidate_rules(host: Column, path: Column, index: RuleIndex) -> Column:
    """Build the rule keys that could match a URL, with their digests, in order of precedence."""
    path_lengths = lit(list(index.path_lengths)).cast("array<int>")

    def build_candidate(domain: Column, length: Column) -> Column:
        key = concat(domain, left(path, length))
        return struct(
            F.length(key).alias("length"),
            F.length(domain).alias("host_length"),
            key.alias("key"),
            _digest(key, index.digest_bits).alias("digest"),
        )

    def build_domain_candidates(labels: Column, n_labels: Column) -> Column:
        domain = array_join(F.slice(labels, -n_labels, n_labels), ".")
        prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))
        return transform(prefix_lengths, lambda length: build_candidate(domain, length))

    def build_all_candidates(labels: Column) -> Column:
        label_counts = sequence(lit(1), least(size(labels), lit(index.max_labels)))
        return flatten(
            transform(
                label_counts, lambda n_labels: build_domain_candidates(labels, n_labels)
            )
        )

    return sort_array(let(split(host, r"\."), build_all_candidates), asc=False)


def _match_via_index(pages: DataFrame, index: RuleIndex) -> DataFrame:
    """Set ``rule`` to the best match and its ``blocks`` flag, using the executor-local index."""
    ship_library(pages.sparkSession)

    @arrow_udf("rule string, blocks boolean")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = [_mmap_part(name) for name in index.parts]
        for candidates in batches:
            yield _find_first_match(candidates, parts)

    # Spark cannot pass nested lambdas to an Arrow UDF, so use explode to evaluate them separately.
    candidate_rules = explode(
        array(_build_candidate_rules(col("host"), col("path"), index))
    )
    return pages.withColumn("rule", candidate_rules).withColumn(
        "rule", match_rules("rule")
    )


def _match_via_join(pages: DataFrame, index: RuleIndex) -> DataFrame:
    """Like ``_match_via_index``, but join with ``index.unsent``, salted to avoid skew by host."""
    # Materialize so that the generated row ids are stable.
    pages_with_id = materialize(
        pages.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    keys = _build_candidate_rules(col("row.host"), col("row.path"), index)["key"]
    candidates = pages_with_id.select(
        "number", posexplode(keys).alias("precedence", "rule")
    )
    best_matches = (
        salted_lookup_join(candidates, index.unsent, ["rule"], spread_by="number")
        .filter(col("blocks").isNotNull())
        .groupBy("number")
        .agg(min_by(struct("rule", "blocks"), "precedence").alias("best"))
    )
    row = col("row").withField("rule", col("best"))
    return (
        pages_with_id.join(best_matches, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule wins, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. All rows and other columns are preserved. No
    shuffle is required unless the rule list was too large to distribute.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    matched = (
        _match_via_index(parsed, index)
        if index.unsent is None
        else _match_via_join(parsed, index)
    )
    best = col("rule")
    verdict = (
        when(best["blocks"], "block").when(~best["blocks"], "allow").otherwise(default)
    )
    return matched.withColumns({"rule": best["rule"], "verdict": verdict})
