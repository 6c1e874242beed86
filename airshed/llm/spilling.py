"""Arrays and a priority queue that spill to disk when they exceed a task's memory limit.

Like Spark's own spill files, these are written to the executor's local directories and are private
to one task. They are anonymous temporary files, so they are cleaned up even if the task fails.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Number of sorted runs merged at once.
_FAN_IN = 16


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def _mmap_array(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


@dataclass(frozen=True)
class MemoryLimits:
    """Per-task memory limits: the block size in items and the array spill threshold in bytes."""

    block: int = 1 << 15
    spill_bytes: int = 32 << 20

    def blocks(self, count: int) -> Iterator[slice]:
        """Yield block-sized slices covering ``count`` items."""
        return (
            slice(i, min(i + self.block, count)) for i in range(0, count, self.block)
        )

    def zeros(self, count: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a writable array of zeros, memory-mapped if it exceeds the spill threshold."""
        n_bytes = count * np.dtype(dtype).itemsize
        if n_bytes <= self.spill_bytes:
            return np.zeros(count, dtype)
        with _create_spill_file() as file:
            file.truncate(n_bytes)
            return _mmap_array(file, dtype)

    def collect(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate ``chunks``, spilling to disk if needed."""
        buffer = SpillableArray(self, dtype)
        for chunk in chunks:
            buffer.append(chunk)
        return buffer.finish()


class SpillableArray:
    """An append-only array that spills to disk once it exceeds the spill threshold."""

    def __init__(self, memory: MemoryLimits, dtype: DTypeLike) -> None:
        self._room = memory.spill_bytes
        self._dtype = dtype
        self._parts: list[np.ndarray] = []
        self._file: BinaryIO | None = None

    def append(self, chunk: np.ndarray) -> None:
        """Append ``chunk`` to the array."""
        self._parts.append(np.array(chunk, self._dtype))
        self._room -= self._parts[-1].nbytes
        if self._room < 0:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._parts)
            self._parts.clear()

    def finish(self) -> np.ndarray:
        """Return all appended data as one array, memory-mapped if it was spilled."""
        if self._file is None:
            return np.concatenate([np.empty(0, self._dtype), *self._parts])
        with self._file as file:
            return _mmap_array(file, self._dtype)


def _pop_smallest(runs: list[np.ndarray], count: int) -> np.ndarray:
    """Pop roughly the ``count`` smallest records from sorted runs, using a sampled cutoff key."""
    step = max(count // (2 * _FAN_IN), 1)
    sample = np.sort(
        np.concatenate([run["key"][step - 1 : count : step] for run in runs])
    )
    cutoff_rank = count // step
    cutoff = (
        sample[cutoff_rank - 1]
        if len(sample) >= cutoff_rank
        else np.iinfo(np.int64).max
    )
    splits = [np.searchsorted(run["key"], cutoff, "right") for run in runs]
    popped = np.concatenate([run[:split] for run, split in zip(runs, splits) if split])
    runs[:] = [run[split:] for run, split in zip(runs, splits) if split < len(run)]
    return popped.take(np.argsort(popped["key"], kind="stable"))


class SpillingQueue:
    """An external-memory priority queue of records with a unique ``key``, accessed in blocks.

    Records are stored as sorted runs. When there are too many runs, the shortest are merged into
    one, which spills to disk if it is large. This bounds the number and size of in-memory runs.
    """

    def __init__(self, memory: MemoryLimits) -> None:
        self._memory = replace(memory, spill_bytes=memory.spill_bytes // _FAN_IN)
        self._runs: list[np.ndarray] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def least_key(self) -> int:
        """Return the smallest key without removing it."""
        return int(min(run["key"][0] for run in self._runs))

    def pop(self) -> np.ndarray:
        """Remove and return a block of the smallest records, sorted by key."""
        return _pop_smallest(self._runs, self._memory.block)

    def push(self, run: np.ndarray) -> None:
        """Add a sorted run: one block of records, or any number if they are already on disk."""
        if len(run):
            self._runs.append(run)
        if len(self._runs) >= 2 * _FAN_IN:
            self._runs.sort(key=len)
            shortest = self._runs[:_FAN_IN]
            self._runs[:_FAN_IN] = [
                self._memory.collect(self._merge(shortest), run.dtype)
            ]

    def _merge(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        while runs:
            yield _pop_smallest(runs, self._memory.block)
