"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Implements Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013),
vectorized over blocks of tuples. A suffix is *L-type* if it is greater than the next one and
*S-type* otherwise; an S-type suffix after an L-type one is *leftmost S-type* (LMS, or "valley" in
attribute names). Given the sorted LMS suffixes, one priority queue pass sorts the L-type suffixes,
and a pass in the opposite direction induces the S-type suffixes from those. The LMS suffixes are
sorted by recursing on a reduced text of at most half the length, which has one symbol for each LMS
substring (or "stretch"), the span from one LMS position to the next.

LCP values are limited to ``cap``. Data that grows with the text is stored subject to
``MemoryLimits``, so the text may be far larger than memory, up to three billion symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from airshed.llm.arrays import mark_run_starts
from airshed.llm.spilling import MemoryLimits, SpillingQueue

MAX_SYMBOLS = 3_000_000_000

# ``common`` is the LCP with the preceding suffix in the order of the current pass.
SUFFIX_DTYPE = np.dtype([("position", np.uint32), ("common", np.uint32)])
_QUEUE_ENTRY_DTYPE = np.dtype([("key", np.int64), *SUFFIX_DTYPE.descr])


def _to_structured_array(
    dtype: np.dtype, *columns: np.ndarray | list[int] | int
) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _extend_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    cap: np.ndarray | int,
) -> np.ndarray:
    """Return the capped LCP of each suffix pair, skipping the first ``known_lcp`` symbols."""
    cap = np.minimum(cap, len(text) - np.maximum(left, right))
    lcp = np.minimum(known_lcp, cap)
    active = np.flatnonzero(lcp < cap)
    while len(active):
        active = active[
            text[left[active] + lcp[active]] == text[right[active] + lcp[active]]
        ]
        lcp[active] += 1
        active = active[lcp[active] < cap[active]]
    return lcp


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values`` in each inclusive ``[low, high]``, using a sparse table."""
    levels = np.frexp(high - low + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row = levels * len(values)
    return np.minimum(table.take(row + low), table.take(row + high + 1 - (1 << levels)))


def _argsort_chains(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, breaking ties by the sort order of ``parents``."""
    order = np.argsort(keys, kind="stable")
    unresolved = np.arange(len(keys))
    sort_keys = keys[order]
    rank = np.empty(len(keys), np.int64)
    while True:
        is_run_start = mark_run_starts(sort_keys)
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(unresolved):
            return order
        tied = order[unresolved]
        sort_keys = rank[tied] * len(keys) + rank[parents[tied]]
        tie_order = np.argsort(sort_keys)
        order[unresolved], sort_keys, parents = (
            tied[tie_order],
            sort_keys[tie_order],
            parents[parents],
        )


class _InductionPass:
    """One induced sorting pass, in which each suffix is *induced* by the next suffix in the text.

    Queue entries are keyed by first symbol, then by logical timestamp. An induced suffix takes the
    time at which its inducer was dequeued; the input *seeds* take times later than all of those.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        cap: int,
        memory: MemoryLimits,
        upward: bool,
    ):
        self._text = text
        self._alphabet = alphabet_size
        self._cap = cap
        self._memory, self._upward = memory, upward
        self._queue = SpillingQueue(memory)
        self._late = len(text) + 2
        self._period = 2 * self._late
        # For each symbol, the last time a suffix starting with it was induced, or 0 if never.
        self._last_induced = memory.zeros(alphabet_size, np.uint32)
        # Monotonic stack of past timestamps and their LCPs, each smaller than every later LCP.
        self._low_times = np.empty(0, np.int64)
        self._lows = np.empty(0, np.min_scalar_type(cap + 1))
        self._now, self._previous = 2, len(text)
        if upward:
            # The empty suffix induces the last suffix at time 1.
            self._last_induced[text[-1]] = 1
            self._queue.push(
                _to_structured_array(
                    _QUEUE_ENTRY_DTYPE,
                    [int(text[-1]) * self._period + 1],
                    len(text) - 1,
                    0,
                )
            )

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._text.take(positions).astype(np.int64)
        return symbols if self._upward else self._alphabet - 1 - symbols

    def _induce(
        self, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that induce their predecessor, and its first symbol."""
        prev_symbols = self._symbols(positions - 1)
        inducers = np.flatnonzero(
            (prev_symbols * self._period + self._late >= keys) & (positions > 0)
        )
        return inducers, prev_symbols[inducers]

    def run(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted blocks of seed and induced suffixes, with a mask of the induced ones."""
        self._queue.push(self._memory.collect(self._keyed(seeds), _QUEUE_ENTRY_DTYPE))
        while self._queue:
            block = self._next_block()
            positions = block["position"].astype(np.int64)
            timestamps = block["key"] % self._period
            inducers, symbols = self._induce(positions, block["key"])
            keys = np.sort(symbols * self._period + self._now + inducers)
            symbols, inducers = np.divmod(keys - self._now, self._period)
            in_block_rows = np.flatnonzero(timestamps == self._late)
            lcp = np.zeros(len(keys), np.uint32)
            if self._cap:
                self._compare_first_seeds(block, positions, timestamps)
                lcp = self._carry_prefixes(
                    block["common"], in_block_rows, inducers, symbols
                )
            self._queue.push(
                _to_structured_array(
                    _QUEUE_ENTRY_DTYPE, keys, positions[inducers] - 1, lcp
                )[len(in_block_rows) :]
            )
            self._now, self._previous = self._now + len(block), positions[-1]
            yield _to_structured_array(
                SUFFIX_DTYPE, positions, block["common"]
            ), timestamps <= self._late

    def _keyed(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        timestamp = self._late + 1
        for block in seeds:
            keys = (
                self._symbols(block["position"]) * self._period
                + timestamp
                + np.arange(len(block))
            )
            timestamp += len(block)
            yield _to_structured_array(
                _QUEUE_ENTRY_DTYPE, keys, block["position"], block["common"]
            )

    def _next_block(self) -> np.ndarray:
        """Pop the smallest entries, adding all they induce that sorts before the remaining queue."""
        generations = [self._queue.pop()]
        key_limit = (
            self._queue.least_key() if self._queue else self._alphabet * self._period
        )
        parents = [np.arange(len(generations[0]))]
        offset = 0
        while len(generations[-1]):
            positions = generations[-1]["position"].astype(np.int64)
            inducers, symbols = self._induce(positions, generations[-1]["key"])
            keys = symbols * self._period + self._late
            below_limit = np.flatnonzero(keys < key_limit)
            parents.append(offset + inducers[below_limit])
            offset += len(positions)
            generations.append(
                _to_structured_array(
                    _QUEUE_ENTRY_DTYPE,
                    keys[below_limit],
                    positions[inducers[below_limit]] - 1,
                    0,
                )
            )
        if not len(generations[1]):
            return generations[0]
        block = np.concatenate(generations)
        return block.take(_argsort_chains(block["key"], np.concatenate(parents)))

    def _compare_first_seeds(
        self, block: np.ndarray, positions: np.ndarray, timestamps: np.ndarray
    ):
        """Compute the LCP of each symbol's first seed by direct comparison.

        That seed follows an induced suffix, so its LCP is not known in advance.
        """
        first_seeds = np.flatnonzero((timestamps > self._late) & (block["common"] == 0))
        prev_positions = np.where(
            first_seeds > 0, positions[first_seeds - 1], self._previous
        )
        block["common"][first_seeds] = _extend_lcp(
            self._text, prev_positions, positions[first_seeds], 0, self._cap
        )

    def _carry_prefixes(
        self,
        block_lcp: np.ndarray,
        in_block_rows: np.ndarray,
        inducers: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs of the suffixes a block induces, and complete ``block_lcp`` in place.

        For adjacent suffixes with the same first symbol, the LCP is one plus that of their
        inducers, which is the range minimum of the LCPs between those inducers. The first induced
        suffixes are already in the block, at ``in_block_rows``. Their LCPs depend on each other,
        so they are lowered iteratively until they reach a fixed point.
        """
        is_run_start = mark_run_starts(symbols)
        stack_size = len(self._lows)
        last_induced_times = self._last_induced[symbols[is_run_start]]
        high = stack_size + inducers
        low = np.roll(high, 1) + 1
        low[is_run_start] = np.searchsorted(
            self._low_times, last_induced_times, "right"
        )
        max_lcp = np.full(len(symbols), self._cap, self._lows.dtype)
        max_lcp[np.flatnonzero(is_run_start)[last_induced_times == 0]] = 0
        lcp_values = np.concatenate([self._lows, block_lcp.astype(max_lcp.dtype)])

        def compute_induced_lcp(row_slice: slice) -> np.ndarray:
            return np.minimum(
                _range_minima(lcp_values, low[row_slice], high[row_slice]) + 1,
                max_lcp[row_slice],
            )

        in_block_slice = slice(len(in_block_rows))
        induced_lcp = max_lcp[: len(in_block_rows)]
        while len(in_block_rows):
            lcp_values[stack_size + in_block_rows] = prev_estimate = induced_lcp
            induced_lcp = compute_induced_lcp(in_block_slice)
            if np.array_equal(induced_lcp, prev_estimate):
                break
        block_lcp[in_block_rows] = induced_lcp
        induced_lcp = np.concatenate(
            [induced_lcp, compute_induced_lcp(slice(len(in_block_rows), None))]
        )

        is_run_end = np.roll(is_run_start, -1)
        self._last_induced[symbols[is_run_end]] = self._now + inducers[is_run_end]
        stays_on_stack = mark_run_starts(np.minimum.accumulate(lcp_values[::-1]))[::-1]
        self._low_times = np.append(
            self._low_times, self._now + np.arange(len(block_lcp))
        )[stays_on_stack]
        self._lows = lcp_values[stays_on_stack]
        return induced_lcp


def _reverse_suffix_blocks(
    blocks: Iterable[np.ndarray], memory: MemoryLimits
) -> Iterator[np.ndarray]:
    """Yield the suffixes in reverse order, shifting each LCP to refer to the new predecessor."""
    suffixes = memory.collect(blocks, SUFFIX_DTYPE)[::-1]
    carry_lcp = 0
    for block_slice in memory.blocks(len(suffixes)):
        block = suffixes[block_slice]
        yield _to_structured_array(
            SUFFIX_DTYPE, block["position"], np.append(carry_lcp, block["common"][:-1])
        )
        carry_lcp = block["common"][-1]


def _iter_lms_positions_reversed(
    text: np.ndarray, memory: MemoryLimits
) -> Iterator[np.ndarray]:
    """Yield the LMS positions, last to first: where the text has decreased and next increases."""
    next_is_s_type = False
    for block_slice in reversed(list(memory.blocks(len(text) - 1))):
        symbols = text[block_slice]
        next_symbols = text[1:][block_slice]
        change_points = np.flatnonzero(symbols != next_symbols)
        is_s_type = np.append(
            symbols[change_points] < next_symbols[change_points], next_is_s_type
        )
        yield (block_slice.start + 1 + change_points[~is_s_type[:-1] & is_s_type[1:]])[
            ::-1
        ]
        next_is_s_type = is_s_type[0]


class _RecursionLevel:
    """Suffix sorter for one level of the recursion: the original text or a reduced text."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, memory: MemoryLimits
    ) -> None:
        self._text = text
        self._alphabet = alphabet_size
        self._memory = memory
        self._valleys = memory.collect(
            _iter_lms_positions_reversed(text, memory), np.int64
        )[::-1]

    def descending(self, cap: int) -> Iterator[np.ndarray]:
        """Yield blocks of all suffixes in descending order."""
        return (block for block, _ in self._sweeps(self._sorted_valleys(cap), cap))

    def _sweeps(
        self, lms_blocks: Iterable[np.ndarray], cap: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        l_pass = _InductionPass(
            self._text, self._alphabet, cap, self._memory, upward=True
        )
        s_pass = _InductionPass(
            self._text, self._alphabet, cap, self._memory, upward=False
        )
        l_type_blocks = (
            block.compress(is_induced) for block, is_induced in l_pass.run(lms_blocks)
        )
        return s_pass.run(_reverse_suffix_blocks(l_type_blocks, self._memory))

    def _order_stretches(self) -> np.ndarray:
        """Return the LMS indices sorted by LMS substring. The seeds need not be fully sorted."""
        text = self._text
        lms_positions = self._valleys
        memory = self._memory
        lms_index_lookup = memory.zeros(len(text) // 2 + 1, np.uint32)
        for block_slice in memory.blocks(len(lms_positions)):
            lms_index_lookup[lms_positions[block_slice] // 2] = np.arange(
                block_slice.start, block_slice.stop
            )

        def iter_lms_indices() -> Iterator[np.ndarray]:
            for block, is_s_type in self._sweeps(self._valleys_by_symbol(), cap=0):
                positions = block["position"][is_s_type].astype(np.int64)
                yield lms_index_lookup[
                    positions[(positions > 0) & (text[positions - 1] > text[positions])]
                    // 2
                ]

        return memory.collect(iter_lms_indices(), np.uint32)[::-1]

    def _valleys_by_symbol(self) -> Iterator[np.ndarray]:
        queue = SpillingQueue(self._memory)
        for block_slice in self._memory.blocks(len(self._valleys)):
            positions = self._valleys[block_slice]
            keys = np.sort(
                self._text[positions].astype(np.int64) * len(self._text) + positions
            )
            queue.push(
                _to_structured_array(
                    _QUEUE_ENTRY_DTYPE, keys, keys % len(self._text), 0
                )
            )
        while queue:
            yield queue.pop()

    def _name_stretches(self, order: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the reduced text and its alphabet size. Equal LMS substrings get the same rank."""
        lms_positions = self._valleys
        last_index = len(order) - 1
        reduced_text = self._memory.zeros(len(order), np.uint32)
        rank = 0
        for block_slice in self._memory.blocks(last_index):
            lms_indices = order[block_slice.start : block_slice.stop + 1]
            starts = lms_positions[lms_indices]
            # The last LMS substring reaches the end of the text, so it is always unique.
            lengths = (
                lms_positions[np.minimum(lms_indices + 1, last_index)] - starts + 1
            )
            compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = (
                _extend_lcp(self._text, starts[:-1], starts[1:], 0, compare_lengths)
                < lengths[1:]
            )
            reduced_text[lms_indices[1:]] = rank + np.cumsum(differs)
            rank += int(differs.sum())
        return reduced_text, rank + 1

    def _sorted_valleys(self, cap: int) -> Iterator[np.ndarray]:
        lms_positions = self._valleys
        memory = self._memory
        if not len(lms_positions):
            return
        order = self._order_stretches()
        reduced_text, alphabet_size = self._name_stretches(order)
        if alphabet_size == len(reduced_text):
            sorted_blocks = (
                _to_structured_array(SUFFIX_DTYPE, order[block_slice], 0)
                for block_slice in memory.blocks(len(order))
            )
        else:
            # Each reduced symbol covers at least two original symbols, so half the cap is enough.
            sorted_blocks = _reverse_suffix_blocks(
                _RecursionLevel(reduced_text, alphabet_size, memory).descending(
                    -(-cap // 2)
                ),
                memory,
            )
        prev_position = len(self._text)
        for block in sorted_blocks:
            positions = lms_positions[block["position"]]
            known_lcp = lms_positions[block["position"] + block["common"]] - positions
            lcp = _extend_lcp(
                self._text,
                np.append(prev_position, positions[:-1]),
                positions,
                known_lcp,
                cap,
            )
            yield _to_structured_array(SUFFIX_DTYPE, positions, lcp)
            prev_position = positions[-1]


def iter_suffixes_descending(
    text: np.ndarray, cap: int, memory: MemoryLimits
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the bytes ``text`` in descending ``SUFFIX_DTYPE`` blocks."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(
            f"A text of {len(text)} bytes is too long for one suffix array."
        )
    return _RecursionLevel(text, 256, memory).descending(cap) if len(text) else iter(())
