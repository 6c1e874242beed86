"""Prefix, length, positional and suffix filters for a Jaccard join over a bounded list of sets.

Each set is represented by its size and by the elements it shares with any other set, sorted in the
global order. The omitted elements are unique, so they sort first and never count towards an overlap.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from airshed.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

# Number of parts the suffix filter splits a suffix into, equivalent to three levels of bisection.
_SUFFIX_PARTS = 8


def min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach the Jaccard ``threshold``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return -(-(sizes + other_sizes) * numerator // (numerator + denominator))


def prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return how many of each set's ``n_shared`` elements must be probed to find all matches."""
    return n_shared - (sizes * threshold.numerator - 1) // threshold.denominator


class RankedSets:
    """A collection of sets with an inverted index over their prefixes."""

    def __init__(
        self, sizes: np.ndarray, elements: pa.ListArray, threshold: Fraction
    ) -> None:
        self._sizes, self._threshold = sizes, threshold
        self._lengths = np.diff(elements.offsets.to_numpy()).astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._prefixes = prefix_lengths(sizes, self._lengths, threshold)
        distinct, self._codes = np.unique(
            elements.flatten().to_numpy(), return_inverse=True
        )
        self._n_codes = len(distinct)
        self._owners = lengths_to_segment_ids(self._lengths)
        # Composite (set, element) keys are globally sorted, so one searchsorted covers many sets.
        self._places = self._owners * self._n_codes + self._codes
        prefix_positions = concat_ranges(self._starts, self._prefixes)
        self._index = prefix_positions[np.argsort(self._codes[prefix_positions])]
        self._index_codes = self._codes[self._index]

    def similar_to(self, probe_id: int, first: int) -> np.ndarray:
        """Return the indices, starting at ``first``, of the sets similar to set ``probe_id``."""
        probe = self._codes[self._starts[probe_id] :][: self._lengths[probe_id]]
        candidates, overlap, probe_pos, candidate_pos = self._prefix_matches(
            probe[: self._prefixes[probe_id]]
        )
        probe_size = self._sizes[probe_id]
        candidate_sizes = self._sizes[candidates]
        required = min_overlap(probe_size, candidate_sizes, self._threshold)

        passes_length = np.minimum(probe_size, candidate_sizes) >= required
        suffix_bound = np.minimum(
            len(probe) - probe_pos, self._lengths[candidates] - candidate_pos
        )
        keep = np.flatnonzero(
            (candidates >= first) & passes_length & (overlap + suffix_bound >= required)
        )
        if not len(keep):
            return keep
        suffix_bound = self._suffix_bound(
            probe, probe_pos[keep], candidates[keep], candidate_pos[keep]
        )
        keep = keep[overlap[keep] + suffix_bound >= required[keep]]
        return candidates[
            keep[self._overlaps(probe, candidates[keep]) >= required[keep]]
        ]

    def _prefix_matches(self, prefix: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sets whose prefixes intersect ``prefix``, and the size of each intersection.

        Also returns the position just past the last match, in the probe and in each candidate. The
        overlap before those positions is exact.
        """
        starts = np.searchsorted(self._index_codes, prefix)
        counts = np.searchsorted(self._index_codes, prefix, "right") - starts
        matches = self._index[concat_ranges(starts, counts)]
        set_ids = self._owners[matches]
        probe_pos, candidate_pos = np.zeros((2, len(self._sizes)), np.int64)
        np.maximum.at(probe_pos, set_ids, lengths_to_segment_ids(counts) + 1)
        np.maximum.at(candidate_pos, set_ids, matches - self._starts[set_ids] + 1)
        candidates = np.flatnonzero(probe_pos)
        return (
            candidates,
            np.bincount(set_ids)[candidates],
            probe_pos[candidates],
            candidate_pos[candidates],
        )

    def _suffix_bound(
        self,
        probe: np.ndarray,
        probe_pos: np.ndarray,
        candidates: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the overlap of the probe's suffix with each candidate's.

        Both are split at the same pivots, and each pair of parts adds at most the shorter length.
        """
        start = probe_pos.max()
        splits = (
            start
            + (len(probe) - start) * np.arange(1, _SUFFIX_PARTS + 1) // _SUFFIX_PARTS
        )
        pivots = candidates[:, None] * self._n_codes + probe[splits - 1]
        candidate_splits = (
            np.searchsorted(self._places, pivots, "right")
            - self._starts[candidates, None]
        )
        probe_part_sizes = np.diff(
            np.broadcast_to(splits, pivots.shape), prepend=probe_pos[:, None]
        )
        return np.minimum(
            probe_part_sizes, np.diff(candidate_splits, prepend=candidate_pos[:, None])
        ).sum(axis=1)

    def _overlaps(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self._n_codes, bool)
        in_probe[probe] = True
        lengths = self._lengths[candidates]
        is_match = in_probe[
            self._codes[concat_ranges(self._starts[candidates], lengths)]
        ]
        return np.add.reduceat(
            is_match, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
