"""Suffix array and LCP array construction for text shards, and shard merging by binary search."""

from __future__ import annotations

import numpy as np

from tallyloom.llm.batches import slices_by_size, run_start_mask
from tallyloom.llm.hashing import uint64_windows

# Two ranks and a position are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_SHARD_BYTES = 2**_INDEX_BITS - 1

_INITIAL_PREFIX_LENGTH = 5
_LANE_LENGTH = 32
_KEY_BATCH_BYTES = 2**21


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane 2007, "Faster Suffix Sorting"): suffixes that share
    their first h bytes form a group. Each round sorts the unsorted groups by the rank of the suffix
    h bytes ahead, which doubles h. Fully sorted groups are skipped in later rounds.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard has at most {MAX_SHARD_BYTES} bytes")
    positions = np.arange(len(data))
    # A group's rank is its first slot, 1-based so that 0 is reserved for the empty suffix.
    slots = positions.astype(np.int32) + 1
    ranks = np.zeros(len(data) + 1, np.int32)

    # The length distinguishes end of data from zero bytes; the bias preserves order in signed keys.
    prefixes = (uint64_windows(data, ">")[:-1] >> 24).view(np.int64) - 2**39
    lengths = np.minimum(len(data) - positions, _INITIAL_PREFIX_LENGTH)
    keys = (prefixes << 3 | lengths) << _INDEX_BITS | positions
    depth = _INITIAL_PREFIX_LENGTH
    while len(keys):
        keys.sort()
        starts = keys & MAX_SHARD_BYTES
        keys >>= _INDEX_BITS
        is_group_start = run_start_mask(keys)
        ranks[starts] = group_ranks = np.maximum.accumulate(slots * is_group_start)

        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots.take(unsorted)
        starts = starts.take(unsorted)
        keys = group_ranks.take(unsorted).astype(np.int64)
        for field in (ranks[depth:].take(starts), starts):
            keys <<= _INDEX_BITS
            keys |= field
        depth *= 2
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[ranks[:-1] - 1] = positions
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Kasai et al. 2001: in text order, the LCP drops by at most one from one suffix to the next, so
    comparison resumes from there. The text is split into short lanes to vectorize the scan.
    """
    size, chunks = len(data), uint64_windows(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_start = np.zeros(size, np.int32)
    lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(_LANE_LENGTH):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH].copy()
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            n_matched = lcp[active]
            diff_bits = (
                chunks[starts[active] + n_matched]
                ^ chunks[prev_starts[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            lcp[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < max_lcp[active])]
        lcp_by_start[step::_LANE_LENGTH] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_start[suffix_array]


def deduplicate_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the earliest offset in ``starts`` for each distinct window, sorted by content."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, length) < length)
    candidate_starts = np.full(len(data), len(data), np.int32)
    candidate_starts[starts] = starts
    earliest = np.minimum.reduceat(candidate_starts[suffix_array], group_starts)
    return earliest[earliest < len(data)].astype(np.int64)


class MergedWindows:
    """Distinct windows of all shards added so far, as one suffix array over the bytes they cover."""

    def __init__(self, length: int):
        self._length = length
        self._data = np.zeros(0, np.uint8)
        self._order = np.zeros(0, np.int64)
        self._heads = np.zeros(0, np.uint64)

    def add(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge a shard's ``deduplicate_windows`` output and return the starts of unseen windows."""
        prefixes = uint64_windows(data, ">")[starts] >> 8 * max(8 - self._length, 0)
        insert_positions, is_new = self._search(self._windows(data), starts, prefixes)

        new_starts = starts[is_new]
        coverage = np.zeros(len(data) + 1, np.int32)
        coverage[new_starts] += 1
        coverage[new_starts + self._length] -= 1
        is_covered = np.cumsum(coverage[:-1]) > 0
        remapped_starts = np.cumsum(is_covered)[new_starts] - 1 + len(self._data)
        self._order = np.insert(self._order, insert_positions[is_new], remapped_starts)
        self._heads = np.insert(self._heads, insert_positions[is_new], prefixes[is_new])
        self._data = np.concatenate([self._data, data[is_covered]])
        return new_starts

    def _search(
        self, shard_windows: np.ndarray, starts: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return insertion points and an is-new mask, searching by prefix and then by full window."""
        indexed_windows = self._windows(self._data)
        is_new = np.ones(len(starts), bool)
        low, high = (
            np.searchsorted(self._heads, prefixes, side) for side in ("left", "right")
        )
        prefix_matches = np.flatnonzero(low < high)
        for chunk in slices_by_size(
            np.full(len(prefix_matches), self._length), _KEY_BATCH_BYTES
        ):
            active = prefix_matches[chunk]
            while len(active):
                middle = (low[active] + high[active]) // 2
                pivot = indexed_windows[self._order[middle]]
                target = shard_windows[starts[active]]
                is_less, is_new[active] = pivot < target, pivot != target
                low[active[is_less]], high[active[~is_less]] = (
                    middle[is_less] + 1,
                    middle[~is_less],
                )
                active = active[is_new[active] & (low[active] < high[active])]
        return low, is_new

    def _windows(self, data: np.ndarray) -> np.ndarray:
        """Return a zero-copy view of every sliding window as a fixed-length byte string."""
        count = max(len(data) - self._length + 1, 0)
        return np.ndarray(count, f"S{self._length}", data, strides=(1,))
