"""Vectorized hashing of words and sliding windows over batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import (
    flatten_to_bytes,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

# 2**64 divided by the golden ratio. It is odd, so multiplication is invertible modulo 2**64.
_MULTIPLIER = 0x9E3779B97F4A7C15

# Each byte's contribution to a word hash: zero for whitespace, case-insensitive for ASCII letters.
_BYTE_VALUES = np.array(
    [
        0 if byte.isspace() else byte.lower()[0] + 1
        for byte in map(bytes, zip(range(256)))
    ],
    np.uint64,
)


class Words(NamedTuple):
    """Words from a batch of texts. Offsets are in bytes, relative to the start of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    line: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the words.

    ``bounds`` holds the index of each text's first word, followed by the total word count.
    """
    newline = pa.scalar(b"\n", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, newline
    )
    data, offsets = flatten_to_bytes(terminated_texts)
    values = _BYTE_VALUES.take(data)
    starts, ends = find_true_runs(values > 0)

    # Compute a polynomial hash over all bytes, then rescale each word's sum to be position-independent.
    values *= _powers(_MULTIPLIER, len(data))
    sums = (
        np.add.reduceat(values, starts)
        * _powers(pow(_MULTIPLIER, -1, 2**64), len(data))[starts]
    )

    bounds = np.searchsorted(starts, offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    line_idx = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    return Words(
        mix_hashes(mix_hashes(sums)),
        starts - offsets[text_idx],
        ends - offsets[text_idx],
        text_idx,
        line_idx,
        bounds,
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(hashes: np.ndarray, width: int, base_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given the hashes of ``base_width``-item windows."""
    return _reduce_windows_by_doubling(
        hashes, base_width, width, lambda left, right: mix_hashes(left) + right
    )


def minimizer_runs(
    hashes: np.ndarray, width: int, starts: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of adjacent windows that share a minimizer (minimum hash).

    Returns each run's minimizer and its first and last window start. A window is ``width`` hashes
    beginning at one of the sorted ``starts``. Runs never cross ``bounds``. If two windows are
    identical, each belongs to a run whose minimizer also appears in another run.
    """
    minima = _reduce_windows_by_doubling(hashes, 1, width, np.minimum)[starts]
    is_run_start = np.append(
        run_start_mask(minima, starts - np.arange(len(starts))), True
    )
    is_run_start[np.searchsorted(starts, bounds)] = True
    # Periodic text puts identical windows in one run, so split where the minimum first slides out.
    expiring_idx = np.flatnonzero(hashes[starts] == minima)
    run_ids = np.searchsorted(np.flatnonzero(is_run_start), expiring_idx, "right")
    is_run_start[expiring_idx[run_start_mask(run_ids)] + 1] = True
    run_bounds = np.flatnonzero(is_run_start)
    return minima[run_bounds[:-1]], starts[run_bounds[:-1]], starts[run_bounds[1:] - 1]


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of all windows of ``width`` items that do not cross ``bounds``."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read eight zero-padded bytes as a uint64 at every offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def _reduce_windows_by_doubling(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
