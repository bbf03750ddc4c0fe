"""Exact Hamming-distance linking of 64-bit codes by the generalised pigeonhole principle.

Split the bits into m parts and assign them radii, -1 allowed, that sum to d - m + 1. Two codes at
most d bits apart then lie within the radius in at least one part (Qin et al. 2018, "GPH:
Similarity Search in Hamming Space"). Radii are allocated per code, so a code with a hot key in one
part can skip that part and use a larger radius in another. Statistics only guide the allocation:
they affect performance, not the resulting links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, when, xxhash64

from tallyloom.llm.batches import slices_by_size, concat_ranges
from tallyloom.llm.components import link_within_buckets
from tallyloom.llm.corpus import skew_join_aggregates

BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 100

# Maximum bits per histogram. Wider parts use several histograms, assumed to be independent.
_HISTOGRAM_BITS = 16
_PAIR_BATCH_SIZE = 2**20
_ENTRY_SCHEMA = "part int, key bigint, node bigint, stored boolean, asks boolean"


def hamming_links(
    codes: DataFrame, distance: int, n_parts: int | None = None, tile_size: int = 4096
) -> DataFrame:
    """Return ``node, root`` edges that connect all codes at most ``distance`` bits apart.

    ``codes`` must hold distinct codes in ``node`` and is scanned several times. ``n_parts``
    defaults to the number of parts with the lowest estimated cost for the input size.
    """
    count = codes.count()
    n_parts = n_parts or choose_partition_count(count, distance)
    cooccurrence = _aggregate_counts(codes, _bit_pair_counts, BITS * BITS).reshape(
        BITS, BITS
    )
    parts = group_correlated_bits(cooccurrence / max(count, 1), n_parts)

    n_bins = sum(
        2 ** len(bits) for part in parts for bits in _split_histogram_bits(part)
    )
    shares = _aggregate_counts(codes, partial(_value_counts, parts), n_bins) / max(
        count, 1
    )
    shares_bc = codes.sparkSession.sparkContext.broadcast(shares.astype(np.float32))
    entries = codes.mapInArrow(
        partial(_build_index_and_probe_entries, parts, shares_bc, count, distance),
        _ENTRY_SCHEMA,
    )
    members = entries.select(
        xxhash64("part", "key").alias("bucket"), "node", "stored", "asks"
    )

    has_candidates = (F.count("*") > 1) & bool_or("stored") & bool_or("asks")
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(when(has_candidates, F.count("*")).alias("load"))
        .dropna()
    )
    matcher = partial(_verify_candidate_pairs, distance)
    return link_within_buckets(
        skew_join_aggregates(members, bucket_sizes, "bucket"), matcher, tile_size
    )


def choose_partition_count(codes: int, distance: int) -> int:
    """Return the cheapest number of parts, assuming uniform codes. More codes favour fewer parts."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        radii = [(distance + 1 + part) // n_parts - 1 for part in range(n_parts)]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            PROBE_COST + codes / 2**width
        )

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into parts of near-equal width.

    ``cooccurrence`` holds the fraction of codes in which two bits are both 1. Keeping correlated
    bits together confines their skew to a few parts, which the affected codes can then skip.
    """
    mean = cooccurrence.diagonal()
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(part)
    return parts


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid radii by part and code, using dynamic programming over the parts.

    ``costs[part, radius + 1, code]`` covers the radii from -1 to the distance d. A radius r
    uses r + 1 units of budget, and the pigeonhole principle holds when the total is d + 1.
    """
    n_parts, n_levels, n_codes = costs.shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_cost[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((n_parts, n_codes), int)
    allocation[0] = n_levels - 1
    for part in range(n_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(n_codes)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _aggregate_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` count vectors returned by ``count_fn`` over all codes."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(b["node"].to_numpy()) for b in batches), np.zeros(size, np.int64)
        )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = codes.mapInArrow(count_partition, "cell bigint, n bigint")
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size)
    totals[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def _bit_pair_counts(codes: np.ndarray) -> np.ndarray:
    bits = (codes[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _value_counts(parts: list[list[int]], codes: np.ndarray) -> np.ndarray:
    groups = [bits for part in parts for bits in _split_histogram_bits(part)]
    counts = [
        np.bincount(_project_bits(codes, bits), minlength=2 ** len(bits))
        for bits in groups
    ]
    return np.concatenate(counts)


def _split_histogram_bits(part: list[int]) -> list[list[int]]:
    return [
        part[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(part), _HISTOGRAM_BITS)
    ]


def _project_bits(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


def _distance_distribution(shares: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of codes exactly 0, 1, ... bits from each value of a histogram."""
    distribution = np.zeros((distance + 1, len(shares)), shares.dtype)
    distribution[0] = shares
    for bit in range(len(shares).bit_length() - 1):
        halves = distribution.reshape(distance + 1, -1, 2, 2**bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return distribution


def _estimate_search_costs(
    codes: np.ndarray,
    parts: list[list[int]],
    shares: np.ndarray,
    count: int,
    distance: int,
) -> np.ndarray:
    """Estimate the probe and verification cost, indexed by part, radius (from -1) and code."""
    costs = np.zeros((len(parts), distance + 2, len(codes)))
    for cost, part in zip(costs, parts):
        candidates = np.zeros((distance + 1, len(codes)))
        candidates[0] = count
        for bits in _split_histogram_bits(part):
            histogram, shares = np.split(shares, [2 ** len(bits)])
            pmf = _distance_distribution(histogram, distance)[
                :, _project_bits(codes, bits)
            ]
            candidates = np.array(
                [(candidates[: d + 1] * pmf[d::-1]).sum(0) for d in range(len(pmf))]
            )
        probes = np.array(
            [
                float(_hamming_ball_size(len(part), radius) - 1)
                for radius in range(distance + 1)
            ]
        )
        cost[1:] = candidates.cumsum(axis=0) + PROBE_COST * probes[:, None]
    return costs


def _build_index_and_probe_entries(
    parts: list[list[int]],
    shares: Broadcast,
    count: int,
    distance: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each code by its key in every part, and emit probes for the keys within its radii."""

    def to_batch(
        part: int, keys: np.ndarray, nodes: np.ndarray, is_indexed, is_probe
    ) -> pa.RecordBatch:
        columns = map(
            np.ravel,
            np.broadcast_arrays(np.int32(part), keys, nodes, is_indexed, is_probe),
        )
        return pa.record_batch(list(columns), ["part", "key", "node", "stored", "asks"])

    for batch in batches:
        codes = batch["node"].to_numpy()
        allocation = allocate_radii(
            _estimate_search_costs(codes, parts, shares.value, count, distance)
        )
        for part_id, (part, radii) in enumerate(zip(parts, allocation)):
            keys = _project_bits(codes, part)
            yield to_batch(part_id, keys, codes, True, radii >= 0)
            for flips in range(1, min(radii.max(initial=0), len(part)) + 1):
                masks = (
                    1 << np.array(list(combinations(range(len(part)), flips)))
                ).sum(axis=1)
                probe_rows = np.flatnonzero(radii >= flips)[:, None]
                for chunk in slices_by_size(
                    np.full(len(probe_rows), len(masks)), _PAIR_BATCH_SIZE
                ):
                    yield to_batch(
                        part_id,
                        keys[probe_rows[chunk]] ^ masks,
                        codes[probe_rows[chunk]],
                        False,
                        True,
                    )


def _verify_candidate_pairs(
    distance: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of probe and index rows in the same tile at most ``distance`` bits apart."""
    tiles = batch["tile"].to_numpy()
    codes = batch["node"].to_numpy().view(np.uint64)
    probe_rows = np.flatnonzero(batch["asks"])
    index_rows = np.flatnonzero(batch["stored"])
    starts = np.searchsorted(tiles[index_rows], tiles[probe_rows])
    n_candidates = (
        np.searchsorted(tiles[index_rows], tiles[probe_rows], "right") - starts
    )
    for chunk in slices_by_size(n_candidates, _PAIR_BATCH_SIZE):
        left = np.repeat(probe_rows[chunk], n_candidates[chunk])
        right = index_rows[concat_ranges(starts[chunk], n_candidates[chunk])]
        is_match = np.bitwise_count(codes[left] ^ codes[right]) <= distance
        yield left[is_match], right[is_match]
