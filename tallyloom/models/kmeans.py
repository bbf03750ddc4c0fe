"""Lloyd's k-means algorithm over cached blocks of points, using matrix products on the executors.

Every iteration scans all points. Each task returns only per-cluster counts and sums.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to amortise the task startup overhead incurred on every iteration.
ROWS_PER_TASK = 400_000
ROWS_PER_BLOCK = 8_192
# Minimum parallelism for small tables, capped by the number of blocks.
_MIN_TASKS = 8
# Number of distances per batch, sized to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 100_000
# Above this many tasks, totals are pre-aggregated on the executors before reaching the driver.
_MAX_COLLECTED_TOTALS = 256


class KMeansResult(NamedTuple):
    """A run's final centres, iteration count, and sum of squared distances in its last iteration."""

    centres: np.ndarray
    iterations: int
    cost: float


def run_lloyd(
    points: DataFrame,
    n_rows: int,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm from each initialisation until no centre moves more than ``tolerance``.

    ``points`` has ``n_rows`` rows and a single array column. All runs share each pass over the data.
    The centre of an empty cluster is left unchanged.
    """
    n_tasks = math.ceil(
        max(n_rows / ROWS_PER_TASK, min(n_rows / ROWS_PER_BLOCK, _MIN_TASKS))
    )
    blocks = points.repartition(n_tasks).rdd.mapPartitions(_to_numpy_blocks)
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    depth = 1 if n_tasks <= _MAX_COLLECTED_TOTALS else 2
    results = [KMeansResult(init, 0, 0.0) for init in initial_centres]
    active_runs = dict(enumerate(initial_centres))
    try:
        for iteration in range(1, max_iterations + 1):
            totals = blocks.mapPartitions(
                partial(_partition_totals, active_runs)
            ).treeReduce(_merge_totals, depth)
            active_runs = {}
            for run, total in totals.items():
                prev_centres, sums, sizes = (
                    results[run].centres,
                    total[:, :-2],
                    total[:, -2:-1],
                )
                centres = np.where(
                    sizes > 0, sums * (1 / np.maximum(sizes, 1)), prev_centres
                )
                results[run] = KMeansResult(
                    centres, iteration, float(total[:, -1].sum())
                )
                if _squared_norms(centres - prev_centres).max() > tolerance**2:
                    active_runs[run] = centres
            if not active_runs:
                break
    finally:
        blocks.unpersist()
    return results


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Centres are ranked with a matrix product. Where floating-point error could have swapped the top
    two, distances are recomputed directly from the coordinate differences.
    """
    error_bound = 4 * (points.shape[1] + 4) * np.finfo(float).eps
    norms = _squared_norms(centres)
    weights = np.vstack([-2 * centres.T, (1 - error_bound) * norms])
    augmented = np.column_stack([points, np.ones(len(points))])
    nearest = np.empty(len(points), np.intp)
    margins = np.empty(len(points))
    for tile in _tile_slices(len(points), len(centres)):
        scores = augmented[tile] @ weights
        rows = np.arange(len(scores))
        best = scores.argmin(axis=1)
        min_scores, scores[rows, best] = scores[rows, best], np.inf
        nearest[tile], margins[tile] = (
            best,
            scores[rows, scores.argmin(axis=1)] - min_scores,
        )
    near_ties = np.flatnonzero(
        margins <= 2 * error_bound * (_squared_norms(points) + norms[nearest])
    )
    for tile in _tile_slices(len(near_ties), len(centres)):
        axes = zip(points[near_ties[tile]].T, centres.T)
        nearest[near_ties[tile]] = sum(
            np.subtract.outer(*axis) ** 2 for axis in axes
        ).argmin(axis=1)
    return nearest


def _to_numpy_blocks(rows: Iterable[Row]) -> Iterator[np.ndarray]:
    points = (point for (point,) in rows)
    while block := list(islice(points, ROWS_PER_BLOCK)):
        yield np.array(block)


def _partition_totals(
    runs: dict[int, np.ndarray], blocks: Iterable[np.ndarray]
) -> Iterator[dict[int, np.ndarray]]:
    totals = dict.fromkeys(runs, np.zeros(1))
    for points in blocks:
        totals = _merge_totals(
            totals,
            {run: _cluster_totals(points, centres) for run, centres in runs.items()},
        )
    yield totals


def _cluster_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster with its coordinate sums, point count and cost."""
    nearest = nearest_centres(points, centres)
    columns = [*points.T, None, _squared_norms(points - centres.take(nearest, axis=0))]
    return np.column_stack(
        [np.bincount(nearest, values, len(centres)) for values in columns]
    )


def _merge_totals(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {run: total + right[run] for run, total in left.items()}


def _tile_slices(n_points: int, n_centres: int) -> list[slice]:
    step = math.ceil(_DISTANCE_BATCH_SIZE / n_centres)
    return [slice(start, start + step) for start in range(0, n_points, step)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
