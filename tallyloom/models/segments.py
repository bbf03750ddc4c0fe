"""Segment rows by their standardised features, using k-means or Ward hierarchical clustering.

Segments are numbered from 0 by descending size, with ties broken by smallest key, so segment IDs
do not depend on the order in which the solver found them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit

from tallyloom.models.features import Scaling, checkpoint_deterministically
from tallyloom.models.kmeans import run_lloyd
from tallyloom.sources.tables import create_literal_table
from tallyloom.workspace import run_concurrently, materialize

MAX_LEAVES = 256


@dataclass(frozen=True)
class Search:
    """K-means search settings, used regardless of table size. The best of ``runs`` runs is kept.

    A run converges when no centre moves more than ``tolerance`` standard deviations, and otherwise
    stops after ``max_iterations``.
    """

    seed: int = 0
    runs: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if not (self.max_iterations >= 0 and self.tolerance >= 0):
            raise ValueError(
                f"neither iterations nor tolerance can be negative: {self}"
            )


class Run(NamedTuple):
    """The outcome of one k-means run, and whether it was selected as the best."""

    seed: int
    iterations: int
    converged: bool
    cost: float
    kept: bool


RUN_SCHEMA = "seed bigint, iterations int, converged boolean, cost double, kept boolean"


@dataclass(frozen=True)
class ClusterSummary:
    """Summary of a group of rows: its k-means cluster IDs, size, smallest key and centre."""

    clusters: tuple[int, ...]
    size: int
    first_key: int
    centre: np.ndarray

    def united_with(self, other: ClusterSummary) -> ClusterSummary:
        """Return the summary of this group merged with ``other``."""
        size = self.size + other.size
        centre = (self.centre * self.size + other.centre * other.size) / size
        first_key = min(self.first_key, other.first_key)
        return ClusterSummary(self.clusters + other.clusters, size, first_key, centre)


class Merge(NamedTuple):
    """One merge in the dendrogram. Leaves are numbered from 0; each merge adds the next ``node``."""

    node: int
    left: int
    right: int
    size: int
    height: float


MERGE_SCHEMA = "node int, left int, right int, size bigint, height double"


def kmeans_segments(
    df: DataFrame, key: str, features: Sequence[str], k: int, search: Search
) -> tuple[DataFrame, list[Run]]:
    """Add each row's ``segment`` and its squared distance to the segment centre, ``distance2``."""
    clustered_df, clusters, runs = _fit_clusters(df, key, features, k, search)
    segments = _sort_by_size(clusters)
    centres = lit([group.centre.tolist() for group in segments]).cast(
        "array<array<double>>"
    )
    diffs = [
        col("_point")[axis] - col("_centre")[axis] for axis in range(len(features))
    ]
    segmented_df = (
        _with_group_index(clustered_df, segments, "segment")
        .withColumn("_centre", get(centres, "segment"))
        .select(
            *df.columns,
            "segment",
            sum(diff * diff for diff in diffs).alias("distance2"),
        )
    )
    return segmented_df, runs


def ward_segments(
    df: DataFrame, key: str, features: Sequence[str], k: int, search: Search
) -> tuple[DataFrame, list[Merge], list[Run]]:
    """Add each row's ``leaf`` and ``segment``; also return the dendrogram and the k-means runs.

    Ward linkage is quadratic in the number of groups, so rows are first pre-clustered in Spark into
    at most 256 leaves. The leaf sizes and centres are sufficient to merge them exactly.
    """
    if k < 1:
        raise ValueError(f"at least one segment is needed, not {k}")
    clustered_df, clusters, runs = _fit_clusters(df, key, features, MAX_LEAVES, search)
    leaves = _sort_by_size(clusters)
    merges = build_ward_tree(leaves)
    clustered_df = _with_group_index(
        _with_group_index(clustered_df, leaves, "leaf"),
        cut_tree(leaves, merges, k),
        "segment",
    )
    return clustered_df.select(*df.columns, "leaf", "segment"), merges, runs


def build_ward_tree(leaves: Sequence[ClusterSummary]) -> list[Merge]:
    """Repeatedly merge the two groups that least increase the within-cluster sum of squares.

    A merge's ``height`` is the square root of twice that increase, which for two singleton clusters
    equals their Euclidean distance.
    """
    groups, merges = dict(enumerate(leaves)), []
    while len(groups) > 1:
        sizes = np.array([group.size for group in groups.values()], dtype=float)
        centres = np.array([group.centre for group in groups.values()])
        squared_distances = sum(
            np.subtract.outer(axis, axis) ** 2 for axis in centres.T
        )
        merge_costs = squared_distances / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(merge_costs, np.inf)
        nodes = list(groups)
        left, right = (
            nodes[index]
            for index in np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        )
        node = len(leaves) + len(merges)
        groups[node] = groups.pop(left).united_with(groups.pop(right))
        merges.append(
            Merge(
                node,
                left,
                right,
                groups[node].size,
                float(np.sqrt(2 * merge_costs.min())),
            )
        )
    return merges


def cut_tree(
    leaves: Sequence[ClusterSummary], merges: Sequence[Merge], k: int
) -> list[ClusterSummary]:
    """Cut the dendrogram into at most ``k`` groups, sorted by descending size."""
    groups = dict(enumerate(leaves))
    for merge in merges[: max(len(leaves) - k, 0)]:
        groups[merge.node] = groups.pop(merge.left).united_with(groups.pop(merge.right))
    return _sort_by_size(list(groups.values()))


def _init_centres(training: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose initial centres, retrying with more init steps if extreme outliers leave too few."""
    # MLlib's block solver fails if there are fewer distinct points than clusters.
    estimator = KMeans(k=k, seed=seed, maxIter=0, solver="row")
    centres = estimator.fit(training).clusterCenters()
    while len(centres) < k:
        new_centres = (
            estimator.setInitSteps(4 * estimator.getInitSteps())
            .fit(training)
            .clusterCenters()
        )
        if len(new_centres) <= len(centres):
            break
        centres = new_centres
    return np.array(centres)


def _model_from_centres(spark: SparkSession, centres: np.ndarray) -> KMeansModel:
    """Build an MLlib model with exactly these centres, preserving their order for tie-breaking.

    MLlib does not accept user-supplied centres, but its random initialisation samples every row of
    a table with at most ``k`` rows. A preliminary fit on row indices reveals the sampling order.
    """
    estimator = KMeans(
        k=max(len(centres), 2), seed=0, maxIter=0, initMode="random", solver="row"
    )

    def fit_on_points(points: np.ndarray) -> KMeansModel:
        points_df = create_literal_table(
            spark, zip(points.tolist()), "point array<double>"
        )
        return estimator.fit(
            points_df.select(array_to_vector(col("point")).alias("features"))
        )

    sample_order = np.ravel(
        fit_on_points(np.arange(len(centres))[:, None]).clusterCenters()
    )
    return fit_on_points(centres[sample_order.argsort()])


def _fit_clusters(
    df: DataFrame, key: str, features: Sequence[str], k: int, search: Search
) -> tuple[DataFrame, list[ClusterSummary], list[Run]]:
    """Return ``df`` with ``_point`` and the best run's ``_cluster``, its clusters, and all runs."""
    checkpointed_df = checkpoint_deterministically(df.select(key, *features), key)
    scaling = Scaling.fit(checkpointed_df, features)
    points_df = df.withColumn("_point", scaling.standardised())
    if not scaling.n_rows:
        return points_df.withColumn("_cluster", lit(0)), [], []

    spark = df.sparkSession
    seeds = range(search.seed, search.seed + search.runs)
    init_run = partial(
        _init_centres, materialize(checkpointed_df.select(scaling.vector())), k
    )
    training = checkpointed_df.select(scaling.standardised())
    initial_centres = run_concurrently(spark, init_run, seeds)
    results = run_lloyd(
        training,
        scaling.n_rows,
        initial_centres,
        search.max_iterations,
        search.tolerance,
    )
    best = min(results, key=lambda result: result.cost)
    model = _model_from_centres(spark, best.centres).setPredictionCol("_cluster")
    clustered_df = model.transform(points_df.select("*", scaling.vector()))

    centre = array(*[avg(col("_point")[axis]) for axis in range(len(features))])
    summaries = (
        clustered_df.groupBy("_cluster").agg(count("*"), F.min(key), centre).collect()
    )
    clusters = [
        ClusterSummary((cluster_id,), size, min_key, np.array(mean))
        for cluster_id, size, min_key, mean in summaries
    ]
    runs = [
        Run(
            seed,
            result.iterations,
            result.iterations < search.max_iterations,
            result.cost,
            result is best,
        )
        for seed, result in zip(seeds, results)
    ]
    return clustered_df, clusters, runs


def _sort_by_size(groups: Sequence[ClusterSummary]) -> list[ClusterSummary]:
    return sorted(groups, key=lambda group: (-group.size, group.first_key))


def _with_group_index(
    df: DataFrame, groups: Sequence[ClusterSummary], output_col: str
) -> DataFrame:
    index_by_cluster = {
        cluster: index
        for index, group in enumerate(groups)
        for cluster in group.clusters
    }
    lookup = [
        index_by_cluster.get(cluster)
        for cluster in range(max(index_by_cluster, default=0) + 1)
    ]
    return df.withColumn(output_col, get(lit(lookup).cast("array<int>"), "_cluster"))
