"""Tests for block-wise k-means: parity with MLlib and the number of passes over the data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from tallyloom.models import kmeans
from tallyloom.models.features import Scaling, checkpoint_deterministically
from tallyloom.models.segments import Search, _model_from_centres, kmeans_segments

FEATURE_COLUMNS = ["x", "y", "z"]


@pytest.fixture
def cloud(table):
    points = np.random.default_rng(0).normal(size=(900, len(FEATURE_COLUMNS))).tolist()
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return table("id bigint, x double, y double, z double", rows)


def test_multi_block_clustering_matches_mllib(cloud, monkeypatch):
    monkeypatch.setattr(kmeans, "ROWS_PER_BLOCK", 50)
    assignments, (run,) = kmeans_segments(
        cloud, "id", FEATURE_COLUMNS, 40, Search(seed=3, runs=1)
    )

    ordered = checkpoint_deterministically(cloud, "id")
    feature_vector = Scaling.fit(ordered, FEATURE_COLUMNS).vector()
    model = KMeans(k=40, seed=3, maxIter=300, solver="row").fit(
        ordered.select(feature_vector)
    )
    label_pairs = model.transform(assignments.select("segment", feature_vector)).select(
        "segment", "prediction"
    )
    assert (
        label_pairs.distinct().count()
        == assignments.select("segment").distinct().count()
        == 40
    )
    assert run.converged and run.iterations == model.summary.numIter
    assert run.cost == pytest.approx(model.summary.trainingCost, rel=1e-12)


def test_all_runs_share_one_spark_job_per_iteration(spark, cloud):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_spark_jobs(iterations):
        job_group = f"k-means for {iterations} iterations"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            _, runs = kmeans_segments(
                cloud, "id", FEATURE_COLUMNS, 9, Search(0, 3, iterations)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert [run.iterations for run in runs] == [iterations] * 3
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(tracker.getJobIdsForGroup(job_group))

    assert count_spark_jobs(5) - count_spark_jobs(1) == 4


def test_nearest_centres_is_exact_for_large_coordinates():
    centres = 1e9 + np.array([[4.0], [0.0], [2.0]])
    points = 1e9 + np.array([[0.9], [1.0], [1.1], [2.9], [3.0], [3.1]])
    assert kmeans.nearest_centres(points, centres).tolist() == [1, 1, 2, 2, 0, 0]


def test_empty_cluster_centre_is_unchanged(table):
    points = table("point array<double>", [([0.0],), ([2.0],)])
    (fit,) = kmeans.run_lloyd(points, 2, [np.array([[0.5], [50.0]])], 300, 1e-4)
    assert (fit.centres.tolist(), fit.iterations, fit.cost) == ([[1.0], [50.0]], 2, 2.0)


@pytest.mark.parametrize("k", [1, 256])
def test_model_from_centres_preserves_values_and_order(spark, k):
    centres = np.random.default_rng(0).normal(size=(k, 3))
    np.testing.assert_array_equal(
        _model_from_centres(spark, centres).clusterCenters(), centres
    )
