"""Tests that the random forest avoids redundant work in fitting and scoring without changing scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tallyloom.models.churn import FOREST_TREES, ChurnModels
from tallyloom.models.features import checkpoint_deterministically
from tallyloom.sources.tables import create_literal_table

SCHEMA = "id bigint, label int, x double, y double"


@pytest.fixture(scope="module")
def train(spark):
    samples = np.random.default_rng(0).normal(size=(400, 3)).tolist()
    rows = [
        (row_id, int(y > noise), x, y) for row_id, (x, y, noise) in enumerate(samples)
    ]
    return create_literal_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def models(train):
    return ChurnModels.fit(train, "id", ["x", "y"], "label", seed=5, forest_depth=4)


def test_forest_caches_node_ids_and_matches_baseline_scores(train, models):
    assert models.classifiers["forest"].getCacheNodeIds()
    features_df = checkpoint_deterministically(train, "id").select(
        "id", "label", models.scaling.vector()
    )
    baseline = RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=4, featureSubsetStrategy="sqrt", seed=5
    )
    expected = {
        row.id: row.probability[1]
        for row in baseline.fit(features_df).transform(features_df).collect()
    }
    assert {row.id: row.p_forest for row in models.score(train).collect()} == expected


def test_similar_rows_are_scored_consecutively(table, models):
    alternating_df = table(
        SCHEMA, [(row_id, None, 0.5, y) for row_id, y in enumerate([-2.5, 2.5] * 4)]
    )
    assert [row.y for row in models.score(alternating_df).collect()] == [-2.5] * 4 + [
        2.5
    ] * 4
