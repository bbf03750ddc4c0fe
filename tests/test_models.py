"""Test churn models on holdout data, and compare fits and segments with brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, when

from tallyloom.models.churn import classification_metrics
from tallyloom.models.features import is_held_out
from tallyloom.plans import gym
from tallyloom.plans.gym.members import FEATURES, NUMERIC_FEATURES
from tests.support import brute_force
from tests.support.compare import assert_rows_equal


def load_all_members(folder):
    return (
        pd.read_parquet(f"{folder}/gym_members.parquet")
        .set_index("member_id")
        .sort_index()
    )


def load_complete_members(folder):
    return load_all_members(folder).dropna(subset=list(FEATURES))


def standardise_features(members):
    return brute_force.standardise(members[list(FEATURES)].to_numpy(float))


def collect_by_member(df):
    return df.toPandas().set_index("member_id").sort_index()


def make_member(member_id, churn=0, **features):
    return {
        "member_id": member_id,
        "churn": churn,
        **dict.fromkeys(FEATURES, 1),
        **features,
    }


def assert_numbered_by_size(segments):
    groups = segments.reset_index().groupby("segment").member_id.agg(["size", "min"])
    ordered = groups.sort_values(["size", "min"], ascending=[False, True])
    assert list(ordered.index) == list(range(len(groups)))


def test_holdout_split_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(keys, seed):
        return {row.id for row in keys.where(is_held_out("id", 0.2, seed)).collect()}

    keys = spark.range(10_000)
    holdout_ids = get_holdout_ids(keys, 0)
    assert 1_850 < len(holdout_ids) < 2_150
    assert holdout_ids == get_holdout_ids(keys.orderBy(desc("id")).repartition(3), 0)
    assert holdout_ids != get_holdout_ids(keys, 1)


def test_classification_metrics_match_confusion_matrix(table):
    rows = [("a", 1, 0.9), ("a", 1, 0.5), ("a", 1, 0.1), ("a", 0, 0.6), ("a", 0, 0.2)]
    rows += [("b", 0, 0.1)]
    assert_rows_equal(
        classification_metrics(
            table("m string, y int, p double", rows), "y", "p", ["m"]
        ),
        [("a", 1, 1, 2, 1, 0.4, 0.5, 1 / 3), ("b", 0, 0, 0, 1, 1.0, None, None)],
    )


def test_both_models_meet_holdout_metric_thresholds(delivered, sample_dir):
    outputs = delivered(gym.churn_model_job, sample_dir)
    members = load_all_members(sample_dir)
    evaluation = outputs["evaluation"].collect()
    assert sorted(row.model for row in evaluation) == ["forest", "logistic"]
    for row in evaluation:
        assert row.n_members == row.n_train + row.n_test == len(members.dropna())
        assert 0.17 <= row.n_test / row.n_members <= 0.23
        assert row.accuracy >= 0.82 and row.precision_1 >= 0.6 and row.recall_1 >= 0.5
    assert outputs["left_out"].count() == len(members) - len(members.dropna())


def test_saved_models_reproduce_scores_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    model_dir = f"{tmp_path}/models"
    scores = collect_by_member(
        gym.churn_risk_scores(spark, sample_dir, model_dir=model_dir)
    )
    probability_cols = ["p_logistic", "p_forest"]
    assert list(scores.index) == list(load_complete_members(sample_dir).index)
    assert list(scores.split_name == "new") == list(scores.churn.isna())
    holdout = scores[scores.split_name == "test"]
    for column in probability_cols:
        assert scores[column].between(0, 1).all()
        assert (
            brute_force.area_under_roc(
                holdout[column].to_numpy(), holdout.churn.to_numpy()
            )
            >= 0.88
        )

    rescored = collect_by_member(
        gym.score_members(spark, sample_dir, model_dir=model_dir)
    )
    pd.testing.assert_frame_equal(rescored[probability_cols], scores[probability_cols])

    # Flip the label and set an extreme age for holdout members, and reorder the input rows.
    is_holdout = col("member_id").isin(holdout.index.tolist())
    perturbations = {
        "churn": when(is_holdout, 1 - col("churn")).otherwise(col("churn")),
        "age": when(is_holdout, 900).otherwise(col("age")),
    }
    perturbed = spark.read.parquet(f"{sample_dir}/gym_members.parquet").withColumns(
        perturbations
    )
    perturbed.repartition(3).write.parquet(f"{tmp_path}/gym_members.parquet")
    refitted = collect_by_member(gym.churn_risk_scores(spark, str(tmp_path)))
    pd.testing.assert_frame_equal(
        refitted.drop(holdout.index), scores.drop(holdout.index)
    )


def test_seeded_models_are_independent_of_parallelism(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_models(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        session = spark.newSession()
        folder = f"{tmp_path}/{parallelism}"
        for conf_key in (
            "spark.sql.shuffle.partitions",
            "spark.sql.files.minPartitionNum",
        ):
            session.conf.set(conf_key, parallelism)
        members = session.read.parquet(f"{sample_dir}/gym_members.parquet")
        members.repartition(parallelism).write.parquet(f"{folder}/gym_members.parquet")
        segments = gym.member_segmentation_job(
            session, folder, runs=2, max_iterations=9
        )
        scores = gym.churn_risk_scores(session, folder, forest_depth=3)
        return list(collect_by_member(segments).segment), list(
            collect_by_member(scores).p_forest
        )

    assert run_models(2) == run_models(7)


def test_reports_non_convergence_at_max_iterations(delivered, sample_dir):
    runs = delivered(gym.hierarchical_segments, sample_dir, max_iterations=1)[
        "convergence"
    ]
    assert_rows_equal(runs.drop("cost"), [(0, 1, False, True)])


def test_single_class_input_returns_scores_but_no_odds_ratios(spark, data_dir):
    folder = data_dir(gym_members=[make_member(i, age=i) for i in range(20)])
    scores = gym.churn_risk_scores(spark, folder)
    assert_rows_equal(scores.select("p_logistic", "p_forest"), [(0.0, 0.0)] * 20)
    assert_rows_equal(gym.churn_odds_ratios(spark, folder), [])


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_odds_ratios_match_reference_fit(request, delivered, tables):
    folder = request.getfixturevalue(tables)
    members = load_complete_members(folder).query("churn in (0, 1)")
    expected_coefs = brute_force.fit_ridge_logistic(
        standardise_features(members), members.churn.to_numpy()
    )
    outputs = delivered(gym.churn_odds_ratios, folder)
    terms = (
        outputs["odds_ratios"]
        .toPandas()
        .set_index("term")
        .loc[[*FEATURES, "intercept"]]
    )
    np.testing.assert_allclose(terms.odds_ratio, np.exp(expected_coefs), rtol=1e-6)
    np.testing.assert_allclose(terms["mean"][:-1], members[list(FEATURES)].mean())
    assert outputs["convergence"].first().converged


@pytest.fixture
def few_members_dir(sample_dir, tmp_path):
    members = pq.read_table(f"{sample_dir}/gym_members.parquet").drop_null()
    pq.write_table(members.slice(0, 14), tmp_path / "gym_members.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir", "few_members_dir"])
def test_kmeans_cost_is_close_to_best_of_ten_reference_runs(request, delivered, tables):
    folder = request.getfixturevalue(tables)
    outputs = delivered(gym.member_segmentation_job, folder)
    members = load_complete_members(folder)
    result = collect_by_member(outputs["members"])
    assert list(result.index) == list(members.index)
    assert_numbered_by_size(result)

    z = standardise_features(members)
    segments = result.segment.to_numpy()
    distances = brute_force.squared_distances(z, brute_force.group_means(z, segments))
    np.testing.assert_allclose(
        result.distance2, distances[np.arange(len(z)), segments], atol=1e-9
    )
    assert distances.shape[1] == 5
    assert [run.converged for run in outputs["convergence"].collect()] == [True] * 10
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    best_cost = min(
        brute_force.cost(z, brute_force.fit_kmeans(z, 5, seed)) for seed in range(10)
    )
    assert result.distance2.sum() <= 1.15 * best_cost

    groups = members.groupby(segments)
    np.testing.assert_allclose(result.segment_churn, groups.churn.transform("mean"))
    np.testing.assert_array_equal(result.segment_size, groups.age.transform("size"))
    profiles = outputs["profiles"].toPandas().sort_values("segment")
    np.testing.assert_allclose(
        profiles.filter(like="mean_"), groups[list(FEATURES)].mean()
    )
    assert outputs["left_out"].count() == len(load_all_members(folder)) - len(members)


def test_feature_quartiles_match_segments_from_same_seed(spark, rough_dir):
    segments = collect_by_member(gym.member_segmentation_job(spark, rough_dir)).segment
    expected = [
        (segment, feature, len(members), *members[feature].quantile([0.25, 0.5, 0.75]))
        for segment, members in load_complete_members(rough_dir).groupby(segments)
        for feature in NUMERIC_FEATURES
    ]
    box_stats = gym.segment_feature_spread(spark, rough_dir)
    assert_rows_equal(
        box_stats.select("segment", "feature", "n", "q1", "q2", "q3"), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_ward_segments_approximate_exact_ward_clustering(request, delivered, tables):
    folder = request.getfixturevalue(tables)
    outputs = delivered(gym.hierarchical_segments, folder)
    z = standardise_features(load_complete_members(folder))
    result = collect_by_member(outputs["members"])
    leaves = result.leaf.to_numpy()
    segments = result.segment.to_numpy()
    n_leaves = len(set(leaves))
    assert 50 <= n_leaves <= 256 and leaves.max() == n_leaves - 1
    assert_numbered_by_size(result)
    assert (
        len(set(zip(segments, brute_force.merge_ward_clusters(z, leaves, 5))))
        == len(set(segments))
        == 5
    )
    exact_segments = brute_force.merge_ward_clusters(z, np.arange(len(z)), 5)
    assert brute_force.cost(z, segments) <= 1.15 * brute_force.cost(z, exact_segments)

    merges = outputs["merges"].toPandas().sort_values("node")
    assert sorted([*merges.left, *merges.right]) == list(range(2 * n_leaves - 2))
    assert merges["size"].iloc[-1] == len(z)
    total_cost_increase = (z**2).sum() - brute_force.cost(z, leaves)
    assert (merges.height**2 / 2).sum() == pytest.approx(total_cost_increase)


@pytest.mark.parametrize(
    "job", [gym.member_segmentation_job, gym.hierarchical_segments]
)
@pytest.mark.parametrize(
    ("n_alike", "rare_ages"),
    [(1, []), (500, []), (2, [30, 40]), (500, [30, 40, 41, 9000])],
)
def test_at_most_k_distinct_points_get_one_segment_each(
    spark, data_dir, job, n_alike, rare_ages
):
    ages = [20] * n_alike + rare_ages
    folder = data_dir(
        gym_members=[make_member(i, age=age) for i, age in enumerate(ages)]
    )
    segments = collect_by_member(job(spark, folder)).segment
    assert list(segments) == [0] * n_alike + list(range(1, len(rare_ages) + 1))


def test_extreme_outliers_do_not_collapse_leaf_clusters(spark, data_dir):
    members = [make_member(i, avg_additional_charges_total=1.15**i) for i in range(256)]
    leaves = gym.hierarchical_segments(spark, data_dir(gym_members=members)).select(
        "leaf"
    )
    assert leaves.distinct().count() >= 100


@pytest.mark.parametrize(
    "job",
    [
        gym.churn_risk_scores,
        gym.churn_odds_ratios,
        gym.member_segmentation_job,
        gym.segment_feature_spread,
        gym.hierarchical_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])


def test_empty_input_returns_zero_counts_and_null_metrics(spark, empty_dir):
    empty_metrics = [0] * 7 + [None] * 3
    evaluation = gym.churn_model_job(spark, empty_dir)
    assert_rows_equal(
        evaluation, [("logistic", *empty_metrics), ("forest", *empty_metrics)]
    )
