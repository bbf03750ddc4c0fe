"""Exploratory analysis of features for churned and retained members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.correlation import compute_correlation_matrix
from tallyloom.operators.distributions import compute_histogram, estimate_kernel_density
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.operators.summaries import compute_class_means
from tallyloom.plans.gym.members import FEATURES, LABEL_COL, NUMERIC_FEATURES
from tallyloom.sources.tables import read_table


def churn_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature for retained and churned members."""
    members = read_table(spark, data_dir, "gym_members")
    return compute_class_means(members, FEATURES, LABEL_COL, {"stayed": 0, "left": 1})


def feature_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a density histogram of each feature by churn label."""
    return compute_histogram(
        _load_feature_values(spark, data_dir, FEATURES),
        "value",
        bins,
        ["feature", LABEL_COL],
    )


def feature_density(
    spark: SparkSession, data_dir: str, *, points: int = 100
) -> DataFrame:
    """Compute a kernel density estimate of each non-binary feature by churn label."""
    feature_values = _load_feature_values(spark, data_dir, NUMERIC_FEATURES)
    return estimate_kernel_density(
        feature_values, "value", ["feature", LABEL_COL], points
    )


def _load_feature_values(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str]
) -> DataFrame:
    labelled_members = read_table(spark, data_dir, "gym_members").dropna(
        subset=[LABEL_COL]
    )
    return unpivot_numeric_columns(
        labelled_members, feature_cols, "feature", keep=[LABEL_COL]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all features and the churn label."""
    return compute_correlation_matrix(
        read_table(spark, data_dir, "gym_members"), [*FEATURES, LABEL_COL]
    )
