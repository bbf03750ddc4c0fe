"""Member segmentation using k-means and hierarchical clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, count

from tallyloom.models.segments import (
    MERGE_SCHEMA,
    RUN_SCHEMA,
    Search,
    kmeans_segments,
    ward_segments,
)
from tallyloom.operators.distributions import compute_box_stats
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.plans.gym.members import (
    FEATURES,
    KEY_COL,
    LABEL_COL,
    NUMERIC_FEATURES,
    find_incomplete_members,
)
from tallyloom.plans.inputs import load_table
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import create_literal_table
from tallyloom.workspace import materialize


def member_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = 0,
    runs: int = Search.runs,
    max_iterations: int = Search.max_iterations,
    tolerance: float = Search.tolerance,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster members with k-means and compute each segment's size and churn rate.

    Outputs ``members`` (segment assignments), ``profiles`` (feature means per segment),
    ``left_out`` (members excluded for missing values) and ``convergence`` (diagnostics per
    k-means run).
    """
    members = load_table(spark, data_dir, "gym_members")
    complete_members = members.dropna(subset=FEATURES)
    kmeans_params = Search(seed, runs, max_iterations, tolerance)
    assignments, run_stats = kmeans_segments(
        complete_members, KEY_COL, FEATURES, segments, kmeans_params
    )
    profiles = materialize(
        assignments.groupBy("segment").agg(
            count("*").alias("segment_size"),
            avg(LABEL_COL).alias("segment_churn"),
            *[avg(feature).alias(f"mean_{feature}") for feature in FEATURES],
        )
    )
    outputs = {
        "members": assignments.join(broadcast(profiles), "segment").select(
            KEY_COL, "segment", "segment_size", "segment_churn", "distance2"
        ),
        "profiles": profiles,
        "left_out": find_incomplete_members(members, FEATURES),
        "convergence": create_literal_table(spark, run_stats, RUN_SCHEMA),
    }
    return write_output_tables(outputs, output_dir)["members"]


def segment_feature_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = 0,
    runs: int = Search.runs,
    max_iterations: int = Search.max_iterations,
    tolerance: float = Search.tolerance,
) -> DataFrame:
    """Compute box plot statistics for each non-binary feature by k-means segment."""
    members = load_table(spark, data_dir, "gym_members").dropna(subset=FEATURES)
    kmeans_params = Search(seed, runs, max_iterations, tolerance)
    assignments, _ = kmeans_segments(
        members, KEY_COL, FEATURES, segments, kmeans_params
    )
    feature_values = unpivot_numeric_columns(
        assignments, NUMERIC_FEATURES, "feature", keep=["segment"]
    )
    return compute_box_stats(feature_values, "value", ["segment", "feature"])


def hierarchical_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = 0,
    runs: int = 1,
    max_iterations: int = Search.max_iterations,
    tolerance: float = Search.tolerance,
    output_dir: str | None = None,
) -> DataFrame:
    """Pre-cluster members into leaves, merge them by Ward linkage and cut the tree into segments.

    Outputs ``members`` (leaf and segment assignments), ``merges`` (the full merge history, for
    plotting a dendrogram) and ``convergence`` (diagnostics for the k-means pre-clustering runs).
    """
    members = load_table(spark, data_dir, "gym_members").dropna(subset=FEATURES)
    kmeans_params = Search(seed, runs, max_iterations, tolerance)
    assignments, merges, run_stats = ward_segments(
        members, KEY_COL, FEATURES, segments, kmeans_params
    )
    outputs = {
        "members": assignments.select(KEY_COL, "leaf", "segment"),
        "merges": create_literal_table(spark, merges, MERGE_SCHEMA),
        "convergence": create_literal_table(spark, run_stats, RUN_SCHEMA),
    }
    return write_output_tables(outputs, output_dir)["members"]
