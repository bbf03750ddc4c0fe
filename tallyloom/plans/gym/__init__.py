"""Gym analytics: churn prediction, churn drivers and member segmentation."""

from tallyloom.plans.gym.churn import (
    churn_model_job,
    churn_odds_ratios,
    churn_risk_scores,
    score_members,
)
from tallyloom.plans.gym.exploration import (
    churn_feature_means,
    feature_correlations,
    feature_density,
    feature_histograms,
)
from tallyloom.plans.gym.segments import (
    hierarchical_segments,
    member_segmentation_job,
    segment_feature_spread,
)

__all__ = [
    "churn_feature_means",
    "churn_model_job",
    "churn_odds_ratios",
    "churn_risk_scores",
    "feature_correlations",
    "feature_density",
    "feature_histograms",
    "hierarchical_segments",
    "member_segmentation_job",
    "score_members",
    "segment_feature_spread",
]
