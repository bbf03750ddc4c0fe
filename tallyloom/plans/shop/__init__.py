"""Ticket shop analytics: traffic, cohorts, marketing ROI, demand and A/B testing."""

from tallyloom.plans.shop.cohorts import (
    buyer_cohorts,
    buyer_retention,
    cohort_ltv,
    cohort_retention,
    cohort_retention_matrix,
    cohort_revenue_matrix,
    purchase_metrics,
    retention_by_source,
    time_to_first_purchase,
)
from tallyloom.plans.shop.demand import festival_demand_job
from tallyloom.plans.shop.experiments import (
    ab_cumulative_metrics,
    ab_daily_ledger,
    ab_significance_job,
    abnormal_buyers,
    rank_hypotheses,
)
from tallyloom.plans.shop.marketing import (
    blended_romi,
    cohort_cac,
    cohort_matrices_job,
    marketing_romi_job,
    payback_curve,
    revenue_by_source,
    source_cac,
    spend_breakdown,
)
from tallyloom.plans.shop.traffic import (
    active_users,
    approx_active_users,
    duplicate_audit,
    first_visit_upsert,
    metrics_by_device,
    metrics_by_source,
    session_length_stats,
    update_visitors,
)

__all__ = [
    "ab_cumulative_metrics",
    "ab_daily_ledger",
    "ab_significance_job",
    "abnormal_buyers",
    "active_users",
    "approx_active_users",
    "blended_romi",
    "buyer_cohorts",
    "buyer_retention",
    "cohort_cac",
    "cohort_ltv",
    "cohort_retention",
    "cohort_retention_matrix",
    "cohort_revenue_matrix",
    "duplicate_audit",
    "festival_demand_job",
    "first_visit_upsert",
    "marketing_romi_job",
    "metrics_by_device",
    "metrics_by_source",
    "payback_curve",
    "purchase_metrics",
    "rank_hypotheses",
    "retention_by_source",
    "revenue_by_source",
    "session_length_stats",
    "source_cac",
    "spend_breakdown",
    "cohort_matrices_job",
    "time_to_first_purchase",
    "update_visitors",
]
