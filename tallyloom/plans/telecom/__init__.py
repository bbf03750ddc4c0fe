"""Telecom reports: subscriber usage, billing and tariff plan analysis."""

from tallyloom.plans.telecom.billing import (
    billing_histograms,
    monthly_billing_job,
    plan_bill_spread,
    plan_overage_report,
    plan_revenue_t_tests,
    upgrade_candidates,
)
from tallyloom.plans.telecom.usage import (
    approx_usage_percentiles,
    idle_subscribers,
    percent_ranks,
    plan_usage_histograms,
    plan_usage_stats,
)

__all__ = [
    "approx_usage_percentiles",
    "idle_subscribers",
    "monthly_billing_job",
    "percent_ranks",
    "plan_bill_spread",
    "plan_overage_report",
    "plan_revenue_t_tests",
    "plan_usage_histograms",
    "plan_usage_stats",
    "upgrade_candidates",
    "billing_histograms",
]
