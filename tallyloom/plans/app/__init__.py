"""Marketplace app analytics: event ingestion, activity, funnels and experiments."""

from tallyloom.plans.app.activity import (
    app_active_users,
    complete_period_impact,
    log_completeness,
    most_active_users,
    weekly_retention,
)
from tallyloom.plans.app.dashboard import (
    app_dashboard_job,
    app_overview_job,
    daily_event_spread,
)
from tallyloom.plans.app.experiments import (
    aab_funnel_test_job,
    arm_balance_overlap,
    audience_coverage,
    campaign_overlap,
    daily_event_crosstab,
    events_per_user_test,
    experiment_audit_job,
    funnel_by_arm,
)
from tallyloom.plans.app.funnels import (
    app_conversion_job,
    event_reach,
    exclusion_funnel,
    segment_conversion_tests,
)
from tallyloom.plans.app.ingest import ingest_event_files

__all__ = [
    "aab_funnel_test_job",
    "app_active_users",
    "app_conversion_job",
    "app_dashboard_job",
    "app_overview_job",
    "daily_event_spread",
    "arm_balance_overlap",
    "audience_coverage",
    "campaign_overlap",
    "complete_period_impact",
    "daily_event_crosstab",
    "event_reach",
    "events_per_user_test",
    "exclusion_funnel",
    "experiment_audit_job",
    "funnel_by_arm",
    "ingest_event_files",
    "log_completeness",
    "most_active_users",
    "segment_conversion_tests",
    "weekly_retention",
]
