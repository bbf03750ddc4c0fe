"""Content feed analytics: per-minute rollups, dashboard data and audience reports."""

from tallyloom.plans.feed.audience import (
    approx_topic_reach,
    audience_taste_job,
    describe_categorical,
    spelling_audit,
    topic_reach,
)
from tallyloom.plans.feed.dashboard import (
    feed_charts,
    feed_dashboard_job,
    feed_filter_options,
)
from tallyloom.plans.feed.rollups import (
    feed_engagement_rollup,
    feed_rollup_late_repair,
    feed_rollup_range_job,
    feed_visits_rollup,
    refresh_feed_rollups,
)

__all__ = [
    "approx_topic_reach",
    "audience_taste_job",
    "describe_categorical",
    "feed_charts",
    "feed_dashboard_job",
    "feed_engagement_rollup",
    "feed_filter_options",
    "feed_rollup_late_repair",
    "feed_rollup_range_job",
    "feed_visits_rollup",
    "refresh_feed_rollups",
    "spelling_audit",
    "topic_reach",
]
