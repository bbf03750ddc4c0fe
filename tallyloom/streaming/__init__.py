"""Tables updated incrementally by Structured Streaming, with support for arbitrarily late data."""

from tallyloom.streaming.jobs import (
    stream_daily_activity,
    stream_engagement_rollup,
    stream_usage_meter,
    stream_visits_rollup,
)

__all__ = [
    "stream_daily_activity",
    "stream_engagement_rollup",
    "stream_usage_meter",
    "stream_visits_rollup",
]
