"""Streaming jobs for scheduled runs: each processes the new files in ``inbox``, then stops.

Each run resumes from the checkpoint in ``store_dir`` and returns the updated table. To run a job
continuously, or from another source, use its class in ``streaming.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_table
from tallyloom.streaming.tables import (
    DailyActivityRollup,
    EngagementRollup,
    MonthlyUsageRollup,
    VisitsRollup,
)


def stream_visits_rollup(
    spark: SparkSession,
    inbox: str,
    *,
    store_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the per-minute visits rollup from new feed log files."""
    return VisitsRollup(spark, store_dir).catch_up(inbox, files_per_batch)


def stream_engagement_rollup(
    spark: SparkSession,
    inbox: str,
    *,
    store_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the per-minute rollup of distinct users from new feed log files."""
    return EngagementRollup(spark, store_dir).catch_up(inbox, files_per_batch)


def stream_daily_activity(
    spark: SparkSession,
    inbox: str,
    *,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the app's daily activity from new events, reading ``app_users`` from ``data_dir``."""
    users_df = read_table(spark, data_dir, "app_users")
    return DailyActivityRollup(spark, store_dir, users_df).catch_up(
        inbox, files_per_batch
    )


def stream_usage_meter(
    spark: SparkSession,
    inbox: str,
    *,
    store_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each subscriber's monthly usage from new usage records."""
    return MonthlyUsageRollup(spark, store_dir).catch_up(inbox, files_per_batch)
