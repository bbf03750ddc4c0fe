"""Scheduled jobs that maintain the feed's per-minute rollup tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tallyloom.functions.temporal import TimeRange, check_period
from tallyloom.operators.joins import union_all
from tallyloom.operators.rollups import (
    VISIT_KEYS,
    bucket_by_minute,
    build_engagement_rollup,
    build_visits_rollup,
)
from tallyloom.sources.feed_store import get_engagement_table, get_visits_table
from tallyloom.sources.tables import read_table
from tallyloom.workspace import run_concurrently, create_scratch_dir

PEAK_START = datetime(2019, 9, 24, 18)
PEAK_END = datetime(2019, 9, 24, 19)
BACKFILL_RANGES = ((None, PEAK_END), (PEAK_START, None), (PEAK_START, PEAK_END))


def feed_visits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per item topic, source topic, age segment and minute over the full log."""
    return build_visits_rollup(
        bucket_by_minute(read_table(spark, data_dir, "feed_log"))
    )


def feed_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per item topic, age segment, minute and event over the full log."""
    return build_engagement_rollup(
        bucket_by_minute(read_table(spark, data_dir, "feed_log"))
    )


def refresh_feed_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Recompute and overwrite an inclusive range of minutes in both rollup tables.

    Only log rows in that range are read. Each table is updated atomically, so a failed call is
    safe to retry. Returns the union of both tables, labeled by ``rollup_name``.
    """
    bucketed_df = bucket_by_minute(read_table(spark, data_dir, "feed_log"), start, end)
    visits = get_visits_table(spark, store_dir)
    engagement = get_engagement_table(spark, store_dir)
    updates = {
        visits: build_visits_rollup(bucketed_df),
        engagement: build_engagement_rollup(bucketed_df),
    }
    run_concurrently(
        spark, lambda table: table.replace_range(updates[table], start, end), updates
    )

    def label_rollup(df: DataFrame, name: str, measure_col: str) -> DataFrame:
        return df.withColumn("rollup_name", lit(name)).withColumnRenamed(
            measure_col, "n"
        )

    return union_all(
        [
            label_rollup(visits.read(), "visits", "n_visits"),
            label_rollup(engagement.read(), "engagement", "unique_users"),
        ]
    ).select("rollup_name", *VISIT_KEYS, "event_name", "n")


def feed_rollup_range_job(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Sequence[TimeRange] = BACKFILL_RANGES,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the stored rollups one range at a time; ranges may overlap or repeat.

    All ranges are validated before anything is written.
    """
    if not ranges:
        raise ValueError("a backfill needs at least one range")
    for start, end in ranges:
        check_period(start, end)
    store_dir = store_dir or create_scratch_dir(spark, "feed-rollups")
    for start, end in ranges:
        rollups_df = refresh_feed_rollups(
            spark, data_dir, store_dir=store_dir, start=start, end=end
        )
    return rollups_df


def feed_rollup_late_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PEAK_START,
    end: datetime = datetime(2019, 9, 27, 6),
    grace_seconds: int = 300,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute a range of the stored visits rollup to include late-arriving log rows.

    A new table is first seeded with the rows loaded within ``grace_seconds`` of their event time,
    as scheduled runs would have done. The repair leaves minutes outside the range unchanged.
    """
    log_df = read_table(spark, data_dir, "feed_log")
    recomputed_df = build_visits_rollup(bucket_by_minute(log_df, start, end))
    table = get_visits_table(
        spark, store_dir or create_scratch_dir(spark, "feed-rollups")
    )
    if not table.snapshot().version:
        is_on_time = (
            unix_micros("loaded_at") - col("ts") * 1000 <= grace_seconds * 1_000_000
        )
        table.append(build_visits_rollup(bucket_by_minute(log_df.filter(is_on_time))))
    table.replace_range(recomputed_df, start, end)
    return table.read()
