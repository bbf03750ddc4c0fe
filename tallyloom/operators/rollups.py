"""Per-minute rollups of the content feed's event log, and the dashboard charts built on them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from tallyloom.functions.numeric import percent
from tallyloom.functions.temporal import (
    from_epoch,
    in_epoch_period,
    in_period,
    round_to_minute,
)
from tallyloom.operators.windows import add_percent_of_max, add_totals

VISIT_KEYS = ("item_topic", "source_topic", "age_segment", "dt")
ENGAGEMENT_KEYS = ("item_topic", "age_segment", "dt", "event_name")

_HALF_MINUTE = timedelta(seconds=30)


def bucket_by_minute(
    events: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Add ``dt``, the timestamp rounded to the nearest minute, and filter it to an inclusive range.

    The raw ``ts`` is also filtered, with 30 seconds of padding, to enable predicate pushdown.
    """
    minute_filter = in_period("dt", start, end)
    scan_filter = in_epoch_period(
        "ts", start and start - _HALF_MINUTE, end and end + _HALF_MINUTE
    )
    return (
        events.filter(scan_filter)
        .withColumn("dt", round_to_minute(from_epoch("ts")))
        .filter(minute_filter)
    )


def build_visits_rollup(bucketed_events: DataFrame) -> DataFrame:
    """Count ``n_visits`` per item topic, source topic, age segment and minute (fully additive)."""
    return (
        bucketed_events.dropna(subset=VISIT_KEYS)
        .groupBy(*VISIT_KEYS)
        .agg(count("event_name").alias("n_visits"))
    )


def build_engagement_rollup(bucketed_events: DataFrame) -> DataFrame:
    """Count exact ``unique_users`` per item topic, age segment, minute and event (non-additive)."""
    return (
        bucketed_events.dropna(subset=ENGAGEMENT_KEYS)
        .groupBy(*ENGAGEMENT_KEYS)
        .agg(count_distinct("user_id").alias("unique_users"))
    )


def aggregate_topic_history(visits: DataFrame) -> DataFrame:
    """Sum visits (``amount``) per item topic (``label``) and minute."""
    return visits.groupBy(col("item_topic").alias("label"), "dt").agg(
        F.sum("n_visits").alias("amount")
    )


def compute_source_breakdown(visits: DataFrame) -> DataFrame:
    """Return visits per source topic and their percentage of all visits."""
    source_totals = visits.groupBy(col("source_topic").alias("label")).agg(
        F.sum("n_visits").alias("amount")
    )
    return add_totals(source_totals, {"overall": F.sum("amount")}).select(
        "label", "amount", percent("amount", "overall").alias("pct")
    )


def compute_engagement_depth(engagement: DataFrame) -> DataFrame:
    """Return each event's mean unique users per rollup row and its percentage of the highest."""
    event_means = engagement.groupBy(col("event_name").alias("label")).agg(
        avg("unique_users").alias("amount")
    )
    return add_percent_of_max(event_means, "amount")
