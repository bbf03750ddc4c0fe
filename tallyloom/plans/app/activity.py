"""App usage reports: retention, active users and event log completeness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    percentile,
    sequence,
    to_date,
    when,
)

from tallyloom.functions.temporal import in_period
from tallyloom.operators.activity import active_users
from tallyloom.operators.cohorts import compute_retention
from tallyloom.operators.joins import outer_join_totals
from tallyloom.operators.profiling import compute_filter_impact
from tallyloom.operators.ranking import get_top_k
from tallyloom.operators.windows import add_totals
from tallyloom.plans.app.tables import COMPLETE_PERIOD_START, load_distinct_events
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first event."""
    events = read_table(spark, data_dir, "app_events")
    return compute_retention(events, "user_id", "event_time", "week").drop("period")


def app_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, WAU, MAU and events per user, along with their averages over time."""
    return active_users(
        load_distinct_events(spark, data_dir), "user_id", "event_time", unit="events"
    )


def most_active_users(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top users by event count, with their active day counts, to help detect bots."""
    user_activity = (
        load_distinct_events(spark, data_dir)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            count_distinct(to_date("event_time")).alias("n_days"),
        )
    )
    return get_top_k(user_activity, [desc("n_events"), "user_id"], top).select(
        "place", *user_activity.columns
    )


def log_completeness(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Count events for every date in the log's range and find the first date with complete data.

    The baseline is the event-weighted median of the daily counts, which is robust to large numbers
    of sparse days. Days below ``threshold`` times the baseline are flagged ``is_sparse``, and the
    log is considered complete from the first non-sparse day.
    """
    daily_counts = materialize(
        load_distinct_events(spark, data_dir)
        .groupBy(to_date("event_time").alias("event_date"))
        .agg(count("*").alias("n_events"))
    )
    date_range = daily_counts.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("dates")
    )
    date_spine = date_range.select(explode("dates").alias("event_date"))
    daily_stats = add_totals(
        outer_join_totals([daily_counts, date_spine], ["event_date"]),
        {"median_events": percentile("n_events", 0.5, col("n_events"))},
    ).withColumn("is_sparse", col("n_events") < threshold * col("median_events"))
    first_complete_date = F.min(when(~col("is_sparse"), col("event_date")))
    return add_totals(daily_stats, {"complete_from": first_complete_date}).withColumn(
        "is_complete", col("event_date") >= col("complete_from")
    )


def complete_period_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    complete_from: datetime = COMPLETE_PERIOD_START,
) -> DataFrame:
    """Count the events and users that remain after filtering the log to its complete period."""
    in_complete_period = in_period("event_time", complete_from, None)
    return compute_filter_impact(
        load_distinct_events(spark, data_dir), in_complete_period, "user_id"
    )
