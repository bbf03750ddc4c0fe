"""Build the datasets for the feed dashboard's three charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from tallyloom.functions.columns import in_selection
from tallyloom.functions.temporal import check_period
from tallyloom.operators.joins import union_all
from tallyloom.operators.rollups import (
    bucket_by_minute,
    compute_engagement_depth,
    compute_source_breakdown,
    aggregate_topic_history,
)
from tallyloom.operators.summaries import filter_options
from tallyloom.plans.feed.rollups import refresh_feed_rollups
from tallyloom.sources.feed_store import get_engagement_table, get_visits_table
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import create_scratch_dir


def feed_charts(
    spark: SparkSession,
    store_dir: str,
    *,
    topics: Sequence[str] | None = None,
    age_segments: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute topic history, source breakdown and engagement depth using only stored rollups.

    ``None`` disables a filter, and an empty list matches no rows. Engagement depth describes
    users rather than topics, so it ignores ``topics``.
    """
    age_filter = in_selection("age_segment", age_segments)
    engagement = (
        get_engagement_table(spark, store_dir).read_range(start, end).filter(age_filter)
    )
    visits = get_visits_table(spark, store_dir).read_range(start, end)
    visits = visits.filter(age_filter & in_selection("item_topic", topics))
    charts = {
        "history": aggregate_topic_history(visits),
        "sources": compute_source_breakdown(visits),
        "depth": compute_engagement_depth(engagement),
    }
    charts_df = union_all(
        [chart.withColumn("chart", lit(name)) for name, chart in charts.items()]
    )
    return charts_df.select("chart", "label", "dt", "amount", "pct")


def feed_filter_options(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the dashboard's topic and age segment filter options, each with its time range."""
    visits = get_visits_table(spark, store_dir).read()
    return filter_options(visits, ["item_topic", "age_segment"], "dt")


def feed_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] | None = ("gadgets", "pets", "hiphop", "Рукоделие"),
    age_segments: Sequence[str] | None = ("18-25", "26-30", "31-35"),
    start: datetime | None = datetime(2019, 9, 24),
    end: datetime | None = datetime(2019, 9, 29),
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the feed rollups, then build one dashboard view from them.

    A new store gets a full load. An existing store is refreshed only for the requested minutes
    within the log's own time range, so history that has expired from the log is preserved.

    Outputs ``charts`` and ``filter_options``. Subsequent views only need ``feed_charts``.
    """
    check_period(start, end)
    store_dir = store_dir or create_scratch_dir(spark, "feed-rollups")
    tables = get_visits_table(spark, store_dir), get_engagement_table(spark, store_dir)
    if not any(table.snapshot().version for table in tables):
        refresh_feed_rollups(spark, data_dir, store_dir=store_dir)
    elif bounds := _get_logged_minute_bounds(spark, data_dir, start, end):
        refresh_feed_rollups(
            spark, data_dir, store_dir=store_dir, start=bounds[0], end=bounds[1]
        )
    charts = feed_charts(
        spark, store_dir, topics=topics, age_segments=age_segments, start=start, end=end
    )
    outputs = {
        "charts": charts,
        "filter_options": feed_filter_options(spark, store_dir),
    }
    return write_output_tables(outputs, output_dir)["charts"]


def _get_logged_minute_bounds(
    spark: SparkSession, data_dir: str, start: datetime | None, end: datetime | None
) -> list[datetime]:
    """Return the first and last logged minute in the range, or an empty list if there are none."""
    bucketed_df = bucket_by_minute(read_table(spark, data_dir, "feed_log"), start, end)
    bounds = bucketed_df.agg(
        unix_seconds(F.min("dt")), unix_seconds(F.max("dt"))
    ).first()
    return [
        datetime.fromtimestamp(seconds, timezone.utc)
        for seconds in bounds
        if seconds is not None
    ]
