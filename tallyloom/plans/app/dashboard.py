"""Datasets for the app's activity dashboard.

Date ranges are inclusive. A filter of ``None`` matches all rows, and an empty list matches none.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from tallyloom.operators import app_log
from tallyloom.operators.app_log import BREAKDOWN_COLUMNS, DashboardFilters
from tallyloom.operators.joins import union_all
from tallyloom.operators.summaries import filter_options
from tallyloom.plans.inputs import load_table
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import stage_to_parquet

# Default overview filters: the search-to-contact funnel, for users acquired through campaigns.
CONTACT_EVENTS = (
    "search",
    "advert_open",
    "tips_click",
    "contacts_show",
    "contacts_call",
)
CAMPAIGN_SOURCES = ("search_ads", "social", "referral")


def app_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    event_names: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    splits: Sequence[str] = tuple(BREAKDOWN_COLUMNS),
    output_dir: str | None = None,
) -> DataFrame:
    """Count daily events and users by event type ('event') or install source ('source').

    The date range is inclusive. A filter of ``None`` matches all rows, and an empty list
    matches none. Outputs ``daily_activity`` and the unfiltered ``filter_options``.
    """
    filters = DashboardFilters(start, end, event_names, sources)
    events, users = (
        load_table(spark, data_dir, name) for name in ("app_events", "app_users")
    )
    outputs = {
        "daily_activity": app_log.daily_activity(
            filters.user_days(events, users), splits
        ),
        "filter_options": _load_filter_options(events, users),
    }
    return write_output_tables(outputs, output_dir)["daily_activity"]


def app_overview_job(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = date(2020, 12, 7),
    end: date | None = date(2020, 12, 27),
    event_names: Sequence[str] | None = CONTACT_EVENTS,
    sources: Sequence[str] | None = CAMPAIGN_SOURCES,
) -> DataFrame:
    """Count the filtered events and users by event type, by install source and in total.

    Rows in the 'event' panel also include box plot statistics of the event's daily counts. The date
    range is inclusive. A filter of ``None`` matches all rows, and an empty list matches none.
    """
    filters = DashboardFilters(start, end, event_names, sources)
    events, users = (
        read_table(spark, data_dir, name) for name in ("app_events", "app_users")
    )
    user_days = stage_to_parquet(filters.user_days(events, users))
    box_stats = app_log.compute_daily_event_box_stats(user_days).withColumnRenamed(
        "event_name", "label"
    )
    event_box_stats = box_stats.withColumn("panel", lit("event"))
    return app_log.build_activity_panels(user_days).join(
        event_box_stats, ["panel", "label"], "left"
    )


def daily_event_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    event_names: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Compute box plot statistics of daily counts per event type, after the dashboard filters."""
    filters = DashboardFilters(start, end, event_names, sources)
    users = None if sources is None else read_table(spark, data_dir, "app_users")
    return app_log.compute_daily_event_box_stats(
        filters.user_days(read_table(spark, data_dir, "app_events"), users)
    )


def _load_filter_options(events: DataFrame, users: DataFrame) -> DataFrame:
    """Get event names and dates from ``events`` and sources from ``users``, avoiding a join."""
    dated_events = app_log.with_canonical_names(events).withColumn(
        "event_date", to_date("event_time")
    )
    source_options = users.select(lit("install_source"), "install_source").toDF(
        "filter", "value"
    )
    event_options = filter_options(dated_events, ["event_name"], "event_date")
    return union_all([event_options, source_options.dropna().distinct()])
