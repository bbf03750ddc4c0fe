"""Content feed rollup tables. The time-range batch job and the streams write the same layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyloom.operators.joins import sum_by_keys
from tallyloom.operators.rollups import ENGAGEMENT_KEYS, VISIT_KEYS
from tallyloom.sources.store import DailyTable


def get_visits_table(spark: SparkSession, store_dir: str) -> DailyTable:
    """Return the table of visit counts per item topic, source topic, age segment and minute."""
    schema = """
        item_topic string, source_topic string, age_segment string, dt timestamp,
        n_visits bigint"""
    return DailyTable(
        spark, f"{store_dir}/visits", schema, "dt", sum_by_keys(VISIT_KEYS)
    )


def get_engagement_table(spark: SparkSession, store_dir: str) -> DailyTable:
    """Return the table of distinct user counts per item topic, age segment, minute and event.

    Counts are summed across writes, so each write must count only new users.
    """
    schema = """
        item_topic string, age_segment string, dt timestamp, event_name string,
        unique_users bigint"""
    return DailyTable(
        spark, f"{store_dir}/engagement", schema, "dt", sum_by_keys(ENGAGEMENT_KEYS)
    )
