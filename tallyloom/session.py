"""Spark session settings that the library relies on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

TIME_ZONE_KEY = "spark.sql.session.timeZone"

DEFAULT_SETTINGS = {
    TIME_ZONE_KEY: "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this many groups, a task falls back to sort-based aggregation, sorting all its rows
    # to build the distinct-count sketches.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the call site of every expression slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def set_utc_time_zone(spark: SparkSession) -> None:
    """Set the session time zone to UTC.

    Stored timestamps are timezone-naive, and all reports use UTC day boundaries.
    """
    spark.conf.set(TIME_ZONE_KEY, "UTC")
