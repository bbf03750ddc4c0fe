"""First and latest activity per visitor, with support for incremental batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.functions.temporal import period_start
from tallyloom.operators.cleaning import min_struct_by

VISITOR_SCHEMA = """
    uid bigint, first_ts timestamp, first_source_id bigint, first_device string, cohort date,
    last_ts timestamp"""

_FIRST_VISIT_COLUMNS = ("first_ts", "first_source_id", "first_device")


def aggregate_visitors(visits: DataFrame) -> DataFrame:
    """Aggregate visits to one row per visitor, with their first and latest activity."""
    visitor_records = visits.select(
        "uid",
        col("start_ts").alias("first_ts"),
        col("source_id").alias("first_source_id"),
        col("device").alias("first_device"),
        col("start_ts").alias("last_ts"),
    )
    return merge_visitors(visitor_records)


def merge_visitors(visitors: DataFrame) -> DataFrame:
    """Merge visitor records into one row per ``uid``.

    The merge uses only min and max, so it is idempotent and independent of batch order. Ties on
    the first visit time are broken by the smallest source ID, then the smallest device.
    """
    return (
        visitors.groupBy("uid")
        .agg(
            min_struct_by(*_FIRST_VISIT_COLUMNS).alias("first"),
            F.max("last_ts").alias("last_ts"),
        )
        .select(
            "uid",
            *[f"first.{name}" for name in _FIRST_VISIT_COLUMNS],
            period_start(col("first.first_ts"), "month").alias("cohort"),
            "last_ts",
        )
    )
