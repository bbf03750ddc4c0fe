"""Visitor and session reports for the shop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, to_date, xxhash64

from tallyloom.functions.columns import map_values
from tallyloom.functions.temporal import (
    GRAINS,
    TimeRange,
    explode_periods,
    in_period,
    period_label,
)
from tallyloom.operators import activity
from tallyloom.operators.marketing import compute_channel_metrics
from tallyloom.operators.profiling import find_duplicate_rows
from tallyloom.operators.sketches import estimate_distinct_users, build_user_sketches
from tallyloom.operators.visitors import (
    VISITOR_SCHEMA,
    merge_visitors,
    aggregate_visitors,
)
from tallyloom.plans.shop.tables import load_distinct_orders
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.store import VersionedTable
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, create_scratch_dir

# The visitor table is compacted per bucket. The bucket count must not change once a table exists.
NUM_VISITOR_BUCKETS = 16

_OCTOBER = datetime(2017, 10, 1)
_FEBRUARY = datetime(2018, 2, 1)
VISIT_BATCHES = (
    (_FEBRUARY, None),
    (None, _OCTOBER),
    (_OCTOBER, _FEBRUARY),
    (_FEBRUARY, None),
)


def active_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute DAU, WAU, MAU and sessions per user, with their averages across periods.

    Writes ``active_users``, plus ``period_labels`` for chart axes.
    """
    visits = read_table(spark, data_dir, "visits").distinct()
    period_metrics = materialize(activity.active_users(visits, "uid", "start_ts"))
    label = map_values(
        "grain", {grain: period_label("period_start", grain) for grain in GRAINS}
    )
    labels = period_metrics.select("grain", "period_start", label.alias("label"))
    return write_output_tables(
        {"active_users": period_metrics, "period_labels": labels}, output_dir
    )["active_users"]


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day, week and month by merging daily sketches."""
    visits = read_table(spark, data_dir, "visits")
    daily_sketches = build_user_sketches(
        visits, "uid", [to_date("start_ts").alias("day")]
    )
    return estimate_distinct_users(
        daily_sketches.select("*", explode_periods("day")), ["grain", "period_start"]
    )


def session_length_stats(
    spark: SparkSession, data_dir: str, *, wrap_day: bool = False
) -> DataFrame:
    """Compute session duration statistics: mean, quartiles, min, max and all modes."""
    visits = read_table(spark, data_dir, "visits").distinct()
    return activity.session_length_stats(visits, "start_ts", "end_ts", wrap_day)


def duplicate_audit(
    spark: SparkSession, data_dir: str, *, table: str = "visits"
) -> DataFrame:
    """Return all rows that have an exact duplicate, with the total number of redundant rows."""
    duplicates = find_duplicate_rows(read_table(spark, data_dir, table))
    return duplicates.withColumn("copy_no", col("copy_no").cast("int"))


def metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, sessions, buyers, orders and revenue by month and device."""
    visits = read_table(spark, data_dir, "visits")
    return compute_channel_metrics(
        visits, load_distinct_orders(spark, data_dir), "device", unknown="unknown"
    )


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, sessions, buyers, orders and revenue by month and advertising source."""
    visits = read_table(spark, data_dir, "visits")
    return compute_channel_metrics(
        visits, load_distinct_orders(spark, data_dir), "source_id"
    )


def update_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str,
    start: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Upsert one batch of visits into the stored table of visitors' first and latest activity.

    The batch covers visits starting in ``[start, before)``. Only visitors in the batch are
    written, and the write is atomic, so a failed call can be retried with the same arguments.
    """
    end_inclusive = before and before - timedelta(microseconds=1)
    visits = read_table(spark, data_dir, "visits").filter(
        in_period("start_ts", start, end_inclusive)
    )
    bucket = pmod(xxhash64("uid"), NUM_VISITOR_BUCKETS)
    table = VersionedTable(
        spark, f"{store_dir}/visitors", VISITOR_SCHEMA, bucket, merge_visitors
    )
    table.append(aggregate_visitors(visits))
    return table.read()


def first_visit_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: Sequence[TimeRange] = VISIT_BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the visitor table in batches. Upserts are idempotent and order-independent."""
    if not batches:
        raise ValueError("a backfill needs at least one batch")
    store_dir = store_dir or create_scratch_dir(spark, "visitors")
    for start, before in batches:
        visitors = update_visitors(
            spark, data_dir, store_dir=store_dir, start=start, before=before
        )
    return visitors
