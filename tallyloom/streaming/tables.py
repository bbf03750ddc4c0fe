"""Streaming rollups. Each matches its batch equivalent regardless of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyloom.functions.temporal import period_start
from tallyloom.operators.app_log import (
    user_days,
    with_canonical_names,
    with_install_source,
)
from tallyloom.operators.billing import is_valid_usage, aggregate_monthly_usage
from tallyloom.operators.joins import sum_by_keys, union_all
from tallyloom.operators.rollups import (
    ENGAGEMENT_KEYS,
    bucket_by_minute,
    build_visits_rollup,
)
from tallyloom.sources.feed_store import get_engagement_table, get_visits_table
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.store import MicroBatch, DailyTable, VersionedTable
from tallyloom.streaming.incremental import (
    IncrementalTotals,
    deduplicate_across_batches,
)


class VisitsRollup(IncrementalTotals):
    """Feed visits per minute. Counts are additive, so a late row just increments its minute."""

    source = "feed_log"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(get_visits_table(spark, store_dir))

    def increments(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        return build_visits_rollup(bucket_by_minute(df))


class EngagementRollup(IncrementalTotals):
    """Exact distinct feed users per minute. Each user is counted only once per grouping key."""

    source = "feed_log"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(get_engagement_table(spark, store_dir))
        schema = """
            item_topic string, age_segment string, dt timestamp, event_name string,
            user_id bigint"""
        self.seen_users = DailyTable(
            spark, f"{store_dir}/engagement_seen_users", schema, "dt"
        )

    def increments(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        users_df = (
            bucket_by_minute(df)
            .dropna(subset=ENGAGEMENT_KEYS)
            .select(*ENGAGEMENT_KEYS, "user_id")
        )
        new_users_df = deduplicate_across_batches(self.seen_users, users_df, batch)
        return new_users_df.groupBy(*ENGAGEMENT_KEYS).agg(
            count("user_id").alias("unique_users")
        )


class DailyActivityRollup(IncrementalTotals):
    """Deduplicated app event counts and exact distinct users per day, event and install source."""

    source = "app_events"

    def __init__(self, spark: SparkSession, store_dir: str, users_df: DataFrame):
        path = f"{store_dir}/daily_activity"
        totals_schema = """
            event_date date, event_name string, install_source string, n_events bigint,
            n_users bigint"""
        merge_fn = sum_by_keys(["event_date", "event_name", "install_source"])
        super().__init__(
            VersionedTable(
                spark, path, totals_schema, period_start("event_date", "week"), merge_fn
            )
        )
        self.users = users_df
        event_schema = SCHEMAS[self.source]
        user_day_schema = "user_id bigint, event_date date, event_name string"
        self.seen_events = DailyTable(
            spark, f"{path}_seen_events", event_schema, "event_time"
        )
        self.seen_users = DailyTable(
            spark, f"{path}_seen_users", user_day_schema, "event_date"
        )

    def increments(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        user_days_df = user_days(
            with_canonical_names(
                deduplicate_across_batches(self.seen_events, df, batch)
            )
        )
        new_users_df = deduplicate_across_batches(
            self.seen_users, user_days_df.drop("n_events"), batch
        )
        per_user_df = union_all(
            [user_days_df, new_users_df.withColumn("n_users", lit(1))]
        )
        enriched_df = with_install_source(per_user_df, self.users).fillna(
            "unknown", ["install_source"]
        )
        return self.table.fold(enriched_df.drop("user_id"))


class MonthlyUsageRollup(IncrementalTotals):
    """Monthly usage per subscriber for billing. Redelivered records are deduplicated."""

    source = "usage_records"

    def __init__(self, spark: SparkSession, store_dir: str):
        path = f"{store_dir}/usage"
        record_schema = SCHEMAS[self.source]
        totals_schema = """
            user_id bigint, bill_month date, n_calls bigint, n_minutes bigint, n_messages bigint,
            n_mb bigint"""
        merge_fn = sum_by_keys(["user_id", "bill_month"])
        super().__init__(
            VersionedTable(spark, path, totals_schema, col("bill_month"), merge_fn)
        )
        self.seen_records = DailyTable(
            spark, f"{path}_seen_records", record_schema, "usage_date"
        )

    def increments(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        return aggregate_monthly_usage(
            deduplicate_across_batches(
                self.seen_records, df.filter(is_valid_usage()), batch
            )
        )
