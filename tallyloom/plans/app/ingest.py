"""Ingest the app's raw event files into typed, versioned tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, rtrim, to_date, when

from tallyloom.functions.numeric import parse_amount, total
from tallyloom.functions.temporal import parse_full_timestamp, period_start
from tallyloom.operators.cleaning import reconcile_totals
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.profiling import COPIES_COL, deduplicate_with_counts
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.store import VersionedTable
from tallyloom.sources.tables import requires_multiline
from tallyloom.workspace import run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

# Read all columns as strings so that a bad value quarantines its row instead of failing the load.
# The last column is not in the files: it captures corrupt records with the wrong number of fields.
RAW_SCHEMA = """
    `user.id` string, `event time` string, `event.name` string, details string,
    unreadable_line string"""

# Purchase amounts are stored as -1 when still to be determined, and as 0 when missing.
AMOUNT_CODES = {"tbd": -1.0}
DEFAULT_AMOUNT = 0.0

_STORED_SCHEMA = """
    user_id bigint, event_time timestamp, event_name string, details string, event_date date,
    amount double, unreadable_user_id string, unreadable_time string, unreadable_line string"""


def parse_events(raw_df: DataFrame) -> DataFrame:
    """Parse raw event strings into typed columns and flag valid rows as ``accepted``."""
    raw_df = raw_df.toDF(
        "raw_user_id", "raw_time", "event_name", "details", "unreadable_line"
    )
    user_id = col("raw_user_id").try_cast("bigint")
    event_time = parse_full_timestamp("raw_time")
    is_purchase = col("event_name") == "purchase"
    events = raw_df.select(
        user_id.alias("user_id"),
        event_time.alias("event_time"),
        "event_name",
        "details",
        to_date(event_time).alias("event_date"),
        when(is_purchase, parse_amount("details", AMOUNT_CODES, DEFAULT_AMOUNT)).alias(
            "amount"
        ),
        when(user_id.isNull(), col("raw_user_id")).alias("unreadable_user_id"),
        when(event_time.isNull(), col("raw_time")).alias("unreadable_time"),
        rtrim("unreadable_line", lit("\r\n")).alias("unreadable_line"),
    )
    is_valid = (
        col("unreadable_line").isNull()
        & col("user_id").isNotNull()
        & col("event_time").isNotNull()
        & col("event_name").isNotNull()
        & (~is_purchase | col("amount").isNotNull())
    )
    return events.withColumn("accepted", is_valid)


def ingest_event_files(
    spark: SparkSession, input_path: str, *, store_dir: str, separator: str = "\t"
) -> DataFrame:
    """Load delimited event files, appending valid rows to ``events``, the rest to ``quarantine``.

    Rows are deduplicated within the input and against the stored tables, so the load is
    idempotent. Returns the union of both tables with an ``accepted`` flag. Large files are
    split across tasks if ``app_events`` is declared a single-line table.
    """
    multiline = requires_multiline(spark, "app_events")
    raw_df = read_delimited(
        spark, input_path, RAW_SCHEMA, separator, multiline, "unreadable_line"
    )
    events = stage_to_parquet(deduplicate_with_counts(parse_events(raw_df)))
    week = coalesce(period_start("event_date", "week").cast("string"), lit("undated"))
    tables = {
        accepted: VersionedTable(spark, f"{store_dir}/{name}", _STORED_SCHEMA, week)
        for accepted, name in ((True, "events"), (False, "quarantine"))
    }

    def append_events(accepted: bool) -> tuple[int, int]:
        df = events.filter(col("accepted") == accepted).drop("accepted", COPIES_COL)
        return _append_new_rows(tables[accepted], df)

    (n_stored, n_existing_valid), (n_quarantined, n_existing_invalid) = (
        run_concurrently(spark, append_events, tables)
    )
    n_read, n_distinct = events.agg(total(COPIES_COL), count("*")).first()
    n_duplicates = n_read - n_distinct + n_existing_valid + n_existing_invalid
    row_counts = {
        "stored": n_stored,
        "quarantined": n_quarantined,
        "repeated": n_duplicates,
    }
    reconcile_totals("rows read", n_read, row_counts)
    log.info("read %d rows from %s: %s", n_read, input_path, row_counts)

    valid_df, invalid_df = (
        table.read().withColumn("accepted", lit(accepted))
        for accepted, table in tables.items()
    )
    return valid_df.unionByName(invalid_df).drop(
        "unreadable_user_id", "unreadable_time", "unreadable_line"
    )


def _append_new_rows(table: VersionedTable, df: DataFrame) -> tuple[int, int]:
    """Append rows of the deduplicated ``df`` not yet stored; return (written, existing) counts."""
    snapshot = table.snapshot().compacted()
    n_existing = 0
    if snapshot.partitions:
        existing_df = snapshot.read(table.partition_sizes(df)).withColumn(
            "known", lit(True)
        )
        joined_df = stage_to_parquet(
            null_safe_join(df, existing_df, df.columns, "left")
        )
        df = joined_df.filter(col("known").isNull())
        n_existing = joined_df.filter("known").count()
    return snapshot.commit(df).read_last_write().count(), n_existing
