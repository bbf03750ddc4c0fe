"""Cross-domain reports: table profiles, join coverage, user activity and HTML table extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.activity import activity_distribution
from tallyloom.operators.joins import compute_join_coverage, union_all
from tallyloom.operators.profiling import profile_columns
from tallyloom.sources.html import extract_html_table_cells
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table

# Joins used by the reports, as (left table, right table, join key).
JOIN_SPECS = (
    ("app_events", "app_users", "user_id"),
    ("ab_participants", "app_users", "user_id"),
    ("usage_records", "subscribers", "user_id"),
    ("purchases", "visits", "uid"),
    ("visits", "ad_costs", "source_id"),
)


def table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("listings", "borrowers", "gym_members", "usage_records"),
    preview_rows: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile raw tables, reporting each column's position, type, non-null count and null rate.

    Outputs ``profile`` (computed over all rows) and a ``<table>_preview`` for each table.
    """
    dfs_by_name = {name: read_table(spark, data_dir, name) for name in tables}
    profiles = [
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_name.items()
    ]
    previews = {
        f"{name}_preview": df.limit(preview_rows) for name, df in dfs_by_name.items()
    }
    return write_output_tables(
        {"profile": union_all(profiles), **previews}, output_dir
    )["profile"]


def join_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    merges: Sequence[tuple[str, str, str]] = JOIN_SPECS,
) -> DataFrame:
    """Report key overlap, unmatched rows and row fan-out for each planned join."""

    def audit_join(left_table: str, right_table: str, join_key: str) -> DataFrame:
        table_name_cols = lit(left_table).alias("left_table"), lit(right_table).alias(
            "right_table"
        )
        dfs = (read_table(spark, data_dir, name) for name in (left_table, right_table))
        return compute_join_coverage(*dfs, join_key).select(*table_name_cols, "*")

    return union_all([audit_join(*join_spec) for join_spec in merges])


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of events per app user and orders per buyer."""
    events = read_table(spark, data_dir, "app_events").distinct()
    orders = (
        read_table(spark, data_dir, "purchases").select("uid", "order_id").distinct()
    )
    activity_log = union_all(
        [
            events.select(lit("events").alias("measure"), "user_id"),
            orders.select(lit("orders").alias("measure"), col("uid").alias("user_id")),
        ]
    )
    return activity_distribution(activity_log, "user_id", ["measure"])


def page_table_cells(
    spark: SparkSession, data_dir: str, *, table_id: str | None = None
) -> DataFrame:
    """Extract each cell's header and value from the HTML table ``table_id`` in each stored page."""
    return extract_html_table_cells(
        read_table(spark, data_dir, "pages"), ["page_id"], table_id=table_id
    )
