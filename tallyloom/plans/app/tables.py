"""Event loaders and constants shared by the app reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.app_log import with_canonical_names
from tallyloom.sources.tables import read_table

SHOP_FUNNEL_STEPS = ("login", "product_page", "product_cart", "purchase")

# The log is incomplete before this time and contains only sporadic events.
COMPLETE_PERIOD_START = datetime(2020, 12, 7)


def load_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app events with exact duplicates removed."""
    return read_table(spark, data_dir, "app_events").distinct()


def load_canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated app events with canonical event names."""
    return with_canonical_names(load_distinct_events(spark, data_dir))
