"""Table loaders shared by the shop reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_table


def load_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated orders. Rows sharing an ID are identical, so ``distinct`` is enough."""
    return read_table(spark, data_dir, "purchases").distinct()
