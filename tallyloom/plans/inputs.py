"""Loaders for Parquet or delimited inputs that a job scans more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.profiling import deduplicate_with_counts
from tallyloom.sources.tables import read_table, detect_table_format
from tallyloom.workspace import run_concurrently, stage_to_parquet


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Load a table's selected columns, staging delimited input to Parquet to parse it only once."""
    df = read_table(spark, data_dir, table_name).select(*columns)
    return (
        df
        if detect_table_format(spark, data_dir, table_name) == "parquet"
        else stage_to_parquet(df)
    )


def load_distinct_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Return deduplicated tables keyed by name, with each row's occurrence count in ``copies``.

    Parsing and deduplication run once. The job's data quality report and its analysis then both
    read the staged result.
    """

    def load_deduplicated(table_name: str) -> DataFrame:
        return stage_to_parquet(
            deduplicate_with_counts(read_table(spark, data_dir, table_name))
        )

    return dict(
        zip(table_names, run_concurrently(spark, load_deduplicated, table_names))
    )
