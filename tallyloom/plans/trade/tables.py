"""Shared table loaders for the wholesale trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyloom.sources.tables import read_table


def located(
    spark: SparkSession, data_dir: str, table_name: str, nation_key: str
) -> DataFrame:
    """Load the customer or supplier table, inner-joined to ``nation`` on ``nation_key``.

    The nation table is broadcast because its size does not grow with data volume.
    """
    nations_df = read_table(spark, data_dir, "nation").withColumnRenamed(
        "n_nationkey", nation_key
    )
    return read_table(spark, data_dir, table_name).join(
        broadcast(nations_df), nation_key
    )
