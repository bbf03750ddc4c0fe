"""Venue market reports, mapped onto the wholesale tables: parts are venues, sizes are seats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import venues
from tallyloom.sources.tables import read_table


def venue_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, market share, chain share and mean seats per venue type and overall."""
    return venues.summarize_venue_types(_load_venues(spark, data_dir))


def chain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each chain's outlet count and mean seat count as ``many`` or ``few``."""
    return venues.chain_profile(_load_venues(spark, data_dir))


def _load_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part").withColumnsRenamed(
        {
            "p_brand": "brand",
            "p_name": "chain_name",
            "p_type": "venue_type",
            "p_size": "seats",
        }
    )
