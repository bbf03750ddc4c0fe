"""Airline reports, mapped onto the wholesale tables: each shipped line item is a flight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.text import KeywordRule
from tallyloom.operators import flights
from tallyloom.plans.trade.tables import located
from tallyloom.sources.tables import read_table

MODEL_FAMILIES = (KeywordRule("one", ["#1"]), KeywordRule("two", ["#2"]))


def flights_by_model(
    spark: SparkSession,
    data_dir: str,
    *,
    families: Sequence[KeywordRule] = MODEL_FAMILIES,
) -> DataFrame:
    """Count monthly departures per aircraft model, with subtotals per family and month.

    Brands map to aircraft models.
    """
    departures_df = read_table(spark, data_dir, "lineitem").select(
        col("l_partkey").alias("aircraft"), col("l_shipdate").alias("departure")
    )
    fleet_df = read_table(spark, data_dir, "part").select(
        col("p_partkey").alias("aircraft"), col("p_brand").alias("model")
    )
    return flights.count_departures_by_model(departures_df, fleet_df, families)


def mean_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily arrivals per city and month, flagging each month's ten busiest cities.

    Suppliers map to airports and their nations to cities.
    """
    arrivals_df = read_table(spark, data_dir, "lineitem").select(
        col("l_suppkey").alias("airport"), col("l_shipdate").alias("arrival")
    )
    airports_df = located(spark, data_dir, "supplier", "s_nationkey").select(
        col("s_suppkey").alias("airport"), col("n_name").alias("city")
    )
    city_stats_df = flights.mean_daily_arrivals(arrivals_df, airports_df)
    return city_stats_df.withColumn("top_ten", col("place") <= 10)
