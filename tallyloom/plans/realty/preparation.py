"""Profiling of raw listings and their conversion to a typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, isnull, year, zeroifnull

from tallyloom.functions.temporal import month_name, weekday_name
from tallyloom.operators import distributions, profiling
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.plans.inputs import load_table
from tallyloom.plans.realty import features
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table

KEY_MEASURES = (
    "total_area",
    "last_price",
    "ceiling_height",
    "days_exposition",
    "city_centers_nearest",
)


def listing_preparation_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive price per square metre, date parts, floor class and area percentages per listing.

    Outputs ``prepared_listings``, ``missing_values`` (null counts per column) and
    ``unreadable_times`` (posting timestamps that failed to parse).
    """
    listings = load_table(spark, data_dir, "listings")
    listings_with_date = listings.withColumn("posted", features.parse_posting_date())
    prepared_listings = listings_with_date.select(
        "listing_id",
        "posted",
        weekday_name("posted").alias("post_weekday"),
        month_name("posted").alias("post_month"),
        year("posted").alias("post_year"),
        features.get_room_count().alias("rooms"),
        zeroifnull("balcony").alias("balcony"),
        col("is_apartment").eqNullSafe("True").alias("is_apartment"),
        features.compute_price_per_m2().alias("price_m2"),
        features.compute_area_percent("living_area").alias("living_pct"),
        features.compute_area_percent("kitchen_area").alias("kitchen_pct"),
        features.classify_floor().alias("floor_class"),
    )
    parse_failures = listings_with_date.filter(
        isnull("posted") & isnotnull("first_day_exposition")
    )
    outputs = {
        "prepared_listings": prepared_listings,
        "missing_values": profiling.profile_columns(listings),
        "unreadable_times": parse_failures.select("listing_id", "first_day_exposition"),
    }
    return write_output_tables(outputs, output_dir)["prepared_listings"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric listing column."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "listings").drop("listing_id")
    )


def equal_width_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = KEY_MEASURES,
    bins: int = 10,
) -> DataFrame:
    """Split each column into equal-width bins and compute listing count and mean price per bin."""
    listings = read_table(spark, data_dir, "listings")
    unpivoted = unpivot_numeric_columns(
        listings, columns, "column_name", keep=["last_price"]
    )
    return distributions.equal_width_bins(
        unpivoted, "value", bins, ["column_name"], {"mean_price": avg("last_price")}
    )


def listing_outliers(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Compute box plot statistics to identify outliers in each column, such as days on market."""
    listings = read_table(spark, data_dir, "listings")
    unpivoted = unpivot_numeric_columns(listings, columns, "column_name")
    return distributions.compute_box_stats(unpivoted, "value", ["column_name"])
