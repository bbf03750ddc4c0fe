"""Listing reports by locality, street and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lower

from tallyloom.functions.text import find_segment_with_keyword
from tallyloom.operators import venues
from tallyloom.operators.quantiles import compute_quantiles
from tallyloom.operators.ranking import add_row_numbers
from tallyloom.plans.realty.features import normalize_locality, compute_price_per_m2
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

# Street types used to identify the street in an address, keyed by their common abbreviations.
STREET_ABBREVIATIONS = {
    "ул": "улица",
    "пр-т": "проспект",
    "пер": "переулок",
    "ш": "шоссе",
    "б-р": "бульвар",
    "наб": "набережная",
}


def locality_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw locality names to normalized ones, with each locality's median distance to centre."""
    distance_counts = materialize(
        read_table(spark, data_dir, "listings")
        .groupBy("locality_name", "city_centers_nearest")
        .count()
        .withColumn("clean_name", normalize_locality())
    )
    medians = compute_quantiles(
        distance_counts,
        "city_centers_nearest",
        {"median_distance": 0.5},
        ["clean_name"],
        "count",
    )
    return (
        distance_counts.groupBy("locality_name", "clean_name")
        .agg(F.sum("count").alias("n_listings"))
        .join(medians, "clean_name", "left")
        .select("locality_name", "clean_name", "n_listings", "median_distance")
    )


def locality_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count and mean price per square metre by locality, and rank by each."""
    locality_stats = (
        read_table(spark, data_dir, "listings")
        .select(
            "locality_name", compute_price_per_m2().cast("double").alias("price_m2")
        )
        .dropna(subset=["price_m2"])
        # Pre-aggregate by raw name so normalization runs once per name instead of once per listing.
        .groupBy("locality_name")
        .agg(count("*").alias("n"), F.sum("price_m2").alias("prices"))
        .groupBy(normalize_locality().alias("clean_name"))
        .agg(
            F.sum("n").alias("n_listings"),
            (F.sum("prices") / F.sum("n")).alias("mean_price_m2"),
        )
    )
    for rank_col, metric_col in (
        ("busy_place", "n_listings"),
        ("price_place", "mean_price_m2"),
    ):
        locality_stats = add_row_numbers(
            locality_stats, [desc(metric_col), "clean_name"], rank_col
        )
        locality_stats = locality_stats.withColumn(rank_col, col(rank_col).cast("int"))
    return locality_stats


def street_density(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Compute listing count and area quartiles per street.

    Also ranks the ``top`` streets by listing count and flags streets with a single listing.
    """
    listings = read_table(spark, data_dir, "listings").dropna(subset=["locality_name"])
    street = find_segment_with_keyword("address", list(STREET_ABBREVIATIONS.values()))
    street_stats = venues.street_density(
        listings.withColumn("street", street),
        ["locality_name", "street"],
        "total_area",
        top,
    )
    return street_stats.withColumnsRenamed(
        {"n": "n_listings", "q1": "area_q1", "q2": "area_median", "q3": "area_q3"}
    )


def street_districts(
    spark: SparkSession,
    data_dir: str,
    *,
    register: DataFrame | None = None,
    top: int = 10,
) -> DataFrame:
    """Look up districts for the ``top`` streets by listing count and for single-listing streets.

    ``register`` has the columns ``locality``, ``street`` and ``district``, and defaults to the
    ``street_register`` table. Join keys are normalized for case, word order, punctuation, ё and
    abbreviations. Returns one row per street and district; unmatched streets get a null district.
    """
    if register is None:
        register = read_table(spark, data_dir, "street_register")

    def add_join_keys(df: DataFrame, locality_col: str) -> DataFrame:
        return df.withColumns(
            {
                "place_key": normalize_locality(lower(locality_col)),
                "street_key": venues.build_street_key("street", STREET_ABBREVIATIONS),
            }
        )

    join_keys = ["place_key", "street_key"]
    district_lookup = (
        add_join_keys(register.dropna(), "locality")
        .select(*join_keys, "district")
        .distinct()
    )
    street_stats = street_density(spark, data_dir, top=top)
    selected_streets = street_stats.filter(isnotnull("top_place") | col("is_single"))
    return (
        add_join_keys(selected_streets, "locality_name")
        .join(district_lookup, join_keys, "left")
        .select(
            "locality_name",
            "street",
            "district",
            "n_listings",
            "top_place",
            "is_single",
        )
    )
