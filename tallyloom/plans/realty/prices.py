"""Analysis of the factors that drive listing prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    weekday,
    when,
    year,
)

from tallyloom.functions.columns import all_of
from tallyloom.operators import correlation
from tallyloom.operators.distributions import (
    equal_width_bins,
    aggregate_by_rounded_unit,
)
from tallyloom.operators.profiling import compute_rule_impact
from tallyloom.operators.ranking import RankLimits, build_rank_filters
from tallyloom.operators.reshaping import unpivot_factors
from tallyloom.plans.inputs import load_table
from tallyloom.plans.realty import features
from tallyloom.plans.realty.features import CENTRE_RADIUS_KM, MAIN_CITY
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table

# Outliers are trimmed in two passes: the second ranks only the listings that pass the area filter.
AREA_LIMITS = {"total_area": RankLimits(None, 0.975)}
ADDITIONAL_LIMITS = {
    "ceiling_height": RankLimits(0.01, 0.99),
    "days_exposition": RankLimits(0.1, 0.975),
}


def listing_price_drivers_job(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = MAIN_CITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute mean price by room count, floor and posting date, overall and in the city centre.

    Outliers are excluded. Outputs ``mean_prices`` and ``trimming`` (the share of listings that
    pass each filter).
    """
    listings = load_table(spark, data_dir, "listings")
    outlier_filters = _build_outlier_filters(listings)
    filtered_listings = listings.filter(all_of(outlier_filters.values())).withColumn(
        "posted", features.parse_posting_date()
    )
    factors = {
        "rooms": features.get_room_count(),
        "floor": features.classify_floor(),
        "weekday": weekday("posted"),
        "month": month("posted"),
        "year": year("posted"),
    }
    listings_by_zone = filtered_listings.withColumn("zone_name", _explode_zones(city))
    mean_prices = (
        unpivot_factors(
            listings_by_zone, factors, ["zone_name", "last_price"], "factor_level"
        )
        .groupBy("zone_name", "factor", "factor_level")
        .agg(count("*").alias("n_listings"), avg("last_price").alias("mean_price"))
    )
    outputs = {
        "mean_prices": mean_prices,
        "trimming": compute_rule_impact(listings, outlier_filters),
    }
    return write_output_tables(outputs, output_dir)["mean_prices"]


def listing_price_bins_job(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = MAIN_CITY,
    bins: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute mean price and price per square metre in equal-width bins, excluding outliers.

    The 'usual_area' sample excludes only the largest flats, 'trimmed' excludes all outliers, and
    'centre' is the city-centre subset of 'trimmed'. Each sample is binned over its own value range.
    Outputs ``price_bins`` and ``trimming`` (the share of listings that pass each filter).
    """
    listings = load_table(spark, data_dir, "listings")
    outlier_filters = _build_outlier_filters(listings)
    is_inlier = all_of(outlier_filters.values())
    samples = {
        "usual_area": (outlier_filters["total_area"], ["total_area", "last_price"]),
        "trimmed": (is_inlier, ["city_centers_nearest"]),
        "centre": (
            is_inlier & features.is_central(city),
            ["total_area", "last_price", "floor_no"],
        ),
    }
    sample_structs = [
        struct(
            lit(sample_name).alias("sample_name"),
            lit(col_name).alias("column_name"),
            when(in_sample, col(col_name).cast("double")).alias("value"),
        )
        for sample_name, (in_sample, columns) in samples.items()
        for col_name in columns
    ]
    unpivoted = listings.select(
        "last_price",
        features.compute_price_per_m2().alias("price_m2"),
        inline(array(*sample_structs)),
    )
    aggregations = {"mean_price": avg("last_price"), "mean_price_m2": avg("price_m2")}
    price_bins = equal_width_bins(
        unpivoted, "value", bins, ["sample_name", "column_name"], aggregations
    )
    outputs = {
        "price_bins": price_bins.withColumnRenamed("n", "n_listings"),
        "trimming": compute_rule_impact(listings, outlier_filters),
    }
    return write_output_tables(outputs, output_dir)["price_bins"]


def _build_outlier_filters(listings: DataFrame) -> dict[str, Column]:
    filters = build_rank_filters(listings, AREA_LIMITS)
    filters |= build_rank_filters(
        listings.filter(all_of(filters.values())), ADDITIONAL_LIMITS
    )
    filters |= {
        "floors_total": col("floors_total") > 0,
        "last_price": isnotnull("last_price"),
    }
    return filters


def _explode_zones(city: str) -> Column:
    central_zones = when(features.is_central(city), lit(["all", "centre"]))
    return explode(central_zones.otherwise(lit(["all"])))


def price_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = MAIN_CITY,
    factors: Sequence[str] = (
        "total_area",
        "rooms",
        "ceiling_height",
        "city_centers_nearest",
    ),
) -> DataFrame:
    """Compute the correlation between price and each factor, overall and in the city centre."""
    listings = read_table(spark, data_dir, "listings").withColumn(
        "rooms", features.get_room_count()
    )
    listings_by_zone = listings.withColumn("zone_name", _explode_zones(city))
    return correlation.compute_target_correlations(
        listings_by_zone, "last_price", factors, ["zone_name"]
    )


def distance_price_profile(
    spark: SparkSession, data_dir: str, *, city: str = MAIN_CITY
) -> DataFrame:
    """Aggregate prices by distance to the city centre, rounded to km, to locate its boundary."""
    listings = (
        read_table(spark, data_dir, "listings")
        .filter(col("locality_name") == city)
        .withColumn("price_m2", features.compute_price_per_m2())
        .dropna(subset=["price_m2"])
    )
    aggregations = {
        "n_listings": count("*"),
        "mean_price": avg("last_price"),
        "mean_price_m2": avg("price_m2"),
    }
    prices_by_km = aggregate_by_rounded_unit(
        listings, "city_centers_nearest", 1000, "km", aggregations
    )
    return prices_by_km.withColumn("is_centre", col("km") < CENTRE_RADIUS_KM)


def correlation_of_means(
    spark: SparkSession, data_dir: str, *, city: str = MAIN_CITY
) -> DataFrame:
    """Correlate area, ceiling height and price of city-centre listings, averaged by room count."""
    central_listings = read_table(spark, data_dir, "listings").filter(
        features.is_central(city)
    )
    return correlation.correlation_of_means(
        central_listings.withColumn("rooms", features.get_room_count()),
        ["total_area", "ceiling_height", "last_price"],
        ["rooms"],
    )
