"""Sales reports by brand, product type, year and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, isnotnull, lit

from tallyloom.functions.columns import all_of, unpivot
from tallyloom.functions.numeric import finite_or_null, total
from tallyloom.operators import markets
from tallyloom.operators.correlation import compute_target_correlations
from tallyloom.operators.distributions import compute_box_stats
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.profiling import compute_rule_impact
from tallyloom.operators.ranking import get_top_k
from tallyloom.operators.significance import DEFAULT_ALPHA, Comparison, run_t_tests
from tallyloom.plans.trade.tables import located
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, stage_to_parquet

# Maps each market dimension to its source column in the part table.
DIMENSIONS = {"brand": "p_brand", "type": "p_type"}


def category_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parts sold and sales per brand and year, with each brand's year range and span."""
    brands_df = _load_parts(spark, data_dir).select(
        "title_id", col("p_brand").alias("category")
    )
    return markets.category_lifecycle(_load_sales(spark, data_dir), brands_df)


def category_trends(spark: SparkSession, data_dir: str, *, years: int = 3) -> DataFrame:
    """Compute each brand's sales over the last ``years`` years and its market share trend."""
    return markets.category_trends(category_lifecycle(spark, data_dir), years)


def category_sales_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-part sales by brand, to show sales concentration."""
    part_sales_df = _load_title_sales(spark, data_dir).withColumnRenamed(
        "p_brand", "category"
    )
    return compute_box_stats(
        part_sales_df.dropna(subset=["category"]), "amount", ["category"]
    )


def sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate per-part total sales with size and list price within each brand."""
    part_sales_df = _load_title_sales(spark, data_dir).withColumnsRenamed(
        {"p_brand": "category", "p_size": "size", "p_retailprice": "list_price"}
    )
    branded_sales_df = part_sales_df.dropna(subset=["category"])
    return compute_target_correlations(
        branded_sales_df, "amount", ["size", "list_price"], ["category"]
    )


def category_sales_t_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    brands: tuple[str, str] = ("Brand#1", "Brand#2"),
    types: tuple[str, str] = ("ECONOMY", "PROMO"),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run t-tests on mean sales per part between two brands, and between two product types."""
    brand = col("p_brand")
    part_type = col("p_type")
    comparisons = [
        Comparison("brand", brand == brands[0], brand == brands[1], alpha),
        Comparison("type", part_type == types[0], part_type == types[1], alpha),
    ]
    return run_t_tests(_load_title_sales(spark, data_dir), "amount", comparisons)


def regional_sales_job(
    spark: SparkSession, data_dir: str, *, top: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Compute regional shares and cumulative shares for the best-selling brands and types.

    Outputs ``profiles``, ``lines_left_out`` (excluded line items by reason) and ``running_shares``
    (pivoted to one row per region and one column per selected category).
    """
    regional_sales_df = materialize(_aggregate_regional_sales(spark, data_dir))
    regions_df = read_table(spark, data_dir, "region").select(
        col("r_name").alias("region_name")
    )
    profiles_df = materialize(
        markets.build_regional_profiles(
            _aggregate_category_sales(regional_sales_df), regions_df, top
        )
    )
    pivot_label = concat_ws(" ", "dimension", "place", "category")
    outputs = {
        "profiles": profiles_df,
        "lines_left_out": compute_rule_impact(
            regional_sales_df, _get_line_validation_rules(), weight="n_lines"
        ),
        "running_shares": profiles_df.withColumn("heading", pivot_label)
        .groupBy("region_name")
        .pivot("heading")
        .max("cum_share"),
    }
    return write_output_tables(outputs, output_dir)["profiles"]


def regional_leaders(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the top brands and types per region, which may differ from the overall ranking."""
    sales_df = _aggregate_category_sales(_aggregate_regional_sales(spark, data_dir))
    return get_top_k(
        sales_df, [desc("amount"), "category"], top, by=["dimension", "region_name"]
    )


def _aggregate_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum all line items, valid or not, by brand, type, region and validity flags."""
    regions_df = broadcast(read_table(spark, data_dir, "region"))
    supplier_regions_df = (
        located(spark, data_dir, "supplier", "s_nationkey")
        .join(regions_df, col("n_regionkey") == col("r_regionkey"))
        .select(
            col("s_suppkey").alias("supplier_id"), col("r_name").alias("region_name")
        )
    )
    agg_exprs = [F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount")]
    line_items_df = _load_sales(spark, data_dir).withColumns(
        {"has_amount": isnotnull("amount"), "n_lines": lit(1)}
    )

    # Scan line items only once. If the join needs to detect hot supplier keys, it rereads only
    # the staged aggregates.
    def aggregate_and_stage(df: DataFrame) -> DataFrame:
        return stage_to_parquet(
            df.groupBy("title_id", "supplier_id", "has_amount").agg(*agg_exprs)
        )

    return (
        lookup_join(
            line_items_df,
            supplier_regions_df,
            ["supplier_id"],
            before_rereading=aggregate_and_stage,
        )
        .groupBy("title_id", "region_name", "has_amount")
        .agg(*agg_exprs)
        .join(
            _load_parts(spark, data_dir).withColumn("has_part", lit(True)),
            "title_id",
            "left",
        )
        .groupBy(*DIMENSIONS.values(), "region_name", "has_amount", "has_part")
        .agg(*agg_exprs)
    )


def _get_line_validation_rules() -> dict[str, Column]:
    return {
        "has_amount": col("has_amount"),
        "has_part": col("has_part"),
        "has_region": isnotnull("region_name"),
    }


def _aggregate_category_sales(regional_sales_df: DataFrame) -> DataFrame:
    return (
        regional_sales_df.filter(all_of(_get_line_validation_rules().values()))
        .select("region_name", "amount", unpivot(DIMENSIONS, "dimension", "category"))
        .dropna(subset=["category"])
        .groupBy("dimension", "category", "region_name")
        .agg(F.sum("amount").alias("amount"))
    )


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").select(
        col("l_partkey").alias("title_id"),
        col("l_suppkey").alias("supplier_id"),
        col("l_shipdate").alias("sold_at"),
        finite_or_null("l_extendedprice").alias("amount"),
    )


def _load_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part").withColumnRenamed(
        "p_partkey", "title_id"
    )


def _load_title_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every part ordered at least once, with its total sales as ``amount``."""
    totals_df = (
        _load_sales(spark, data_dir)
        .groupBy("title_id")
        .agg(total("amount").alias("amount"))
    )
    return totals_df.join(_load_parts(spark, data_dir), "title_id")
