"""Product market analysis: category lifecycles, market share trends and regional sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    try_divide,
    year,
)

from tallyloom.functions.columns import first_match
from tallyloom.functions.numeric import relative_change, total
from tallyloom.operators.joins import cross_join_summary
from tallyloom.operators.ranking import get_top_k
from tallyloom.operators.windows import add_cumulative_shares, add_totals


def category_lifecycle(sales: DataFrame, titles: DataFrame) -> DataFrame:
    """Return titles sold and ``amount`` per category and year, with its first and last sales year.

    ``sales`` has ``title_id``, ``sold_at`` and ``amount``; ``titles`` maps titles to categories.
    """
    yearly_sales = (
        sales.dropna(subset=["sold_at"])
        .groupBy("title_id", year("sold_at").alias("sales_year"))
        .agg(F.sum("amount").alias("amount"))
        .join(titles.dropna(subset=["category"]), "title_id")
        .groupBy("category", "sales_year")
        .agg(count("*").alias("n_titles"), total("amount").alias("amount"))
    )
    year_bounds = {"first_year": F.min("sales_year"), "last_year": F.max("sales_year")}
    return add_totals(yearly_sales, year_bounds, ["category"]).withColumn(
        "span_years", col("last_year") - col("first_year") + 1
    )


def category_trends(lifecycle: DataFrame, n_years: int) -> DataFrame:
    """Return each category's sales over the last ``n_years`` of data and its market share trend.

    The trend compares market share in the last two years rather than sales, because the latest
    year is usually incomplete and has lower sales in every category.
    """
    with_latest_year = add_totals(lifecycle, {"latest": F.max("sales_year")})
    years_ago = col("latest") - col("sales_year")
    recent_sales = (
        with_latest_year.filter(years_ago < max(n_years, 2))
        .groupBy("category")
        .agg(
            total("amount", where=years_ago < n_years).alias("amount"),
            total("amount", where=years_ago == 1).alias("previous"),
            total("amount", where=years_ago == 0).alias("last"),
        )
    )
    market_totals = {"all_previous": F.sum("previous"), "all_last": F.sum("last")}
    prev_share = try_divide("previous", "all_previous")
    last_share = try_divide("last", "all_last")
    trend_cases = [
        (last_share > prev_share, "rising"),
        (last_share < prev_share, "falling"),
        (last_share == prev_share, "steady"),
    ]
    return add_totals(recent_sales, market_totals).select(
        "category",
        "amount",
        prev_share.alias("previous_share"),
        last_share.alias("last_share"),
        relative_change(last_share, prev_share).alias("share_growth"),
        first_match(trend_cases).alias("trend"),
    )


def build_regional_profiles(sales: DataFrame, regions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories by sales per dimension, with their share in each region.

    ``sales`` has one ``amount`` per ``dimension``, ``category`` and ``region_name``. Shares are
    relative to the selected categories, not the whole market. ``regions`` is a small, fixed list
    of regions to report, including those without sales.
    """
    category_totals = sales.groupBy("dimension", "category").agg(
        F.sum("amount").alias("overall")
    )
    top_categories = get_top_k(
        category_totals, [desc("overall"), "category"], k, by=["dimension"]
    )
    grid = cross_join_summary(
        top_categories, regions.agg(collect_set("region_name").alias("regions"))
    ).select("dimension", "category", explode("regions").alias("region_name"), "place")
    regional_sales = grid.join(sales, ["dimension", "category", "region_name"], "left")
    return add_cumulative_shares(
        regional_sales.fillna(0.0, ["amount"]),
        "amount",
        ["dimension", "region_name"],
        "place",
    )
