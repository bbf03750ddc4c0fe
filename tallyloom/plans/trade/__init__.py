"""Wholesale trade reports: sales by brand and region, plus catalogue, airline and venue reports."""

from tallyloom.plans.trade.catalogue import (
    book_review_stats,
    power_user_reviews,
    top_publishers,
    top_rated_author,
)
from tallyloom.plans.trade.sales import (
    category_lifecycle,
    category_sales_spread,
    category_sales_t_tests,
    category_trends,
    regional_leaders,
    regional_sales_job,
    sales_correlations,
)
from tallyloom.plans.trade.shipping import flights_by_model, mean_daily_arrivals
from tallyloom.plans.trade.venues import chain_profile, venue_market_job

__all__ = [
    "book_review_stats",
    "category_lifecycle",
    "category_sales_spread",
    "category_sales_t_tests",
    "category_trends",
    "chain_profile",
    "flights_by_model",
    "mean_daily_arrivals",
    "power_user_reviews",
    "regional_leaders",
    "regional_sales_job",
    "sales_correlations",
    "top_publishers",
    "top_rated_author",
    "venue_market_job",
]
