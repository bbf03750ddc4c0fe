"""Real estate analytics: listing preparation, price analysis and location reports."""

from tallyloom.plans.realty.places import (
    locality_names,
    locality_prices,
    street_density,
    street_districts,
)
from tallyloom.plans.realty.preparation import (
    describe_numeric,
    equal_width_bins,
    listing_outliers,
    listing_preparation_job,
)
from tallyloom.plans.realty.prices import (
    correlation_of_means,
    distance_price_profile,
    listing_price_bins_job,
    listing_price_drivers_job,
    price_correlations,
)

__all__ = [
    "correlation_of_means",
    "describe_numeric",
    "distance_price_profile",
    "equal_width_bins",
    "listing_outliers",
    "listing_preparation_job",
    "listing_price_drivers_job",
    "locality_names",
    "locality_prices",
    "price_correlations",
    "listing_price_bins_job",
    "street_density",
    "street_districts",
]
