"""Column expressions that derive features from raw listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, to_date, try_divide, when

from tallyloom.functions.columns import ColumnOrName, first_match
from tallyloom.functions.numeric import round_to_bigint, round_half_even
from tallyloom.functions.temporal import parse_iso_timestamp
from tallyloom.functions.text import normalize_yo, strip_qualifier

MAIN_CITY = "Ладоморск"
CENTRE_RADIUS_M = 10_500
CENTRE_RADIUS_KM = 11

UNKNOWN_LOCALITY = "Неизвестно"

# Settlement types that may prefix a locality name. Longer phrases must precede their substrings.
SETTLEMENT_TYPES = (
    "городской поселок",
    "поселок городского типа",
    "коттеджный поселок",
    "поселок при железнодорожной станции",
    "поселок станции",
    "поселок",
    "село",
    "деревня",
    "садоводческое некоммерческое товарищество",
    "садовое товарищество",
)


def normalize_locality(locality_col: ColumnOrName = "locality_name") -> Column:
    """Normalize a locality name and strip its settlement type so that spelling variants match."""
    return coalesce(
        strip_qualifier(normalize_yo(locality_col), SETTLEMENT_TYPES),
        lit(UNKNOWN_LOCALITY),
    )


def is_central(city: str) -> Column:
    """Return whether a listing is in ``city`` and within ``CENTRE_RADIUS_M`` of its centre."""
    return (col("locality_name") == city) & (
        col("city_centers_nearest") <= CENTRE_RADIUS_M
    )


def parse_posting_date() -> Column:
    """Return the listing's posting date, or null if its timestamp cannot be parsed."""
    return to_date(parse_iso_timestamp("first_day_exposition"))


def get_room_count() -> Column:
    """Return the room count, treating studios as one room regardless of the listed value."""
    return when(col("studio"), 1).otherwise(col("rooms"))


def classify_floor() -> Column:
    """Classify the floor as 'first', 'last' or 'other'; single-storey buildings get 'first'."""
    floor = col("floor_no")
    return first_match(
        [(floor == 1, "first"), (floor == col("floors_total"), "last")], "other"
    )


def compute_price_per_m2() -> Column:
    """Compute the price per square metre, rounded to an integer."""
    return round_to_bigint(try_divide("last_price", "total_area"))


def compute_area_percent(area_col: str) -> Column:
    """Compute ``area_col`` as a percentage of total area, rounded to three decimal places."""
    return round_half_even(try_divide(area_col, "total_area") * 100, 3)
