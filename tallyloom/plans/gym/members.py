"""Column definitions and completeness checks for the gym members table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, isnull, size, when

KEY_COL = "member_id"
LABEL_COL = "churn"
FEATURES = (
    "gender",
    "near_location",
    "partner",
    "promo_friends",
    "phone",
    "contract_period",
    "group_visits",
    "age",
    "avg_additional_charges_total",
    "month_to_end_contract",
    "lifetime",
    "avg_class_frequency_total",
    "avg_class_frequency_current_month",
)
BINARY_FEATURES = (
    "gender",
    "near_location",
    "partner",
    "promo_friends",
    "phone",
    "group_visits",
)
NUMERIC_FEATURES = tuple(
    feature for feature in FEATURES if feature not in BINARY_FEATURES
)


def find_incomplete_members(
    members: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return members with nulls in any required column, listing those columns in ``missing``."""
    missing_cols = array_compact(
        array(*[when(isnull(name), name) for name in required_cols])
    )
    return members.select(KEY_COL, missing_cols.alias("missing")).filter(
        size("missing") > 0
    )
