"""Data cleaning for raw tables, and reconciliation checks to detect data loss."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from tallyloom.functions.columns import ColumnOrName, to_column, first_match, in_range
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.quantiles import compute_quantiles


class ReconciliationError(RuntimeError):
    """Raised when a job's output totals do not match its input total."""


class Band(NamedTuple):
    """A numeric range from ``low`` to ``high`` (exclusive); unbounded if ``high`` is ``None``."""

    low: float
    high: float | None
    includes_low: bool = True


def reconcile_totals(
    label: str, expected: float, subtotals: Mapping[str, float]
) -> None:
    """Raise ``ReconciliationError`` unless ``subtotals`` sum to ``expected``.

    An integer ``expected`` must match exactly; a float is compared within a tolerance.
    """
    actual = sum(subtotals.values())
    require_exact = isinstance(expected, int)
    if actual != expected and (
        require_exact or not math.isclose(actual, expected, abs_tol=1e-6)
    ):
        raise ReconciliationError(
            f"{label}: expected {expected}, found {actual} in {dict(subtotals)}"
        )


def get_band_index(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the index of the first band containing the value, or null if none matches."""
    value = to_column(value)

    def is_in_band(band: Band) -> Column:
        in_open_interval = in_range(value, band.low, band.high, inclusive=False)
        return (
            in_open_interval | (value == band.low)
            if band.includes_low
            else in_open_interval
        )

    return first_match((is_in_band(band), index) for index, band in enumerate(bands))


def impute_median(
    df: DataFrame,
    value_col: str,
    group_col: ColumnOrName,
    sentinel: float | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Replace null and ``sentinel`` values with the median of the group's non-missing values.

    ``group_col`` may be a column or an expression such as ``get_band_index``. A missing value is
    null in the result if its group key is null or its group has only missing values.
    """
    keyed_df = df.withColumns(
        {
            "_group": to_column(group_col),
            value_col: nullif(to_column(value_col).cast("double"), lit(sentinel)),
        }
    )
    valid_key_df = keyed_df.filter(col("_group").isNotNull())
    medians = compute_quantiles(
        valid_key_df, value_col, {"_median": 0.5}, ["_group"], weight
    )
    return (
        lookup_join(keyed_df, medians, ["_group"])
        .withColumn(value_col, coalesce(to_column(value_col), "_median"))
        .drop("_group", "_median")
    )


def min_struct_by(*order_cols: str) -> Column:
    """Return an aggregate that selects the minimum struct of ``order_cols``, with nulls last.

    Unlike a window function, this is partially aggregated before the shuffle, so it is robust
    to skewed keys.
    """
    fields = []
    for index, name in enumerate(order_cols):
        fields += [to_column(name).isNull().alias(f"_missing_{index}"), to_column(name)]
    return F.min(struct(*fields))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ascending ``order_cols``, breaking ties on the other columns."""
    sort_cols = [
        *order_cols,
        *(name for name in df.columns if name not in {*keys, *order_cols}),
    ]
    first_rows = df.groupBy(*keys).agg(min_struct_by(*sort_cols).alias("_first"))
    return first_rows.select(
        *[
            name if name in keys else col("_first")[name].alias(name)
            for name in df.columns
        ]
    )
