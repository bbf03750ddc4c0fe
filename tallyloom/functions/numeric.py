"""Numeric expressions for reports. Division by zero returns null, and rounding is half-to-even."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, trim, try_divide, when

from tallyloom.functions.columns import ColumnOrName, to_column, map_values

_PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half-to-even to ``digits`` decimal places, matching NumPy and pandas."""
    scale = 10.0**digits
    return rint(to_column(value) * scale) / scale


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round to the nearest integer and cast to ``bigint``; null on overflow."""
    return rint(to_column(value)).try_cast("bigint")


def percent(
    part: ColumnOrName, whole: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``whole``, optionally rounded to ``digits`` decimals.

    Scales before dividing so that floating-point error does not hide exact ties in count ratios.
    """
    if digits is None:
        return try_divide(to_column(part) * 100.0, to_column(whole))
    scale = 10.0**digits
    return rint(try_divide(to_column(part) * (100 * scale), to_column(whole))) / scale


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the change from ``baseline`` to ``value`` as a fraction of ``baseline``."""
    return try_divide(to_column(value), to_column(baseline)) - 1


def overage(usage: ColumnOrName, allowance: ColumnOrName) -> Column:
    """Return usage in excess of the allowance, floored at 0; null if either input is null."""
    excess = to_column(usage) - to_column(allowance)
    return when(excess < 0, 0).otherwise(excess)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = to_column(value)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value.cast("double")) < float("inf"), value)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a value, optionally only over rows matching ``where``. Returns 0 instead of null."""
    value = to_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def parse_amount(
    text: ColumnOrName,
    codes: Mapping[str, float] | None = None,
    missing: float | None = None,
) -> Column:
    """Parse an unsigned decimal number, ignoring surrounding spaces; null if malformed.

    ``codes`` maps sentinel strings to numbers, and ``missing`` is the fill value for null input.
    """
    text = to_column(text)
    trimmed = trim(text)
    number = when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast("double"))
    return when(text.isNull(), missing).otherwise(map_values(text, codes or {}, number))
