"""Quantiles and modes that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tallyloom.functions.columns import ColumnOrName, to_column
from tallyloom.operators.ranking import (
    add_cumulative_weights,
    compute_value_frequencies,
)

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def compute_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles, with one row per non-empty group and one column per probability.

    Quantiles are linearly interpolated at position ``p * (n - 1)`` of the sorted values. Spark's
    built-in ``percentile`` gives the same results, but holds a group's distinct values in one task.
    """
    cumulative = add_cumulative_weights(
        compute_value_frequencies(df, value, by, weight), by
    )
    return cumulative.groupBy(*by).agg(*build_quantile_exprs(probabilities))


def build_quantile_exprs(probabilities: Mapping[str, float]) -> list[Column]:
    """Build exact quantile aggregates for value frequencies after ``add_cumulative_weights``."""
    return [
        _build_quantile_expr(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def _build_quantile_expr(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {probability}")
    value = col("value").cast("double")
    weight_below = col("below")
    position = (col("total_weight") - 1) * float(probability)
    # The value at a position is the largest one whose first occurrence is at or before it.
    lower = F.max(when(weight_below <= floor(position), value))
    upper = F.max(when(weight_below <= ceil(position), value))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (F.max(position) % 1)
    )


def estimate_percentiles(
    df: DataFrame,
    value: ColumnOrName,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Approximate percentiles in a single pass, with one row per non-empty group and ``pct``.

    Each ``estimate`` is one of the group's ``n`` values, and its rank is within ``rank_error * n``
    of the exact percentile's.
    """
    value = to_column(value)
    probabilities = [pct / 100 for pct in percentiles]
    return (
        df.filter(value.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(value, probabilities, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select(*by, "n", posexplode("estimates").alias("position", "estimate"))
        .select(
            *by, get(lit(list(percentiles)), "position").alias("pct"), "n", "estimate"
        )
    )


def find_modes(frequencies: DataFrame) -> DataFrame:
    """Return the ``compute_value_frequencies`` rows with the highest weight, including ties."""
    return frequencies.filter(
        col("weight") == frequencies.agg(F.max("weight")).scalar()
    )
