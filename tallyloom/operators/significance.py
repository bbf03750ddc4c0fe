"""Two-sample hypothesis tests, computed from aggregates.

Each test adds its statistic, a ``p_value`` (two-sided by default) and ``rejected``. If a test is
undefined, for example on an empty sample, ``p_value`` is null and ``rejected`` is false.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyloom.functions.columns import ColumnOrName, to_column
from tallyloom.functions.numeric import finite_or_null, total
from tallyloom.functions.probability import normal_p_value, student_p_value
from tallyloom.operators.ranking import add_cumulative_weights
from tallyloom.operators.reshaping import build_summary_rows

DEFAULT_ALPHA = 0.05

# Smaller p-values are dominated by rounding error and are reported as 0.
MIN_P_VALUE = 1e-9


class ProportionColumns(NamedTuple):
    """The success and trial count columns of one sample."""

    successes: ColumnOrName
    trials: ColumnOrName


class Comparison(NamedTuple):
    """Two samples to compare, each defined by a row filter."""

    name: str
    first: Column
    second: Column
    alpha: float = DEFAULT_ALPHA


def _get_alpha_column(alpha: float) -> Column:
    if not 0 < alpha < 1:
        raise ValueError(f"a significance level lies between 0 and 1, not at {alpha}")
    return lit(alpha)


def _sum_inverse_sizes(n_1: Column, n_2: Column) -> Column:
    return try_divide(lit(1), n_1) + try_divide(lit(1), n_2)


def _add_test_result(df: DataFrame, p_value: Column, alpha: Column) -> DataFrame:
    p = col("p_value")
    return (
        df.withColumn("p_value", p_value)
        .withColumn("p_value", when(p < MIN_P_VALUE, 0.0).otherwise(p))
        .withColumn("rejected", coalesce(p < alpha, lit(False)))
    )


def run_proportion_test(
    counts: DataFrame,
    first: ProportionColumns,
    second: ProportionColumns,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Run a pooled two-proportion z-test (``first`` minus ``second``) on each row of ``counts``."""
    (successes_1, n_1), (successes_2, n_2) = map(to_column, first), map(
        to_column, second
    )
    pooled_rate = try_divide(successes_1 + successes_2, n_1 + n_2)
    difference = try_divide(successes_1, n_1) - try_divide(successes_2, n_2)
    variance = pooled_rate * (1 - pooled_rate) * _sum_inverse_sizes(n_1, n_2)
    z = when(variance > 0, try_divide(difference, sqrt(variance)))
    return _add_test_result(
        counts.withColumn("z", z), normal_p_value("z"), _get_alpha_column(alpha)
    )


def run_t_tests(
    df: DataFrame, value_col: str, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Run pooled-variance Student's t-tests in one pass, returning one row per ``comparison``."""

    def build_sample_aggs(condition: Column, suffix: int) -> dict[str, Column]:
        x = when(condition, finite_or_null(value_col))
        # Merging partial variances can give a tiny positive result even if all values are equal.
        sum_squares = when(F.min(x) < F.max(x), var_pop(x) * count(x)).otherwise(0.0)
        return {
            f"n_{suffix}": count(x),
            f"mean_{suffix}": avg(x),
            f"squares_{suffix}": sum_squares,
        }

    row_specs = [
        {
            "comparison": name,
            "alpha": _get_alpha_column(alpha),
            **build_sample_aggs(first, 1),
            **build_sample_aggs(second, 2),
        }
        for name, first, second, alpha in comparisons
    ]
    sample_stats = build_summary_rows(df, row_specs)

    n_1, n_2 = col("n_1"), col("n_2")
    dof = n_1 + n_2 - 2
    pooled_variance = try_divide(col("squares_1") + col("squares_2"), dof)
    std_error = sqrt(pooled_variance * _sum_inverse_sizes(n_1, n_2))
    t_stats = sample_stats.withColumn(
        "t_stat", try_divide(col("mean_1") - col("mean_2"), std_error)
    )
    return _add_test_result(
        t_stats, student_p_value("t_stat", dof), col("alpha")
    ).select(
        "comparison", "n_1", "n_2", "mean_1", "mean_2", "t_stat", "p_value", "rejected"
    )


def run_mann_whitney_test(
    df: DataFrame,
    value_col: str,
    first: Column,
    second: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
    alpha: float = DEFAULT_ALPHA,
    one_sided: bool = False,
) -> DataFrame:
    """Run a Mann-Whitney U test per group (normal approximation, tie and continuity corrected).

    ``u_1`` is the number of pairs in which the first sample's value is larger, with ties counted
    as 0.5. It is computed from the ranks of distinct values, which avoids a cross join. Repeated
    values can be passed as one row with a frequency ``weight``. ``one_sided`` tests in the
    direction of the observed difference.
    """
    row_weight = to_column(weight or lit(1))
    frequencies = (
        df.filter(finite_or_null(value_col).isNotNull())
        .groupBy(*by, to_column(value_col).alias("value"))
        .agg(
            total(row_weight, where=first).alias("in_1"),
            total(row_weight, where=second).alias("in_2"),
        )
        .withColumn("weight", col("in_1") + col("in_2"))
        .filter(col("weight") > 0)
    )
    x = col("value").cast("double")
    n_ties = col("weight").cast("double")
    sample_stats = (
        add_cumulative_weights(frequencies, by)
        .groupBy(*by)
        .agg(
            total("in_1").alias("n_1"),
            total("in_2").alias("n_2"),
            try_divide(F.sum(x * col("in_1")), F.sum("in_1")).alias("mean_1"),
            try_divide(F.sum(x * col("in_2")), F.sum("in_2")).alias("mean_2"),
            F.sum(col("in_1") * (col("below") + (n_ties + 1) / 2)).alias("rank_sum"),
            F.sum(n_ties * n_ties * n_ties - n_ties).alias("tie_term"),
            count("*").alias("n_values"),
        )
    )

    n_1 = col("n_1").cast("double")
    n_2 = col("n_2").cast("double")
    n, n_pairs = n_1 + n_2, n_1 * n_2
    u_stats = sample_stats.withColumn(
        "u_1", when(n_pairs > 0, col("rank_sum") - n_1 * (n_1 + 1) / 2)
    )
    variance = n_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    corrected_diff = greatest(F.abs(col("u_1") - n_pairs / 2) - 0.5, lit(0.0))
    z = when(col("n_values") > 1, try_divide(corrected_diff, sqrt(variance)))
    p_value = normal_p_value(z) / (2 if one_sided else 1)
    return _add_test_result(u_stats, p_value, _get_alpha_column(alpha)).drop(
        "rank_sum", "tie_term", "n_values"
    )
