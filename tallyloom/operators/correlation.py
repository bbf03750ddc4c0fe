"""Pearson correlation between columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyloom.functions.columns import to_column, unpivot
from tallyloom.functions.numeric import finite_or_null


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute correlations in a single pass, returning one row per group and ordered column pair.

    Each pair uses the ``n`` rows where both values are present (pairwise deletion).
    ``correlation`` is null if either column is constant across those rows.
    """
    values_df = df.select(
        *by, array(*[finite_or_null(c).cast("double") for c in columns]).alias("values")
    )
    if not by:
        # An all-null row affects no statistics, but ensures empty input still yields a full matrix.
        null_array = array_repeat(lit(None).cast("double"), len(columns))
        values_df = values_df.union(
            df.sparkSession.range(0, 1, 1, 1).select(null_array)
        )

    i, j = col("i"), col("j")
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    index_array = array(
        *[struct(lit(a).alias("i"), lit(b).alias("j")) for a, b in index_pairs]
    )
    upper_triangle = values_df.select(*by, "values", inline(index_array)).withColumns(
        {"x": get("values", i), "y": get("values", j)}
    )
    correlations = _compute_pairwise_correlations(upper_triangle, [*by, "i", "j"])

    column_names = lit(list(columns))
    name_pairs = [
        struct(
            get(column_names, a).alias("column_a"),
            get(column_names, b).alias("column_b"),
        )
        for a, b in ((i, j), (j, i))
    ]
    return correlations.select(
        *by, inline(array_distinct(array(*name_pairs))), "n", "correlation"
    )


def compute_target_correlations(
    df: DataFrame, target_col: str, factor_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate ``target_col`` with each factor, returning ``n`` and ``correlation`` per ``factor``."""
    factor_exprs = {name: finite_or_null(name).cast("double") for name in factor_cols}
    pairs = df.select(
        *by,
        finite_or_null(target_col).cast("double").alias("y"),
        unpivot(factor_exprs, "factor", "x"),
    )
    return _compute_pairwise_correlations(pairs, [*by, "factor"])


def _compute_pairwise_correlations(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    x, y = col("x"), col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return (
        pairs.withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy(*by)
        .agg(count(x).alias("n"), when(has_variance, clamped).alias("correlation"))
    )


def correlation_of_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Correlate the column means of the ``by`` groups, weighting all ``n_groups`` equally."""
    # If all values are equal, use that value as the mean so that floating-point error cannot
    # introduce variance into a constant column.
    mean_exprs = [
        when(F.min(value) == F.max(value), F.min(value))
        .otherwise(avg(value))
        .alias(name)
        for name, value in zip(columns, map(to_column, columns))
    ]
    group_means = df.dropna(subset=list(by)).groupBy(*by).agg(*mean_exprs)
    return compute_correlation_matrix(group_means, columns).withColumnRenamed(
        "n", "n_groups"
    )
