"""Grouped summaries: dispersion, class means, rates and filter options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, var_samp, when

from tallyloom.functions.columns import to_column, unpivot
from tallyloom.functions.numeric import percent, relative_change
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.reshaping import unpivot_numeric_columns, build_summary_rows
from tallyloom.workspace import materialize


def compute_group_dispersion(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample variance and standard deviation per group and ``measure``."""
    return (
        unpivot_numeric_columns(df, columns, "measure", keep=by)
        .groupBy(*by, "measure")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
            stddev_samp("value").alias("deviation"),
        )
    )


def compute_class_means(
    df: DataFrame, features: Sequence[str], label_col: str, classes: Mapping[str, Any]
) -> DataFrame:
    """Return one row per ``feature``, with ``n_<class>`` and ``mean_<class>`` for each class."""
    class_filters = {
        name: to_column(label_col) == label for name, label in classes.items()
    }
    row_specs = []
    for feature in features:
        row_spec = {"feature": feature}
        for name, in_class in class_filters.items():
            value = when(in_class, to_column(feature))
            row_spec |= {f"n_{name}": count(value), f"mean_{name}": avg(value)}
        row_specs.append(row_spec)
    return build_summary_rows(df, row_specs)


def compute_target_rates(
    counts: DataFrame, positives_col: str, total_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each segment's target rate (``pct``) and relative ``excess`` over its group's minimum."""
    rates = materialize(counts.withColumn("pct", percent(positives_col, total_col)))
    return (
        lookup_join(rates, rates.groupBy(*by).agg(F.min("pct").alias("_lowest")), by)
        .withColumn("excess", relative_change("pct", "_lowest"))
        .drop("_lowest")
    )


def filter_options(df: DataFrame, columns: Sequence[str], time_col: str) -> DataFrame:
    """Return each column's distinct values for dashboard filters, with first and last seen times.

    The row whose ``filter`` is ``time_col`` has a null ``value`` and gives the full time range.
    """
    options = unpivot(
        {**{name: name for name in columns}, time_col: lit(None)}, "filter", "value"
    )
    return (
        df.select(options, time_col)
        .filter(col("value").isNotNull() | (col("filter") == time_col))
        .groupBy("filter", "value")
        .agg(F.min(time_col).alias("earliest"), F.max(time_col).alias("latest"))
    )
