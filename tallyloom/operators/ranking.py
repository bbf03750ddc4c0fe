"""Exact ranks and row numbers that scale to groups of any size.

A plain window function sorts each group in a single task. This module instead aggregates equal
values, range-partitions the result and sorts the partitions in parallel. Each partition then only
needs the total weight of the preceding partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnan, lit, spark_partition_id, struct

from tallyloom.functions.columns import (
    ColumnOrName,
    all_of,
    to_column,
    in_range,
    map_values,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.workspace import materialize


class RankLimits(NamedTuple):
    """Exclusive lower and upper bounds on percentile rank; ``None`` means unbounded."""

    low: float | None
    high: float | None


def compute_value_frequencies(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the total ``weight`` per group and numeric ``value``, ignoring null and NaN.

    Each row has a weight of 1 unless ``weight`` names a column of row counts.
    """
    weighted = df.select(
        *by,
        to_column(value).alias("value"),
        to_column(weight or lit(1)).alias("weight"),
    )
    return (
        weighted.filter(
            col("value").isNotNull() & ~isnan("value") & (col("weight") > 0)
        )
        .groupBy(*by, "value")
        .agg(F.sum("weight").alias("weight"))
    )


def add_cumulative_weights(
    df: DataFrame,
    by: Sequence[str] = (),
    order: Sequence[ColumnOrName] = ("value",),
    weight: ColumnOrName = "weight",
) -> DataFrame:
    """Add ``below``, the summed weight of the group's preceding rows, and its ``total_weight``.

    ``order`` must be unique within each group. Rows are range-partitioned evenly, so a large group
    spans many partitions and no window exceeds one shuffle partition. Range boundaries are sampled,
    so the partitioned data is checkpointed to keep them stable across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(
            {
                "_table": lit(0),
                "_slice": spark_partition_id(),
                "_weight": to_column(weight),
            }
        )
    )
    group_keys = list(by) or ["_table"]
    if partitioned.rdd.getNumPartitions() > 1:
        cumulative = _cumsum_across_partitions(partitioned, group_keys, order)
    else:
        cumulative = _cumsum_over_window(partitioned, group_keys, order)
    return cumulative.drop("_table", "_slice", "_weight")


def _cumsum_across_partitions(
    partitioned: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    partition_keys = [*group_keys, "_slice"]
    # The offsets window has one row per partition, regardless of group size.
    partition_weights = partitioned.groupBy(*partition_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = _cumsum_over_window(partition_weights, group_keys, ["_slice"]).select(
        *partition_keys, struct("below", "total_weight").alias("_start")
    )
    # Union each partition's offset into its window as an extra row to avoid a join.
    with_offsets = partitioned.unionByName(offsets, allowMissingColumns=True)
    return (
        _cumsum_over_window(with_offsets, partition_keys, order)
        .withColumn(
            "_start",
            first("_start", ignorenulls=True).over(_whole(partition_keys, order)),
        )
        .filter(col("_weight").isNotNull())
        .withColumn("below", col("below") + col("_start.below"))
        .withColumn("total_weight", col("_start.total_weight"))
        .drop("_start")
    )


def _cumsum_over_window(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    full_window = _whole(by, order)
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.select(
        "*",
        (F.sum("_weight").over(running_window) - col("_weight")).alias("below"),
        F.sum("_weight").over(full_window).alias("total_weight"),
    )


def _whole(by: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def compute_value_ranks(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the percentile rank and descending rank of each distinct ``value`` per group.

    ``rank_pct`` is the value's average ascending rank divided by the number of values, so 10,
    20, 20, 30 give 0.25, 0.625, 0.625, 1. ``rank`` is 1 plus the number of larger values.
    """
    weight_below = col("below")
    weight = col("weight")
    total_weight = col("total_weight")
    return add_cumulative_weights(compute_value_frequencies(df, value, by), by).select(
        *by,
        "value",
        ((weight_below + (weight + 1) / 2) / total_weight).alias("rank_pct"),
        (total_weight - weight_below - weight + 1).alias("rank"),
    )


def rank_pct(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_pct``, each row's percentile rank within its group; null for missing values."""
    ranks = compute_value_ranks(df, value, by).select(
        *by, col("value").alias(value), "rank_pct"
    )
    return lookup_join(df, ranks, [*by, value])


def add_descending_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a descending ``<column>_rank`` per column; ties share a rank, missing values get null."""
    ranks = compute_value_ranks(
        unpivot_numeric_columns(df, columns, "name"), "value", ["name"]
    )
    for name in columns:
        column_ranks = (
            ranks.filter(col("name") == name)
            .select("value", "rank")
            .toDF(name, f"{name}_rank")
        )
        df = lookup_join(df, column_ranks, [name])
    return df


def build_rank_filters(
    df: DataFrame, limits: Mapping[str, RankLimits]
) -> dict[str, Column]:
    """Build a predicate per column that checks its percentile rank in ``df`` is within its limits.

    Rank is monotonic in the value, so each predicate is a plain value range that can be pushed
    down to the scan without joining ranks back to rows. Missing values fail the predicate.
    """
    values = unpivot_numeric_columns(df, list(limits), "name")
    rank_conditions = {
        name: in_range("rank_pct", *bounds, inclusive=False)
        for name, bounds in limits.items()
    }
    value_bounds = (
        compute_value_ranks(values, "value", ["name"])
        .filter(map_values("name", rank_conditions))
        .groupBy("name")
        .agg(F.min("value"), F.max("value"))
    )
    range_filters = {
        name: in_range(name, low, high) for name, low, high in value_bounds.collect()
    }
    return {name: range_filters.get(name, lit(False)) for name in limits}


def trim_by_rank(
    df: DataFrame, limits: Mapping[str, RankLimits], keep_missing: bool = False
) -> DataFrame:
    """Drop outliers, keeping rows whose percentile rank is within limits in every listed column."""
    conditions = build_rank_filters(df, limits)
    if keep_missing:
        conditions = {
            name: in_bounds | to_column(name).isNull()
            for name, in_bounds in conditions.items()
        }
    return df.filter(all_of(conditions.values()))


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "place"
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``, which must have no ties."""
    cumulative = add_cumulative_weights(df, order=order, weight=lit(1))
    return cumulative.select(
        *map(to_column, df.columns), (col("below") + 1).alias(name)
    )


def get_top_k(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based row number.

    Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    if not by:
        top_rows = add_row_numbers(df.orderBy(*order).limit(k), order, name)
        return top_rows.withColumn(name, col(name).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= k)
