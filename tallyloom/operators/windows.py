"""Window calculations for reports: totals, shares and running sums.

Intended for aggregated data. Each ``by`` group is a single window partition, so its size should be
bounded (e.g. the dates of a test or the steps of a funnel). For raw rows see ``operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lag, try_divide

from tallyloom.functions.columns import ColumnOrName
from tallyloom.functions.numeric import percent
from tallyloom.operators.joins import cross_join_summary
from tallyloom.workspace import materialize


def add_totals(
    df: DataFrame, aggs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add group-level aggregates to each row, or table-level aggregates if ``by`` is empty.

    To avoid a single-partition window, table-level aggregates are computed in parallel from the
    materialized input and cross joined back.
    """
    if by:
        window = Window.partitionBy(*by)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})
    df = materialize(df)
    return cross_join_summary(
        df, df.agg(*[agg.alias(name) for name, agg in aggs.items()])
    )


def add_share_of_total(
    df: DataFrame, value_col: str, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add each row's value as a fraction of its group's total."""
    df = add_totals(df, {name: F.sum(value_col)}, by)
    return df.withColumn(name, try_divide(value_col, name))


def add_percent_of_max(
    df: DataFrame, value_col: str, by: Sequence[str] = (), name: str = "pct"
) -> DataFrame:
    """Add each row's value as a percentage of its group's maximum, rounded to one decimal."""
    df = add_totals(df, {name: F.max(value_col)}, by)
    return df.withColumn(name, percent(value_col, name, digits=1))


def add_running_totals(
    df: DataFrame, value_cols: Sequence[str], by: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Add a running sum ``cum_<column>`` for each column, including rows tied on ``order_by``."""
    window = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns(
        {f"cum_{name}": F.sum(name).over(window) for name in value_cols}
    )


def add_cumulative_shares(
    df: DataFrame, value_col: str, by: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Add each row's ``share`` of its group total and the running ``cum_share``, ending at 1."""
    window = Window.partitionBy(*by)
    group_total = F.sum(value_col).over(window)
    return df.withColumns(
        {
            "share": try_divide(value_col, group_total),
            "cum_share": try_divide(
                F.sum(value_col).over(window.orderBy(order_by)), group_total
            ),
        }
    )


def add_step_ratios(
    df: DataFrame, value_col: str, by: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Add each value as a percentage of the previous and first rows (both 100 on the first row)."""
    window = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns(
        {
            "pct_previous": percent(
                value_col, coalesce(lag(value_col).over(window), value_col), digits=1
            ),
            "pct_first": percent(value_col, first(value_col).over(window), digits=1),
        }
    )
