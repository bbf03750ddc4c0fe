"""Cohort analysis: group users by the period they were first seen and track them by cohort age.

Results are sparse: (cohort, age) combinations with no activity are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, max_by, posexplode, when

from tallyloom.functions.columns import ColumnOrName, to_column
from tallyloom.functions.temporal import period_start, periods_between
from tallyloom.operators.windows import add_running_totals, add_totals
from tallyloom.workspace import materialize


def get_first_seen(
    events: DataFrame, user_col: str, time_col: str, output_col: str
) -> DataFrame:
    """Return one row per user, with their earliest timestamp as ``output_col``."""
    return events.groupBy(user_col).agg(F.min(time_col).alias(output_col))


def aggregate_cohort_activity(
    events: DataFrame,
    user_col: str,
    time_col: str,
    grain: str = "month",
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Count active users per ``cohort`` and ``period``, with ``age``, ``cohort_size`` and ``sums``.

    Cohorts are assigned within each ``by`` group. Events are first reduced to one row per user
    and period, so each window partition is bounded by the number of periods, even for the most
    active users.
    """
    activity = events.select(
        *by, user_col, period_start(time_col, grain).alias("period"), *sums
    )
    activity = activity.dropna(subset=[user_col, "period"])
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    user_periods = (
        activity.groupBy(*by, user_col, "period").agg(*sum_exprs)
        if sums
        else activity.distinct()
    )
    cohort_df = (
        user_periods.withColumn(
            "cohort", F.min("period").over(Window.partitionBy(*by, user_col))
        )
        .groupBy(*by, "cohort", "period")
        .agg(count("*").alias("n_active"), *sum_exprs)
        .withColumn("age", periods_between("cohort", "period", grain))
    )
    return add_totals(
        cohort_df, {"cohort_size": _get_value_at_age_zero("n_active")}, [*by, "cohort"]
    )


def _get_value_at_age_zero(value_col: str) -> Column:
    return F.max(when(col("age") == 0, col(value_col)))


def compute_retention(
    events: DataFrame,
    user_col: str,
    time_col: str,
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the fraction of each cohort that is active at each age (always 1 at age 0)."""
    return aggregate_cohort_activity(events, user_col, time_col, grain, by).select(
        *by,
        "cohort",
        "age",
        "period",
        "n_active",
        "cohort_size",
        (col("n_active") / col("cohort_size")).alias("retention"),
    )


def compute_lifetime_value(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-age, cumulative and total revenue per buyer (LTV) for monthly buyer cohorts."""
    cohort_keys = [*by, "cohort"]
    ltv_df = aggregate_cohort_activity(
        orders, "uid", "buy_ts", by=by, sums=["revenue"]
    ).select(
        *cohort_keys,
        "age",
        "cohort_size",
        "revenue",
        (col("revenue") / col("cohort_size")).alias("ltv"),
    )
    ltv_df = add_running_totals(ltv_df, ["ltv"], cohort_keys, "age")
    return add_totals(ltv_df, {"total_ltv": max_by("cum_ltv", "age")}, cohort_keys)


def pivot_by_age(
    cohort_df: DataFrame,
    value_col: ColumnOrName,
    keys: Sequence[str] = ("cohort", "cohort_size"),
    ages: int | None = None,
) -> DataFrame:
    """Pivot cohort metrics for a heat map: one row per key, with columns ``age_0``, ``age_1``, etc.

    The age columns are contiguous up to the maximum age in the data, unless ``ages`` specifies
    how many to return.
    """
    cohort_df = cohort_df.select(*keys, "age", to_column(value_col).alias("cell"))
    if ages is None:
        cohort_df = materialize(cohort_df)
        ages = cohort_df.agg(F.max("age") + 1).first()[0] or 0
    pivoted_df = cohort_df.groupBy(*keys).pivot("age", list(range(ages))).max("cell")
    return pivoted_df.toDF(*keys, *[f"age_{age}" for age in range(ages)])


def unpivot_age_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the output of ``pivot_by_age`` into ``age`` and ``cell`` columns, keeping nulls."""
    age_cols = [name for name in matrix.columns if name.startswith("age_")]
    unpivot_expr = posexplode(array(*age_cols).cast("array<double>")).alias(
        "age", "cell"
    )
    return matrix.select(*matrix.drop(*age_cols).columns, unpivot_expr)


def buyer_retention(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers per first-visit month and age, relative to the cohort's first-month buyers.

    The ratio may exceed 1. Cohorts with no orders in their first month are omitted.
    """
    cohorts = get_first_seen(visits, "uid", "start_ts", "first_ts").select(
        "uid", period_start("first_ts", "month").alias("cohort")
    )
    buyer_counts = (
        orders.select("uid", period_start("buy_ts", "month").alias("period"))
        .distinct()
        .join(cohorts, "uid")
        .filter(col("period") >= col("cohort"))
        .groupBy("cohort", periods_between("cohort", "period", "month").alias("age"))
        .agg(count("*").alias("n_buyers"))
    )
    return (
        add_totals(
            buyer_counts,
            {"first_month_buyers": _get_value_at_age_zero("n_buyers")},
            ["cohort"],
        )
        .dropna(subset=["first_month_buyers"])
        .withColumn("retention", col("n_buyers") / col("first_month_buyers"))
    )


def compute_days_to_first_order(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Count buyers by the number of calendar days between their first visit and first order."""
    return (
        get_first_seen(visits, "uid", "start_ts", "first_visit")
        .join(get_first_seen(orders, "uid", "buy_ts", "first_order"), "uid")
        .groupBy(datediff("first_order", "first_visit").alias("wait_days"))
        .agg(count("*").alias("n_buyers"))
    )
