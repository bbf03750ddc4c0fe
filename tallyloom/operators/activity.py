"""Product usage metrics: active users, sessions and activity per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide

from tallyloom.functions.temporal import GRAINS, explode_periods, elapsed_seconds
from tallyloom.operators.joins import cross_join_summary
from tallyloom.operators.quantiles import QUARTILES, find_modes, build_quantile_exprs
from tallyloom.operators.ranking import (
    add_cumulative_weights,
    compute_value_frequencies,
)
from tallyloom.operators.windows import add_share_of_total, add_totals


def active_users(
    events: DataFrame,
    user_col: str,
    time_col: str,
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = (),
    unit: str = "sessions",
) -> DataFrame:
    """Count exact distinct users and rows per period, with averages over the non-empty periods.

    ``unit`` is what a row represents, and names the columns: ``n_sessions``, ``sessions_per_user``.
    """
    per_user_col = f"{unit}_per_user"
    period_counts = (
        events.select(*by, user_col, explode_periods(time_col, grains))
        .groupBy(*by, "grain", "period_start")
        .agg(count_distinct(user_col).alias("n_users"), count("*").alias(f"n_{unit}"))
        .withColumn(per_user_col, try_divide(f"n_{unit}", "n_users"))
    )
    mean_exprs = {
        "mean_users": avg("n_users"),
        f"mean_{per_user_col}": avg(per_user_col),
    }
    return add_totals(period_counts, mean_exprs, [*by, "grain"])


def session_length_stats(
    sessions: DataFrame, start_col: str, end_col: str, wrap_day: bool = False
) -> DataFrame:
    """Return one row per modal session length in seconds, with overall summary statistics."""
    lengths = add_cumulative_weights(
        compute_value_frequencies(
            sessions, elapsed_seconds(start_col, end_col, wrap_day)
        )
    )
    seconds, weight = col("value"), col("weight")
    summary = lengths.agg(
        F.sum(weight).alias("n_sessions"),
        (F.sum(seconds.cast("double") * weight) / F.sum(weight)).alias("mean_seconds"),
        F.min(seconds).alias("min_seconds"),
        *build_quantile_exprs(QUARTILES),
        F.max(seconds).alias("max_seconds"),
    )
    modes = find_modes(lengths.select(seconds, weight)).toDF(
        "mode_seconds", "mode_sessions"
    )
    return cross_join_summary(modes, summary)


def activity_distribution(
    events: DataFrame, user_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count users by their number of rows (``activity``), with their ``share`` of all users.

    An input of n rows has fewer than sqrt(2n) distinct activity levels, so the result stays small.
    """
    histogram = (
        events.groupBy(*by, user_col)
        .agg(count("*").alias("activity"))
        .groupBy(*by, "activity")
        .agg(count("*").alias("n_users"))
    )
    return add_share_of_total(histogram, "n_users", by)
