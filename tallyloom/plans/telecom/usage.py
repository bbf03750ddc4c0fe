"""Subscriber usage reports for the mobile operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.columns import in_range
from tallyloom.operators.billing import (
    USAGE_MEASURES,
    aggregate_monthly_usage,
    get_usage_amount,
    find_unused_services,
)
from tallyloom.operators.distributions import compute_histogram_with_overflow
from tallyloom.operators.quantiles import estimate_percentiles
from tallyloom.operators.ranking import rank_pct
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.operators.summaries import compute_group_dispersion
from tallyloom.sources.tables import read_table
from tallyloom.workspace import stage_to_parquet


def plan_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and standard deviation of monthly usage per tariff and measure."""
    stats_df = compute_group_dispersion(
        _load_monthly_usage_with_tariff(spark, data_dir), USAGE_MEASURES, ["tariff"]
    )
    return stats_df.withColumnRenamed("n", "n_months")


def plan_usage_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20, end_at: float = 0.99
) -> DataFrame:
    """Compute histograms of subscribers' monthly minutes, messages and megabytes per tariff.

    Regular bins end at the ``end_at`` quantile; months above it are counted in an overflow bin.
    """
    monthly_usage_df = stage_to_parquet(
        _load_monthly_usage_with_tariff(spark, data_dir)
    )
    measures_df = unpivot_numeric_columns(
        monthly_usage_df, USAGE_MEASURES, "measure", keep=["tariff"]
    )
    return compute_histogram_with_overflow(
        measures_df, "value", bins, end_at, ["tariff", "measure"]
    )


def _load_monthly_usage_with_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        aggregate_monthly_usage(read_table(spark, data_dir, "usage_records").distinct())
        .join(
            read_table(spark, data_dir, "subscribers").dropna(subset=["tariff"]),
            "user_id",
        )
        .select(
            "tariff",
            *[col(f"n_{measure}").alias(measure) for measure in USAGE_MEASURES],
        )
    )


def idle_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscriber and service (call, message or internet) they never used."""
    unused_services_df = find_unused_services(
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "usage_records"),
    )
    return unused_services_df.select(
        "user_id", "kind", "tariff", "reg_date", "churn_date"
    )


def percent_ranks(
    spark: SparkSession, data_dir: str, *, low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Compute the exact percentile rank of each call and data session.

    ``kept`` flags the rows retained by outlier trimming: those ranked strictly between ``low``
    and ``high``.
    """
    ranked_df = rank_pct(
        stage_to_parquet(_load_usage_amounts(spark, data_dir)), "amount", ["kind"]
    )
    return ranked_df.withColumn(
        "kept", in_range("rank_pct", low, high, inclusive=False)
    )


def approx_usage_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate quartiles and outlier thresholds for call durations and data volumes."""
    return estimate_percentiles(
        _load_usage_amounts(spark, data_dir), "amount", percentiles, ["kind"]
    )


def _load_usage_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "usage_records")
        .filter(col("kind").isin("call", "internet"))
        .select("record_id", "kind", get_usage_amount().alias("amount"))
        .distinct()
    )
