"""A/B test reports for the shop, from hypothesis prioritization to significance testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators import sales_experiments as experiments
from tallyloom.operators.significance import DEFAULT_ALPHA
from tallyloom.plans.shop.tables import load_distinct_orders
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

CONTROL, TREATMENT = "A", "B"

REPORTED_PERCENTILES = {"p90": 0.9, "p95": 0.95, "p99": 0.99}


def rank_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the backlog in the ``hypotheses`` table by ICE and RICE."""
    return experiments.prioritize_hypotheses(read_table(spark, data_dir, "hypotheses"))


def ab_cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sales, visitor, order value and conversion metrics per arm and day."""
    daily_totals = _load_daily_totals(spark, data_dir, col("ab_group").isNotNull())
    return experiments.compute_cumulative_metrics(daily_totals)


def ab_daily_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Compare both arms' daily and cumulative metrics, with the treatment's cumulative lift."""
    daily_totals = _load_daily_totals(
        spark, data_dir, col("ab_group").isin(control, treatment)
    )
    return experiments.build_daily_comparison(daily_totals, control, treatment)


def _load_daily_totals(
    spark: SparkSession, data_dir: str, arm_filter: Column
) -> DataFrame:
    return experiments.aggregate_daily_totals(
        load_distinct_orders(spark, data_dir).filter(arm_filter),
        read_table(spark, data_dir, "visits").filter(arm_filter),
    )


def abnormal_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_at: float = 0.99,
    output_dir: str | None = None,
) -> DataFrame:
    """Find A/B test buyers whose order count or largest order exceeds the ``limit_at`` quantile.

    Writes ``abnormal_buyers`` and the ``percentiles`` of both measures.
    """
    orders = materialize(
        load_distinct_orders(spark, data_dir).dropna(subset=["ab_group"])
    )
    buyers = experiments.aggregate_buyers_by_arm(orders)
    percentiles = materialize(
        experiments.compute_order_percentiles(
            orders, buyers, {**REPORTED_PERCENTILES, "limit": limit_at}
        )
    )
    thresholds = dict(percentiles.select("measure", "limit").collect())
    outliers = experiments.abnormal_buyers(
        buyers, thresholds.get("orders"), thresholds.get("revenue")
    )
    outputs = {"abnormal_buyers": outliers, "percentiles": percentiles}
    return write_output_tables(outputs, output_dir)["abnormal_buyers"]


def ab_significance_job(
    spark: SparkSession,
    data_dir: str,
    *,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    order_limit: int = 3,
    revenue_limit: float = 30_000,
    alpha: float = DEFAULT_ALPHA,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute lift and rank-sum tests for conversion and order value, with and without outliers.

    Writes the test results (``verdict``) and the ``abnormal_buyers`` the filtered variant excludes.
    """
    arm_filter = col("ab_group").isin(control, treatment)
    orders = materialize(load_distinct_orders(spark, data_dir).filter(arm_filter))
    visits = read_table(spark, data_dir, "visits").filter(arm_filter)
    buyers = materialize(experiments.aggregate_buyers_by_arm(orders))
    outliers = experiments.abnormal_buyers(buyers, order_limit, revenue_limit)
    samples = experiments.build_weighted_samples(orders, buyers, visits, outliers)
    outputs = {
        "verdict": experiments.build_significance_report(
            samples, control, treatment, alpha
        ),
        "abnormal_buyers": outliers,
    }
    return write_output_tables(outputs, output_dir)["verdict"]
