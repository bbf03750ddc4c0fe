"""Cohort reports for the shop: retention, purchase behavior and lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, try_divide, when

from tallyloom.functions.temporal import explode_periods, period_start
from tallyloom.operators import cohorts
from tallyloom.operators.cleaning import deduplicate_by_key
from tallyloom.operators.windows import add_share_of_total
from tallyloom.plans.shop.tables import load_distinct_orders
from tallyloom.sources.tables import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visitor retention by first-visit cohort."""
    visits = read_table(spark, data_dir, "visits")
    return cohorts.compute_retention(visits, "uid", "start_ts").withColumnRenamed(
        "period", "active_month"
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot visitor retention to one row per cohort and one column per month of cohort age."""
    return cohorts.pivot_by_age(cohort_retention(spark, data_dir), "retention")


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by the advertising source of each user's first visit."""
    visits = read_table(spark, data_dir, "visits").select(
        "uid", "start_ts", "source_id"
    )
    first_sources = deduplicate_by_key(visits, ["uid"], ["start_ts", "source_id"]).drop(
        "start_ts"
    )
    active_months = visits.select(
        "uid", period_start("start_ts", "month").alias("month")
    ).distinct()
    monthly_activity = active_months.join(first_sources, "uid")
    return cohorts.compute_retention(
        monthly_activity, "uid", "month", by=["source_id"]
    ).drop("period")


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyers per first-visit cohort, relative to its first month's buyers."""
    return cohorts.buyer_retention(
        read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "purchases")
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers, orders and order frequency per first-order cohort and calendar month."""
    orders = load_distinct_orders(spark, data_dir).withColumn("n_orders", lit(1))
    return cohorts.aggregate_cohort_activity(
        orders, "uid", "buy_ts", sums=["n_orders"]
    ).select(
        "cohort",
        col("period").alias("order_month"),
        "age",
        "cohort_size",
        col("n_active").alias("n_buyers"),
        "n_orders",
        (col("n_orders") / col("cohort_size")).alias("orders_per_member"),
    )


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, *, max_days: int = 60
) -> DataFrame:
    """Count buyers by days from first visit to first order, for values below ``max_days``.

    Shares are relative to all buyers with a visit, including those at or beyond the cutoff.
    """
    buyers_by_lag = cohorts.compute_days_to_first_order(
        read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "purchases")
    )
    return add_share_of_total(buyers_by_lag, "n_buyers").filter(
        col("wait_days") < max_days
    )


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, orders, revenue and average order value per day, week and month."""
    revenue = col("revenue")
    return (
        load_distinct_orders(spark, data_dir)
        .select("uid", revenue, explode_periods("buy_ts"))
        .groupBy("grain", "period_start")
        .agg(
            count_distinct("uid").alias("n_buyers"),
            count("*").alias("n_orders"),
            F.sum(revenue).alias("revenue"),
            try_divide(count("*"), count_distinct("uid")).alias("orders_per_buyer"),
            avg(revenue).alias("mean_order"),
            avg(when(revenue > 0, revenue)).alias("mean_paid_order"),
        )
    )


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-age, cumulative and total lifetime value (LTV) of monthly buyer cohorts."""
    return cohorts.compute_lifetime_value(load_distinct_orders(spark, data_dir))


def cohort_revenue_matrix(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Pivot revenue per active buyer to one row per cohort and one column per month of age."""
    orders = load_distinct_orders(spark, data_dir)
    cohort_activity = cohorts.aggregate_cohort_activity(
        orders, "uid", "buy_ts", sums=["revenue"]
    )
    return cohorts.pivot_by_age(
        cohort_activity, col("revenue") / col("n_active"), ages=months
    )
