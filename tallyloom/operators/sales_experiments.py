"""Shop A/B tests: hypothesis prioritization, cumulative metrics and significance testing.

Inputs use the schemas of the ``visits`` and ``purchases`` tables and must already be filtered to
the test's arms (``ab_group``). ``orders`` must be deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallyloom.functions.columns import first_match
from tallyloom.functions.numeric import relative_change, total
from tallyloom.operators.joins import outer_join_totals, lookup_join, union_all
from tallyloom.operators.quantiles import compute_quantiles
from tallyloom.operators.ranking import add_descending_ranks
from tallyloom.operators.reshaping import pivot_measures
from tallyloom.operators.significance import DEFAULT_ALPHA, run_mann_whitney_test
from tallyloom.operators.windows import add_running_totals
from tallyloom.sources.tables import create_literal_table

METRICS = ("conversion", "order_value")
VARIANTS = ("raw", "filtered")


def prioritize_hypotheses(hypotheses: DataFrame) -> DataFrame:
    """Score hypotheses by ICE (impact x confidence / effort) and RICE (ICE x reach), and rank them.

    Equal scores share a rank. Scores and ranks are null when effort is zero or null.
    """
    # Divide last so that equal fractions produce the same double, and therefore the same rank.
    benefit = col("impact").cast("double") * col("confidence")
    scored = hypotheses.withColumns(
        {
            "ice": try_divide(benefit, "effort"),
            "rice": try_divide(benefit * col("reach"), "effort"),
        }
    )
    return add_descending_ranks(scored, ["ice", "rice"])


def aggregate_daily_totals(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate ``orders``, ``revenue``, new ``buyers`` and ``visitors`` per arm and ``day``."""
    daily_sales = orders.groupBy("ab_group", to_date("buy_ts").alias("day")).agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Count each buyer only on their first order date, so a running sum gives distinct buyers.
    new_buyers = (
        orders.groupBy("ab_group", "uid")
        .agg(to_date(F.min("buy_ts")).alias("day"))
        .select("ab_group", "day", lit(1).alias("buyers"))
    )
    return outer_join_totals(
        [daily_sales, new_buyers, _get_daily_visitors(visits)], ["ab_group", "day"]
    )


def _get_daily_visitors(visits: DataFrame) -> DataFrame:
    return (
        visits.select("ab_group", "uid", to_date("start_ts").alias("day"))
        .distinct()
        .select("ab_group", "day", lit(1).alias("visitors"))
    )


def compute_cumulative_metrics(daily_totals: DataFrame) -> DataFrame:
    """Return each arm's cumulative metrics for every date on which it has an order."""
    measures = ["orders", "buyers", "revenue", "visitors"]
    return (
        add_running_totals(daily_totals, measures, ["ab_group"], "day")
        .filter(col("orders") > 0)
        .select(
            "ab_group",
            col("day").alias("order_date"),
            *[f"cum_{measure}" for measure in measures],
            try_divide("cum_revenue", "cum_orders").alias("order_value"),
            try_divide("cum_orders", "cum_visitors").alias("conversion"),
        )
    )


def build_daily_comparison(
    daily_totals: DataFrame, control: str, treatment: str
) -> DataFrame:
    """Pivot control (``_a``) and treatment (``_b``) to one row per date, with cumulative lifts."""
    measures = ["orders", "revenue", "visitors"]
    # Explode each row to both arms, so an arm also has running totals on the other arm's dates.
    both_arms = (
        daily_totals.withColumn("arm", explode(lit([control, treatment])))
        .groupBy("arm", col("day").alias("test_date"))
        .agg(
            *[total(m, where=col("arm") == col("ab_group")).alias(m) for m in measures]
        )
    )
    pivoted = pivot_measures(
        add_running_totals(both_arms, measures, ["arm"], "test_date"),
        ["test_date"],
        "arm",
        {control: "a", treatment: "b"},
        [*measures, *[f"cum_{measure}" for measure in measures]],
    )

    def compute_lift(measure: str, per: str) -> Column:
        ratio_a, ratio_b = (
            try_divide(f"cum_{measure}_{arm}", f"cum_{per}_{arm}") for arm in "ab"
        )
        return relative_change(ratio_b, ratio_a)

    return pivoted.withColumns(
        {
            "order_value_lift": compute_lift("revenue", per="orders"),
            "conversion_lift": compute_lift("orders", per="visitors"),
        }
    )


def aggregate_buyers_by_arm(orders: DataFrame) -> DataFrame:
    """Return the order count (``n_orders``) and maximum order revenue per buyer and arm."""
    return orders.groupBy("uid", "ab_group").agg(
        count("*").alias("n_orders"), F.max("revenue").alias("max_revenue")
    )


def compute_order_percentiles(
    orders: DataFrame, buyers: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles by ``measure``: 'orders' per buyer and arm, 'revenue' per order."""
    values = union_all(
        [
            buyers.select(
                lit("orders").alias("measure"), col("n_orders").alias("value")
            ),
            orders.select(
                lit("revenue").alias("measure"), col("revenue").alias("value")
            ),
        ]
    )
    return compute_quantiles(values, "value", probabilities, ["measure"])


def abnormal_buyers(
    buyers: DataFrame, order_limit: float | None, revenue_limit: float | None
) -> DataFrame:
    """Return buyers over a limit in either arm, with a ``reason``: 'orders', 'revenue' or 'both'."""
    buyer_maxima = buyers.groupBy("uid").agg(
        F.max("n_orders").alias("max_orders"), F.max("max_revenue").alias("max_revenue")
    )
    limits = {
        "order_limit": lit(order_limit).cast("double"),
        "revenue_limit": lit(revenue_limit).cast("double"),
    }
    exceeds_orders = col("max_orders") > limits["order_limit"]
    exceeds_revenue = col("max_revenue") > limits["revenue_limit"]
    reason = first_match(
        [
            (exceeds_orders & exceeds_revenue, "both"),
            (exceeds_orders, "orders"),
            (exceeds_revenue, "revenue"),
        ]
    )
    return buyer_maxima.filter(exceeds_orders | exceeds_revenue).withColumns(
        {"reason": reason, **limits}
    )


def build_weighted_samples(
    orders: DataFrame, buyers: DataFrame, visits: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Build the sample for each metric, variant and arm as ``value`` and ``weight`` rows.

    'conversion' contains each buyer's order count, padded with zeros up to the sum of daily
    visitors; 'order_value' contains each order's revenue. The 'filtered' variant excludes the
    buyers in ``outliers`` but has the same number of zeros as 'raw'.
    """
    conversion, order_value = (lit(metric).alias("metric") for metric in METRICS)
    observations = union_all(
        [
            buyers.select(
                conversion, "ab_group", "uid", col("n_orders").alias("value")
            ),
            orders.select(
                order_value, "ab_group", "uid", col("revenue").alias("value")
            ),
        ]
    )
    flagged = lookup_join(
        observations, outliers.select("uid", lit(True).alias("abnormal")), ["uid"]
    )

    visitors = _get_daily_visitors(visits).drop("day")
    zero_rows = outer_join_totals(
        [visitors, buyers.select("ab_group", lit(1).alias("buyers"))], ["ab_group"]
    ).select(
        conversion,
        "ab_group",
        lit(0.0).alias("value"),
        greatest(col("visitors") - col("buyers"), lit(0)).alias("weight"),
    )
    variants = when(col("abnormal"), lit(["raw"])).otherwise(lit(list(VARIANTS)))
    return union_all([flagged.withColumn("weight", lit(1)), zero_rows]).select(
        "metric", explode(variants).alias("variant"), "ab_group", "value", "weight"
    )


def build_significance_report(
    samples: DataFrame, control: str, treatment: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Report the treatment's lift and Mann-Whitney U test result for every metric and variant."""
    keys = ["metric", "variant"]
    arm = col("ab_group")
    test_results = run_mann_whitney_test(
        samples, "value", arm == control, arm == treatment, keys, "weight", alpha
    )
    expected_keys = create_literal_table(
        samples.sparkSession,
        [(metric, variant) for metric in METRICS for variant in VARIANTS],
        "metric string, variant string",
    )
    return expected_keys.join(broadcast(test_results), keys, "left").select(
        *keys,
        zeroifnull("n_1").alias("n_a"),
        zeroifnull("n_2").alias("n_b"),
        col("mean_1").alias("mean_a"),
        col("mean_2").alias("mean_b"),
        relative_change("mean_2", "mean_1").alias("lift"),
        col("u_1").alias("u_a"),
        "p_value",
        coalesce("rejected", lit(False)).alias("rejected"),
    )
