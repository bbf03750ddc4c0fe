"""Unit economics: attribution, customer acquisition cost (CAC) and return on marketing (ROMI).

Inputs follow the schemas of the ``visits``, ``purchases`` and ``ad_costs`` tables, and ``orders``
must already be deduplicated. A ROMI of 1 is break-even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    to_date,
    try_divide,
    when,
)

from tallyloom.functions.columns import map_values
from tallyloom.functions.numeric import total
from tallyloom.functions.temporal import period_start
from tallyloom.operators.cleaning import deduplicate_by_key
from tallyloom.operators.cohorts import compute_lifetime_value
from tallyloom.operators.joins import outer_join_totals, lookup_join, union_all
from tallyloom.operators.windows import add_running_totals, add_totals
from tallyloom.workspace import materialize

BREAK_EVEN_ROMI = 1.0


def attribute_orders(orders: DataFrame, visits: DataFrame, channel: str) -> DataFrame:
    """Attribute orders to the buyer's first same-day visit with a non-null ``channel``.

    Returns ``n_orders`` and ``revenue`` per ``uid`` and day (``buy_ts``), with a null channel if
    there is no such visit. Each buyer-day matches at most one visit, so revenue is neither double
    counted nor dropped. Most visits fall on other days and are filtered out before sorting.
    """
    day_keys = ["uid", "buy_ts"]
    daily_orders = materialize(
        orders.groupBy("uid", to_date("buy_ts").alias("buy_ts")).agg(
            count("*").alias("n_orders"), F.sum("revenue").alias("revenue")
        )
    )
    touchpoints = visits.filter(col(channel).isNotNull()).select(
        "uid", to_date("start_ts").alias("buy_ts"), "start_ts", channel
    )
    matched_visits = lookup_join(
        touchpoints, daily_orders, day_keys, settled=True
    ).dropna(subset=["n_orders"])
    # Rows from daily_orders have a null start_ts, so they are kept only if the day has no visit.
    candidates = union_all([daily_orders, matched_visits])
    return deduplicate_by_key(candidates, day_keys, ["start_ts", channel]).drop(
        "start_ts"
    )


def aggregate_monthly_sales(credited: DataFrame, channel: str) -> DataFrame:
    """Aggregate ``attribute_orders`` output to orders, buyers and revenue per month and channel."""
    return credited.groupBy(
        period_start("buy_ts", "month").alias("month_start"), channel
    ).agg(
        F.sum("n_orders").alias("n_orders"),
        count_distinct("uid").alias("n_buyers"),
        F.sum("revenue").alias("revenue"),
    )


def compute_channel_metrics(
    visits: DataFrame, orders: DataFrame, channel: str, unknown: str | None = None
) -> DataFrame:
    """Compute traffic and sales per month and channel, labelling null channels as ``unknown``.

    Duplicate visits are counted once.
    """
    channel_fill = {channel: coalesce(channel, lit(unknown))}
    traffic = (
        visits.distinct()
        .withColumns(channel_fill)
        .groupBy(period_start("start_ts", "month").alias("month_start"), channel)
        .agg(count_distinct("uid").alias("n_users"), count("*").alias("n_sessions"))
    )
    sales = aggregate_monthly_sales(
        attribute_orders(orders, visits, channel).withColumns(channel_fill), channel
    )
    return outer_join_totals([traffic, sales], ["month_start", channel]).select(
        "month_start",
        channel,
        "n_users",
        "n_sessions",
        "n_buyers",
        "n_orders",
        "revenue",
    )


def spend_breakdown(costs: DataFrame) -> DataFrame:
    """Aggregate bookings and spend overall, by source, by month and by both.

    ``row_kind`` identifies the aggregation level.
    """
    grouping_labels = {0: "source_month", 1: "source", 2: "month"}
    bookings = costs.withColumn("month_start", period_start("dt", "month"))
    measures = [count("*").alias("n_bookings"), total("costs").alias("spend")]
    keys = ["source_id", "month_start"]
    subtotals = bookings.groupingSets(
        [keys, ["source_id"], ["month_start"]], *keys
    ).agg(map_values(grouping_id(), grouping_labels).alias("row_kind"), *measures)
    # Grouping sets return no rows for empty input, but the grand total is always required.
    grand_total = bookings.agg(lit("total").alias("row_kind"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "row_kind", *keys, "n_bookings", "spend"
    )


def aggregate_cohort_spend(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total ``spend`` for each month (``cohort``) with a non-null cost."""
    return (
        costs.filter(col("costs").isNotNull())
        .groupBy(*by, period_start("dt", "month").alias("cohort"))
        .agg(F.sum("costs").alias("spend"))
    )


def compute_acquisition_cost(
    orders: DataFrame, costs: DataFrame, by: Sequence[str] = (), all_spend: bool = False
) -> DataFrame:
    """Compute CAC for each month with both spend and new buyers, plus a total row (null cohort).

    ``all_spend`` also includes months without new buyers, which get 0 buyers and a null ``cac``.
    """
    new_buyers = (
        orders.groupBy(*by, "uid")
        .agg(period_start(F.min("buy_ts"), "month").alias("cohort"))
        .groupBy(*by, "cohort")
        .agg(count("*").alias("new_buyers"))
    )
    return (
        aggregate_cohort_spend(costs, by)
        .join(new_buyers, [*by, "cohort"], "left" if all_spend else "inner")
        .withColumn("cohort", explode(array("cohort", lit(None))))
        .groupBy(*by, "cohort")
        .agg(total("new_buyers").alias("new_buyers"), F.sum("spend").alias("spend"))
        .withColumn("cac", try_divide("spend", "new_buyers"))
    )


def compute_romi_by_source(credited: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute cohort ROMI per source from ``attribute_orders`` output and that source's spend."""
    ltv = compute_lifetime_value(
        credited.dropna(subset=["source_id"]), by=["source_id"]
    )
    return _compute_cohort_romi(ltv, costs, ["source_id", "cohort"])


def blended_romi(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute ROMI as a cohort's total revenue over each source's spend, without attribution."""
    return _compute_cohort_romi(compute_lifetime_value(orders), costs, ["cohort"])


def _compute_cohort_romi(
    ltv: DataFrame, costs: DataFrame, cohort_keys: Sequence[str]
) -> DataFrame:
    cohort_size = col("cohort_size")
    return (
        add_running_totals(ltv, ["revenue"], cohort_keys, "age")
        .join(aggregate_cohort_spend(costs, ["source_id"]), list(cohort_keys))
        .select(
            "source_id",
            "cohort",
            "age",
            cohort_size.alias("buyers"),
            "revenue",
            (col("spend") / cohort_size).alias("cac"),
            (col("cum_revenue") / cohort_size).alias("cum_ltv"),
            try_divide("cum_revenue", "spend").alias("cum_romi"),
        )
    )


def payback_curve(romi: DataFrame) -> DataFrame:
    """Return mean cumulative ROMI per source and age, with each source's first break-even age.

    Each mean covers only the cohorts observed at that age.
    """
    curve = (
        romi.dropna(subset=["cum_romi"])
        .groupBy("source_id", "age")
        .agg(count("*").alias("n_cohorts"), avg("cum_romi").alias("mean_cum_romi"))
    )
    payback_age = F.min(when(col("mean_cum_romi") >= BREAK_EVEN_ROMI, col("age")))
    return add_totals(curve, {"payback_age": payback_age}, ["source_id"])
