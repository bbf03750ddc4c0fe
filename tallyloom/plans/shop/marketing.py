"""Ad spend, customer acquisition cost (CAC) and return on marketing investment (ROMI) reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.numeric import total
from tallyloom.operators import cohorts, marketing
from tallyloom.operators.cleaning import reconcile_totals
from tallyloom.operators.joins import union_all
from tallyloom.operators.profiling import COPIES_COL, build_quality_report
from tallyloom.plans.inputs import load_distinct_tables, load_table
from tallyloom.plans.shop.tables import load_distinct_orders
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, stage_to_parquet


def spend_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad spend overall, by source, by month, and by source and month."""
    return marketing.spend_breakdown(read_table(spark, data_dir, "ad_costs"))


def cohort_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC per monthly cohort and overall (null cohort)."""
    return marketing.compute_acquisition_cost(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "ad_costs"),
    )


def source_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC for each source, per monthly cohort and overall (null cohort).

    All spend is included. A month in which a source acquired no buyers has 0 buyers and a null
    ``cac``.
    """
    orders = _load_attributed_orders(spark, data_dir)
    costs = read_table(spark, data_dir, "ad_costs")
    return marketing.compute_acquisition_cost(
        orders, costs, by=["source_id"], all_spend=True
    )


def blended_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROMI without attribution, comparing total cohort revenue to each source's spend."""
    costs = read_table(spark, data_dir, "ad_costs")
    return marketing.blended_romi(load_distinct_orders(spark, data_dir), costs).drop(
        "buyers", "revenue"
    )


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the source of the buyer's first same-day visit (null if none)."""
    return marketing.aggregate_monthly_sales(
        _load_attributed_orders(spark, data_dir), "source_id"
    )


def payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's mean cumulative ROMI by cohort age, and its break-even age."""
    costs = read_table(spark, data_dir, "ad_costs")
    romi = marketing.compute_romi_by_source(
        _load_attributed_orders(spark, data_dir), costs
    )
    return marketing.payback_curve(romi)


def marketing_romi_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute cumulative ROMI per advertising source, monthly buyer cohort and cohort age.

    Writes ``romi``, ``input_quality`` and ``uncredited`` (sales not attributed to any source).
    Nothing is written unless attributed and unattributed sales reconcile with total sales.
    """
    tables = load_distinct_tables(spark, data_dir, "visits", "purchases", "ad_costs")
    orders = tables["purchases"]
    # Identical cost rows are separate payments, so multiply by the duplicate count.
    costs = tables["ad_costs"].withColumn("costs", col("costs") * col(COPIES_COL))
    attributed_orders = materialize(
        marketing.attribute_orders(orders, tables["visits"], "source_id")
    )
    _reconcile_attribution(orders, attributed_orders)

    unattributed_orders = attributed_orders.filter(col("source_id").isNull())
    outputs = {
        "romi": marketing.compute_romi_by_source(attributed_orders, costs),
        "uncredited": marketing.aggregate_monthly_sales(
            unattributed_orders, "source_id"
        ).drop("source_id"),
        "input_quality": build_quality_report(tables),
    }
    return write_output_tables(outputs, output_dir)["romi"]


def cohort_matrices_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build three heatmap matrices, each with a row per cohort and a column per month of age.

    Writes cumulative ``ltv``, cumulative ``romi`` per source and ``buyer_retention``. Months
    without orders are null. Returns the written tables in long format, labeled by ``matrix``.
    """
    visits = load_table(spark, data_dir, "visits", ["uid", "start_ts", "source_id"])
    orders = stage_to_parquet(load_distinct_orders(spark, data_dir))
    attributed_orders = marketing.attribute_orders(orders, visits, "source_id")
    romi = marketing.compute_romi_by_source(
        attributed_orders, read_table(spark, data_dir, "ad_costs")
    )
    retention = cohorts.buyer_retention(visits, orders)
    matrices = {
        "ltv": cohorts.pivot_by_age(
            cohorts.compute_lifetime_value(orders), "cum_ltv", ["cohort"]
        ),
        "romi": cohorts.pivot_by_age(romi, "cum_romi", ["source_id", "cohort"]),
        "buyer_retention": cohorts.pivot_by_age(retention, "retention", ["cohort"]),
    }
    unpivoted_dfs = [
        cohorts.unpivot_age_matrix(matrix).withColumn("matrix", lit(name))
        for name, matrix in write_output_tables(matrices, output_dir).items()
    ]
    return union_all(unpivoted_dfs).select(
        "matrix", "source_id", "cohort", "age", "cell"
    )


def _reconcile_attribution(orders: DataFrame, attributed_orders: DataFrame) -> None:
    n_orders, revenue = orders.agg(F.count("*"), total("revenue")).first()
    status = when(col("source_id").isNull(), "uncredited").otherwise("credited")
    subtotals = (
        attributed_orders.groupBy(status)
        .agg(total("n_orders"), total("revenue"))
        .collect()
    )
    reconcile_totals("orders", n_orders, {name: count for name, count, _ in subtotals})
    reconcile_totals(
        "revenue", revenue, {name: amount for name, _, amount in subtotals}
    )


def _load_attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "visits")
    return marketing.attribute_orders(
        load_distinct_orders(spark, data_dir), visits, "source_id"
    )
