"""Monthly billing and tariff plan reports for the mobile operator."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, try_divide

from tallyloom.functions.columns import first_match, map_values
from tallyloom.operators import billing
from tallyloom.operators.billing import USAGE_MEASURES, TariffPlan
from tallyloom.operators.distributions import compute_box_stats, compute_histogram
from tallyloom.operators.profiling import build_quality_report
from tallyloom.operators.reshaping import unpivot_numeric_columns
from tallyloom.operators.significance import Comparison, run_t_tests
from tallyloom.plans.inputs import load_distinct_tables
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import read_table
from tallyloom.workspace import stage_to_parquet

# Fields: tariff, fee; included minutes, messages and MB; overage rate per minute, message and GB.
PLANS = (
    TariffPlan("smart", 600, 500, 30, 12288, 3, 2, 180),
    TariffPlan("ultra", 1950, 3000, 1000, 30720, 1, 1, 140),
)

CAPITAL_CITY = "Orvensk"

# Default bin count per measure, with overrides keyed by (tariff, measure).
HISTOGRAM_BINS = {"bill": 40, "minutes": 50, "messages": 20, "mb": 20}
TARIFF_BIN_OVERRIDES = {("ultra", "mb"): 50}


def monthly_billing_job(
    spark: SparkSession,
    data_dir: str,
    *,
    plans: Sequence[TariffPlan] = PLANS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each subscriber's monthly usage, overage and bill.

    Outputs ``bills``, ``input_quality``, ``empty_calls`` (a summary of unbilled calls) and
    ``unpriced_months`` (months with an unknown subscriber or a tariff that has no plan).
    """
    tables = load_distinct_tables(spark, data_dir, "usage_records", "subscribers")
    records_df = tables["usage_records"]
    bills_df = billing.compute_monthly_bills(
        billing.aggregate_monthly_usage(records_df), tables["subscribers"], plans
    )
    outputs = {
        "bills": bills_df.select(
            "user_id",
            "bill_month",
            "tariff",
            "n_calls",
            *[f"n_{measure}" for measure in USAGE_MEASURES],
            *[f"extra_{measure}" for measure in USAGE_MEASURES],
            "bill",
        ),
        "empty_calls": _summarize_zero_length_calls(records_df),
        "input_quality": build_quality_report(tables),
    }
    written_bills_df = write_output_tables(outputs, output_dir)["bills"]
    unpriced_df = written_bills_df.filter(isnull("bill")).select(
        "user_id", "bill_month", "tariff"
    )
    write_output_tables({"unpriced_months": unpriced_df}, output_dir)
    return written_bills_df


def _summarize_zero_length_calls(records_df: DataFrame) -> DataFrame:
    n_calls = count("*")
    n_zero_length = count_if(col("duration") == 0)
    return records_df.filter(col("kind") == "call").agg(
        n_calls.alias("n_calls"),
        n_zero_length.alias("n_zero_length"),
        try_divide(n_zero_length, n_calls).alias("share_zero_length"),
        count_if(col("duration").isNull()).alias("n_without_length"),
    )


def plan_overage_report(
    spark: SparkSession, data_dir: str, *, plans: Sequence[TariffPlan] = PLANS
) -> DataFrame:
    """Report overage counts, mean overage and upgrade candidate counts per plan and month."""
    return billing.build_overage_report(
        _load_monthly_bills(spark, data_dir, plans), plans
    )


def upgrade_candidates(
    spark: SparkSession, data_dir: str, *, plans: Sequence[TariffPlan] = PLANS
) -> DataFrame:
    """Return subscribers who would pay less on a larger plan, with months and amount overpaid."""
    savings = billing.compute_upgrade_savings(plans)
    return (
        _load_monthly_bills(spark, data_dir, plans)
        .groupBy("user_id", "tariff")
        .agg(
            count("*").alias("n_months"),
            avg("bill").alias("mean_bill"),
            count(savings).alias("overpaid_months"),
            F.sum(savings).alias("overpaid"),
        )
        .filter(col("overpaid_months") > 0)
    )


def plan_bill_spread(
    spark: SparkSession, data_dir: str, *, plans: Sequence[TariffPlan] = PLANS
) -> DataFrame:
    """Compute box plot statistics of monthly bills and usage per plan."""
    return compute_box_stats(
        _load_billing_measures(spark, data_dir, plans), "value", ["tariff", "measure"]
    )


def billing_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    plans: Sequence[TariffPlan] = PLANS,
    bins: Mapping[str, int] = HISTOGRAM_BINS,
    tariff_bins: Mapping[tuple[str, str], int] = TARIFF_BIN_OVERRIDES,
) -> DataFrame:
    """Compute histograms of monthly bills and of each service's usage per tariff.

    Billed months with zero usage are excluded from that service's histogram and counted in
    ``zero_months``.
    """
    tariff = col("tariff")
    measure = col("measure")
    value = col("value")
    group_cols = ["tariff", "measure"]
    measures_df = stage_to_parquet(
        _load_billing_measures(spark, data_dir, plans).withColumn(
            "value", F.round(value, 2)
        )
    )
    is_zero_usage = (measure != "bill") & (value == 0)
    zero_counts_df = measures_df.groupBy(*group_cols).agg(
        count_if(is_zero_usage).alias("zero_months")
    )

    bin_overrides = [
        ((tariff == key[0]) & (measure == key[1]), n) for key, n in tariff_bins.items()
    ]
    bins_per_group = first_match(bin_overrides, map_values(measure, bins))
    max_bins = max([*bins.values(), *tariff_bins.values()])
    histogram_df = compute_histogram(
        measures_df.filter(~is_zero_usage),
        "value",
        max_bins,
        group_cols,
        bins_per_group,
    )
    return histogram_df.drop("density").join(zero_counts_df, group_cols)


def _load_billing_measures(
    spark: SparkSession, data_dir: str, plans: Sequence[TariffPlan]
) -> DataFrame:
    bills_df = _load_monthly_bills(spark, data_dir, plans).dropna(subset=["bill"])
    bills_df = bills_df.withColumnsRenamed(
        {f"n_{measure}": measure for measure in USAGE_MEASURES}
    )
    return unpivot_numeric_columns(
        bills_df, [*USAGE_MEASURES, "bill"], "measure", keep=["tariff"]
    )


def plan_revenue_t_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    plans: Sequence[TariffPlan] = PLANS,
    first_tariff: str = "smart",
    second_tariff: str = "ultra",
    capital: str = CAPITAL_CITY,
    tariff_alpha: float = 0.01,
    capital_alpha: float = 0.05,
) -> DataFrame:
    """Run t-tests on the mean bill between two tariffs, and between the capital and elsewhere."""
    tariff = col("tariff")
    in_capital = col("city").eqNullSafe(capital)
    comparisons = [
        Comparison(
            "tariff", tariff == first_tariff, tariff == second_tariff, tariff_alpha
        ),
        Comparison("capital", in_capital, ~in_capital, capital_alpha),
    ]
    return run_t_tests(_load_monthly_bills(spark, data_dir, plans), "bill", comparisons)


def _load_monthly_bills(
    spark: SparkSession, data_dir: str, plans: Sequence[TariffPlan]
) -> DataFrame:
    usage_df = billing.aggregate_monthly_usage(
        read_table(spark, data_dir, "usage_records").distinct()
    )
    return billing.compute_monthly_bills(
        usage_df, read_table(spark, data_dir, "subscribers"), plans
    )
