"""Clean the bank's loan applications and compute default rates by borrower segment."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, lower, when

from tallyloom.functions.columns import map_values
from tallyloom.functions.numeric import total
from tallyloom.functions.text import keyword_category, lemmatize_text
from tallyloom.operators.cleaning import (
    Band,
    get_band_index,
    impute_median,
    reconcile_totals,
)
from tallyloom.operators.distributions import get_bin_index, compute_quantile_edges
from tallyloom.operators.joins import outer_join_totals
from tallyloom.operators.profiling import (
    COPIES_COL,
    deduplicate_with_counts,
    build_quality_report,
)
from tallyloom.operators.reshaping import unpivot_factors
from tallyloom.operators.summaries import compute_target_rates
from tallyloom.plans.credit.purposes import PURPOSE_LEXICON, PURPOSE_RULES
from tallyloom.plans.inputs import load_distinct_tables
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import create_literal_table
from tallyloom.workspace import stage_to_parquet

# Age bands with similar incomes, used to impute missing income.
AGE_BANDS = (Band(18, 30, includes_low=False), Band(30, 50), Band(50, None))

# Maps the code for an unspecified gender to its replacement value.
GENDER_CORRECTIONS = {"XNA": "M"}

INCOME_BINS = ("q1", "q2", "q3", "q4")


def clean_borrowers(applications: DataFrame) -> DataFrame:
    """Impute age and income, normalize signs and spellings, and deduplicate the result.

    In both the input and the output, ``copies`` is the number of raw rows each row represents.
    """
    df = applications.withColumnsRenamed({"dob_years": "age", "total_income": "income"})
    df = impute_median(df, "age", "income_type", sentinel=0, weight=COPIES_COL)
    df = impute_median(
        df, "income", get_band_index("age", AGE_BANDS), sentinel=0, weight=COPIES_COL
    )
    normalized_cols = {
        "days_employed": F.abs("days_employed").try_cast("bigint"),
        "income": col("income").try_cast("bigint"),
        "education": lower("education"),
        "family_status": lower("family_status"),
        "gender": map_values("gender", GENDER_CORRECTIONS, col("gender")),
    }
    return deduplicate_with_counts(df.withColumns(normalized_cols), weight=COPIES_COL)


def borrower_cleaning_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the loan applications.

    Outputs ``clean_borrowers`` and a ``quality`` report from before and after cleaning. Nothing
    is written unless the row counts reconcile with the input.
    """
    raw_df = load_distinct_tables(spark, data_dir, "borrowers")["borrowers"]
    clean_df = stage_to_parquet(clean_borrowers(raw_df))
    counts = clean_df.agg(
        count("*").alias("kept"), total(col(COPIES_COL) - 1).alias("removed")
    )
    reconcile_totals(
        "rows read", raw_df.agg(total(COPIES_COL)).first()[0], counts.first().asDict()
    )

    quality_df = build_quality_report(
        {"raw": raw_df, "clean": deduplicate_with_counts(clean_df.drop(COPIES_COL))}
    )
    return write_output_tables(
        {"clean_borrowers": clean_df, "quality": quality_df}, output_dir
    )["clean_borrowers"]


def borrower_default_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute late repayment rates by children, family status, income quartile and loan purpose.

    Outputs ``default_rates``, ``income_quartiles`` and the ``family_statuses`` lookup table.
    """
    clean_df = stage_to_parquet(
        clean_borrowers(load_distinct_tables(spark, data_dir, "borrowers")["borrowers"])
    )
    edges = compute_quantile_edges(clean_df, "income", len(INCOME_BINS))
    quartiles = [(name, *bounds) for name, bounds in zip(INCOME_BINS, pairwise(edges))]
    outputs = {
        "default_rates": _compute_default_rates(clean_df, edges),
        "income_quartiles": create_literal_table(
            spark, quartiles, "segment string, lo double, hi double"
        ),
        "family_statuses": clean_df.select("family_status_id", "family_status")
        .dropna()
        .distinct(),
    }
    return write_output_tables(outputs, output_dir)["default_rates"]


def _compute_default_rates(clean_df: DataFrame, income_edges: list[float]) -> DataFrame:
    factors = {
        "children": map_values(col("children") == 0, {True: "none", False: "some"}),
        "family_status": "family_status",
        "income": get(lit(list(INCOME_BINS)), get_bin_index("income", income_edges)),
        "purpose": "purpose",
    }
    counts = (
        unpivot_factors(clean_df, factors, ["debt"], "segment")
        .groupBy("factor", "segment")
        .agg(
            count("*").alias("n_borrowers"),
            count_if(col("debt") == 1).alias("n_debtors"),
        )
    )
    # Aggregate by raw purpose text first so that each distinct string is classified only once.
    category = keyword_category("lemmas", PURPOSE_RULES)
    segments = counts.withColumn(
        "lemmas", lemmatize_text("segment", PURPOSE_LEXICON)
    ).withColumn(
        "segment", when(col("factor") == "purpose", category).otherwise(col("segment"))
    )
    counts = outer_join_totals(
        [segments.drop("lemmas")], ["factor", "segment"]
    ).dropna()
    return compute_target_rates(counts, "n_debtors", "n_borrowers", by=["factor"])
