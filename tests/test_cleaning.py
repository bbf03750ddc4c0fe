"""Tests for profiling and cleaning raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    spark_partition_id,
)

from tallyloom.functions.text import lemmatize_text
from tallyloom.operators import cleaning, profiling
from tallyloom.operators.cleaning import Band, ReconciliationError
from tallyloom.operators.lexicon import lemmatize
from tests.support.compare import assert_rows_equal


def test_quality_report_counts_include_duplicates(table):
    raw_df = table(
        "`user.id` int, `event name` string", [(1, None)] * 3 + [(None, ""), (2, "a")]
    )
    assert_rows_equal(
        profiling.build_quality_report(
            {"log": profiling.deduplicate_with_counts(raw_df)}
        ),
        [
            ("log", "user.id", 1, "int", 5, 4, 1, 20.0, 2),
            ("log", "event name", 2, "string", 5, 2, 3, 60.0, 2),
        ],
    )


def test_skewed_duplicate_group_is_numbered_across_partitions(spark):
    skewed_df = spark.range(450_010).select(least("id", lit(10)).alias("x"))
    duplicates_df = profiling.find_duplicate_rows(skewed_df).withColumn(
        "task", spark_partition_id()
    )
    summary_df = duplicates_df.groupBy("x", "copies", "surplus_rows").agg(
        count("*"), count_distinct("copy_no"), F.min("copy_no"), F.max("copy_no")
    )
    assert_rows_equal(
        summary_df, [(10, 450_000, 449_999, 450_000, 450_000, 1, 450_000)]
    )
    assert duplicates_df.select("task").distinct().count() > 1


def test_describe_numeric_works_with_aqe_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1, 4).withColumn("missing", lit(None).cast("int"))
    assert_rows_equal(
        profiling.describe_numeric(df),
        [("id", 3, 6, 2, 1, 1, 1.5, 2, 2.5, 3), ("missing", 0, *[None] * 8)],
    )


def test_value_counts_include_null_and_absent_candidates(table):
    df = table("genre string", zip(["hip", "hip", None, ""]))
    counts_df = profiling.value_counts(df, "genre", ["hip", "hop"])
    assert_rows_equal(counts_df, [("hip", 2), ("hop", 0), (None, 1), ("", 1)])


def test_rule_impact_is_measured_independently_and_cumulatively(table):
    df = table("x int", zip([1, 2, 3, 4, None]))
    impact_df = profiling.compute_rule_impact(
        df, {"even": col("x") % 2 == 0, "large": col("x") > 2}
    )
    assert_rows_equal(
        impact_df, [(1, "even", 5, 3, 0.4, 3, 2), (2, "large", 5, 3, 0.4, 1, 1)]
    )


def test_imputes_missing_values_with_group_median(any_size_table):
    rows = [("a", 40, 3), ("a", 45, 3), ("a", 0, 9), ("a", None, 1), ("b", 0, 1)]
    rows += [(None, 20, 1), (None, 0, 1)]
    df = any_size_table("job string, age int, n int", rows)
    assert_rows_equal(
        cleaning.impute_median(df, "age", "job", sentinel=0, weight="n").drop("n"),
        [
            ("a", 40),
            ("a", 45),
            ("a", 42.5),
            ("a", 42.5),
            ("b", None),
            (None, 20),
            (None, None),
        ],
    )


def test_band_index_respects_inclusive_and_exclusive_bounds(table):
    bands = [Band(18, 30, includes_low=False), Band(30, 50), Band(50, None)]
    df = table("age double", zip([18, 18.5, 30, 49.5, 50, None]))
    band_indices = df.select(cleaning.get_band_index("age", bands)).collect()
    assert [row[0] for row in band_indices] == [None, 0, 1, 1, 2, None]


def test_deduplicate_by_key_keeps_first_row_intact_and_sorts_nulls_last(table):
    rows = [("x", 1, None), ("z", 1, 5), (None, 1, 5), ("a", 1, 6), (None, 2, None)]
    df = table("note string, k int, t int", rows)
    assert_rows_equal(
        cleaning.deduplicate_by_key(df, ["k"], ["t"]), [("z", 1, 5), (None, 2, None)]
    )


def test_reconciles_counts_exactly_and_sums_within_tolerance():
    cleaning.reconcile_totals("revenue", 0.3, {"credited": 0.1, "uncredited": 0.2})
    with pytest.raises(ReconciliationError, match="revenue"):
        cleaning.reconcile_totals("revenue", 0.3, {"credited": 0.1, "uncredited": 0.21})
    with pytest.raises(ReconciliationError, match="rows"):
        cleaning.reconcile_totals("rows", 10**12, {"kept": 10**12 - 1})


def test_lexicon_join_matches_dictionary_lemmatization(any_size_table):
    lemma_by_form = {"cars": "car", "houses": "house"}
    texts = [
        "Cars, HOUSES and cars",
        "42",
        "",
        None,
        "cars",
        "cars",
        "old " * 3000 + "houses",
    ]
    df = any_size_table("purpose string", zip(texts))
    lexicon_df = any_size_table(
        "form string, lemma string", [*lemma_by_form.items(), ("cars", "cart")]
    )
    expected = df.select("purpose", lemmatize_text("purpose", lemma_by_form)).collect()
    assert_rows_equal(lemmatize(df, "purpose", lexicon_df), expected)
