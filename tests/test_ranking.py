"""Tests for ranks and quantiles against pandas and NumPy, on single and multiple partitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tallyloom.operators import ranking
from tallyloom.operators.quantiles import (
    estimate_percentiles,
    find_modes,
    compute_quantiles,
)
from tallyloom.operators.ranking import RankLimits
from tests.support.compare import assert_rows_equal
from tests.support.plan_guard import get_physical_plan


@pytest.fixture(scope="module")
def skewed():
    """Return skewed (group, value) rows.

    One group holds most of the rows, a third of them tied. The rest are small groups,
    including one with a null key and one with only a null value.
    """
    rng = np.random.default_rng(7)
    groups = {
        "huge": [0.0] * 300 + list(rng.normal(0, 100, 600).round(1)) + [None, math.nan],
        "narrow": list(1.6e12 + rng.integers(0, 20, 50).astype(float)),
        "single": [5.0],
        "valueless": [None],
        None: [1.0, 2.0],
    }
    return [(group, value) for group, values in groups.items() for value in values]


def test_percentile_ranks_match_pandas(any_size_table, skewed):
    rows = [(row_id, group, value) for row_id, (group, value) in enumerate(skewed)]
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"])
    expected = pdf.groupby("g", dropna=False).x.rank(pct=True)
    ranked_df = ranking.rank_pct(
        any_size_table("id int, g string, x double", rows), "x", ["g"]
    )
    assert_rows_equal(
        ranked_df.select("id", "rank_pct"),
        [
            (row_id, None if math.isnan(rank) else rank)
            for row_id, rank in enumerate(expected)
        ],
    )


def test_quantiles_match_numpy(any_size_table, skewed):
    probabilities = {
        "lowest": 0,
        "third": 1 / 3,
        "median": 0.5,
        "p99": 0.99,
        "highest": 1,
    }
    pdf = pd.DataFrame(skewed, columns=["g", "x"]).dropna(subset="x")
    expected = [
        (
            None if pd.isna(group) else group,
            *np.quantile(group_pdf.x, list(probabilities.values())),
        )
        for group, group_pdf in pdf.groupby("g", dropna=False)
    ]
    df = any_size_table("g string, x double", skewed)
    assert_rows_equal(compute_quantiles(df, "x", probabilities, ["g"]), expected)


def test_quantile_weights_act_as_row_counts(any_size_table):
    df = any_size_table("x int, n int", [(1, 2), (2, 1), (4, 1), (11, 1), (99, 0)])
    result = compute_quantiles(
        df, "x", {"p90": 0.9, "p95": 0.95, "p99": 0.99}, weight="n"
    )
    assert_rows_equal(result, [(8.2, 9.6, 10.72)])


def test_quantiles_reject_out_of_range_probability(table):
    with pytest.raises(ValueError, match="probability"):
        compute_quantiles(table("x int", [(1,)]), "x", {"p": 99})


def test_large_group_is_ranked_across_multiple_partitions(large_data_spark):
    df = large_data_spark.range(40_000).select(lit("only").alias("g"), col("id") + 1e12)
    ranks_df = ranking.compute_value_ranks(df.toDF("g", "x"), "x", ["g"])
    partition_sizes = (
        ranks_df.groupBy(spark_partition_id()).agg(count("rank_pct")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 40_000
    assert len(partition_sizes) > 1


def test_ties_share_a_descending_rank(any_size_table):
    df = any_size_table("a double, b int", [(9.0, 1), (9.0, 2), (3.0, 3), (None, 3)])
    assert_rows_equal(
        ranking.add_descending_ranks(df, ["a", "b"]),
        [(9.0, 1, 1, 4), (9.0, 2, 1, 3), (3.0, 3, 3, 1), (None, 3, None, 1)],
    )


def test_row_numbers_are_ordered_by_count_then_code_point(any_size_table):
    names = [f"{letter}{number}" for letter in "aBяﬁ😀" for number in range(40)]
    rows = [(name, len(name) % 2) for name in names]
    df = any_size_table("name string, n int", rows)
    numbered_df = ranking.add_row_numbers(df, [desc("n"), "name"])
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(expected, start=1)],
    )


@pytest.mark.parametrize(
    ("limits", "keep_missing", "kept"),
    [
        (RankLimits(0.25, 1), False, [20, 20]),
        (RankLimits(None, 0.625), True, [10, None]),
        (RankLimits(0.7, 0.8), False, []),
    ],
)
def test_trim_by_rank_uses_exclusive_bounds(table, limits, keep_missing, kept):
    df = table("x int", zip([10, 20, 20, 30, None]))
    assert_rows_equal(ranking.trim_by_rank(df, {"x": limits}, keep_missing), zip(kept))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") % 2)
    top_k_df = ranking.get_top_k(df, [desc("id")], 2, by=["g"])
    assert "Partial" in get_physical_plan(top_k_df)
    assert_rows_equal(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert_rows_equal(ranking.get_top_k(df, ["id"], 2), [(0, 0, 1), (1, 1, 2)])


def test_find_modes_returns_all_ties(table):
    df = table("x int", zip([1, 1, 2, 2, 3, None, None, None]))
    assert_rows_equal(
        find_modes(ranking.compute_value_frequencies(df, "x")), [(1, 2), (2, 2)]
    )


def test_estimated_percentiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=8).select(
        (col("id") * 7919 % 200_000).alias("x")
    )
    for row in estimate_percentiles(df, "x", [25, 50, 99]).collect():
        assert row.n == 200_000
        assert abs(row.estimate - row.pct * 2000) <= 200_000 * 1e-4 + 1
