"""Tests for binning, box plot statistics, densities and correlations against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg

from tallyloom.operators import distributions
from tallyloom.operators.correlation import (
    compute_correlation_matrix,
    correlation_of_means,
)
from tests.support.compare import assert_rows_equal

BIN_EDGE_VALUES = [0.0, 0.1, 0.2, 0.3, 0.3, 0.6, 0.7, 0.75, 1.0]


def test_equal_width_bins_are_right_closed_and_include_empty_bins(table):
    df = table(
        "x int, price double", [(0, 1.0), (2, 3.0), (3, None), (10, 7.0), (None, 9.0)]
    )
    assert_rows_equal(
        distributions.equal_width_bins(df, "x", 5, measures={"mean": avg("price")}),
        [
            (0, 0.0, 2.0, 2, 2.0),
            (1, 2.0, 4.0, 1, None),
            (2, 4.0, 6.0, 0, None),
            (3, 6.0, 8.0, 0, None),
            (4, 8.0, 10.0, 1, 7.0),
        ],
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [(BIN_EDGE_VALUES, 1), (BIN_EDGE_VALUES, 10), (BIN_EDGE_VALUES, 1000), ([4.0], 8)],
)
def test_histogram_matches_numpy(any_size_table, values, bins):
    counts, edges = np.histogram(values, bins)
    densities, _ = np.histogram(values, bins, density=True)
    df = any_size_table(
        "g string, x double", [(None, x) for x in [*values, None, math.nan]]
    )
    assert_rows_equal(
        distributions.compute_histogram(df, "x", bins, ["g"]).drop("g"),
        zip(range(bins), edges, edges[1:], counts.tolist(), densities),
    )


def test_tied_values_share_a_quantile_bin(table):
    df = table("x int", zip([1, 2, 2, 2, 3, 4, 5, 6, None]))
    edges = distributions.compute_quantile_edges(df, "x", 4)
    assert edges == [1, 2, 2.5, 4.25, 6]
    bin_indices = df.select(distributions.get_bin_index("x", edges)).collect()
    assert [row[0] for row in bin_indices] == [0, 0, 0, 0, 2, 2, 3, 3, None]


@pytest.mark.parametrize("bounded_groups", [False, True])
def test_whisker_includes_value_on_iqr_fence(table, bounded_groups):
    df = table(
        "g int, x int", [(1, x) for x in (-1, 3, 3, 4, 4, 5, 5, 8, 9)] + [(2, 7)]
    )
    assert_rows_equal(
        distributions.compute_box_stats(df, "x", ["g"], bounded_groups),
        [(1, 9, 3.0, 4.0, 5.0, 3, 8, 2), (2, 1, 7.0, 7.0, 7.0, 7, 7, 0)],
    )


def test_kernel_density_matches_brute_force(table):
    values = np.append(np.random.default_rng(1).normal(size=2000).round(2), 40.0)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 50)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    result_df = distributions.estimate_kernel_density(
        table("v double", zip(values)), "v", points=50
    )
    assert_rows_equal(result_df, zip(range(50), grid, [bandwidth] * 50, expected))


def test_correlation_matrix_uses_pairwise_complete_rows(table):
    pandas_df = pd.DataFrame(
        np.random.default_rng(2).normal(size=(60, 3)), columns=list("abc")
    )
    pandas_df["b"] += pandas_df.a + 1e4
    pandas_df["constant"] = 0.1
    pandas_df.loc[:9, "a"] = pandas_df.loc[5:24, "c"] = math.nan
    df = table(
        "a double, b double, c double, constant double", pandas_df.values
    ).repartition(7)
    expected = pandas_df.corr()
    assert_rows_equal(
        compute_correlation_matrix(df, df.columns),
        [
            (
                a,
                b,
                len(pandas_df[[a, b]].dropna()),
                None if "constant" in (a, b) else expected[a][b],
            )
            for a in pandas_df
            for b in pandas_df
        ],
    )


def test_correlation_of_means_is_undefined_for_constant_column(table):
    rows = [
        (group, 2.7, float(group))
        for group in (1, 3, 7, None)
        for _ in range(group or 0)
    ]
    result_df = correlation_of_means(
        table("g int, a double, b double", rows), ["a", "b"], ["g"]
    )
    assert_rows_equal(result_df.dropna(), [("b", "b", 3, 1.0)])
