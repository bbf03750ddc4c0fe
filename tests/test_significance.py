"""Tests for the significance operators against hand-computed and brute-force results."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.operators.significance import (
    Comparison,
    ProportionColumns,
    run_mann_whitney_test,
    run_proportion_test,
    run_t_tests,
)
from tests.support.compare import assert_rows_equal

COUNTS_SCHEMA = "s1 bigint, n1 bigint, s2 bigint, n2 bigint"


def proportions(table, counts, **kwargs):
    df = table(COUNTS_SCHEMA, [counts])
    return run_proportion_test(
        df, ProportionColumns("s1", "n1"), ProportionColumns("s2", "n2"), **kwargs
    ).first()


@pytest.mark.parametrize(
    ("counts", "z", "p_value"),
    [
        ((2450, 2484, 2476, 2513), 0.309344, 0.757060),
        ((4926, 4997, 2493, 2537), 1.048854, 0.294245),
        ((30, 100, 50, 100), -2.886751, 0.003892),
    ],
)
def test_proportion_test_matches_known_values(table, counts, z, p_value):
    row = proportions(table, counts)
    assert (row.z, row.p_value) == pytest.approx((z, p_value), abs=1e-6)
    assert row.rejected == (p_value < 0.05)


@pytest.mark.parametrize(
    "counts", [(0, 0, 1, 2), (5, 5, 7, 7), (0, 5, 0, 7), (9, 5, 8, 7)]
)
def test_undefined_proportion_test_does_not_reject_null_hypothesis(table, counts):
    assert proportions(table, counts)[-3:] == (None, None, False)


def test_negligible_p_values_are_zero_and_large_counts_do_not_overflow(table):
    assert proportions(table, (4 * 10**12, 10**13, 5 * 10**12, 10**13))[
        -2:
    ] == (0.0, True)


def test_significance_level_is_validated_and_applied(table):
    assert not proportions(table, (30, 100, 50, 100), alpha=0.001).rejected
    with pytest.raises(ValueError, match="significance level"):
        proportions(table, (1, 2, 1, 2), alpha=5)


def run_t_test(table, first, second):
    df = table("arm int, x double", [(1, x) for x in first] + [(2, x) for x in second])
    comparison = Comparison("arms", col("arm") == 1, col("arm") == 2)
    return run_t_tests(df.repartition(5), "x", [comparison]).first()


def test_t_test_uses_pooled_variance(table):
    first, second = [1.0, 2.0, 6.0], [10.0]
    t = -7 / math.sqrt(statistics.variance(first) * (1 / 3 + 1))
    p_value_two_dof = 1 - abs(t) / math.sqrt(2 + t * t)
    row = run_t_test(table, [*first, None], second)
    assert row[1:-1] == pytest.approx((3, 1, 3.0, 10.0, t, p_value_two_dof))


@pytest.mark.parametrize(
    ("first", "second"),
    [([], [1.0, 2.0, 3.0]), ([1.0], [2.0]), ([0.1] * 23, [0.7] * 19)],
)
def test_undefined_t_test_does_not_reject_null_hypothesis(table, first, second):
    assert run_t_test(table, first, second)[-3:] == (None, None, False)


def run_mann_whitney(table, first, second, **kwargs):
    rows = [
        (arm, x, n)
        for arm, xs in ((1, first), (2, second))
        for x, n in Counter(xs).items()
    ]
    df = table("arm int, x int, n bigint", rows)
    arm = col("arm")
    return run_mann_whitney_test(df, "x", arm == 1, arm == 2, weight="n", **kwargs)


def test_mann_whitney_matches_brute_force_pair_count(any_size_table):
    first = [0] * 40 + [1, 1, 2, 3, 8]
    second = [0] * 25 + [1, 1, 1, 2, 2, 5, 9]
    u = sum((a > b) + (a == b) / 2 for a in first for b in second)
    n_pairs = len(first) * len(second)
    n = len(first + second)
    tie_term = sum(count**3 - count for count in Counter(first + second).values())
    z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
        n_pairs / 12 * (n + 1 - tie_term / n / (n - 1))
    )
    p = math.erfc(z / math.sqrt(2))
    assert_rows_equal(
        run_mann_whitney(any_size_table, first, second),
        [(45, 32, 1 / 3, 21 / 32, u, p, False)],
    )
    one_sided_df = run_mann_whitney(any_size_table, first, second, one_sided=True)
    assert one_sided_df.first().p_value == pytest.approx(p / 2)


def test_mann_whitney_does_not_overflow_on_billions_of_ties(table):
    row = run_mann_whitney(
        table, {0: 5 * 10**9, 1: 1000}, {0: 5 * 10**9, 1: 1100}
    ).first()
    assert row.p_value == pytest.approx(
        math.erfc(100 / math.sqrt(2100) / math.sqrt(2)), rel=1e-4
    )


@pytest.mark.parametrize(
    ("first", "second", "u", "p_value"),
    [([3, 3], [3], 1.0, None), ([], [1, 2], None, None), ([1, 2], [1, 2], 2.0, 1.0)],
)
def test_mann_whitney_handles_degenerate_samples(table, first, second, u, p_value):
    assert run_mann_whitney(table, first, second).first()[-3:] == (u, p_value, False)
