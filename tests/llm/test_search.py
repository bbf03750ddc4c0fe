"""Tests for exact top-k vector search, checked against brute force."""

from __future__ import annotations

import random

import pytest

from tallyloom.llm.search import exact_top_k, quantize

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_ties_duplicate_vectors_and_multiple_query_blocks_match_brute_force(
    scattered, slices
):
    rng = random.Random(slices)
    vectors = [[rng.randint(-3, 3) for _ in range(7)] for _ in range(200)]
    vectors += [[3, 3, 3, -3, 0, 1, 2]] * 100 + [[0] * 7, [], [5], [1] * 9]
    rows = list(zip(rng.sample(range(-400, 400), len(vectors)), vectors))
    queries = rows[:8] + rows[-6:]
    result = exact_top_k(
        scattered(VECTORS_SCHEMA, rows),
        scattered(VECTORS_SCHEMA, queries),
        10,
        slices,
        70,
    )
    assert sorted(result.collect()) == brute_force_top_k(rows, queries, 10)


def test_large_and_negative_scores_do_not_lose_precision(table):
    rows = [
        (1, [2**31, 1]),
        (2, [2**30, 1]),
        (3, [2**30, 2]),
        (4, [-(2**40), 0]),
        (5, [2**62, 0]),
    ]
    result = exact_top_k(table(VECTORS_SCHEMA, rows), table(VECTORS_SCHEMA, rows), k=3)
    assert sorted(result.collect()) == brute_force_top_k(rows, rows, 3)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    rows = [
        (0, [0.5, -0.0001], 0),
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [-1.0, 0.0], 0),
        (3, None, 0),
        (4, [1.0, None], 0),
        (5, [float("nan"), 1.0], 0),
        (6, [float("-inf"), 1.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    vectors = quantize(table("vec_id bigint, embedding array<float>, vector int", rows))
    assert sorted(exact_top_k(vectors, vectors.filter("vec_id % 3 = 0")).collect()) == [
        (0, 1, 1, 512 * 1024 - 1024),
        (0, 2, 1, 512 * 1024 - 1024),
        (0, 3, 2, -512 * 1024),
    ]


def test_empty_vectors_or_queries_return_no_rows(table):
    empty_df = table(VECTORS_SCHEMA, [])
    one_row_df = table(VECTORS_SCHEMA, [(1, [1])])
    assert (
        exact_top_k(empty_df, one_row_df).collect()
        == exact_top_k(one_row_df, empty_df).collect()
        == []
    )
