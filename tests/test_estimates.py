"""Tests that approximate distinct counts and percentiles stay within their stated error bounds."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallyloom.operators.sketches import estimate_distinct_users, build_user_sketches
from tallyloom.plans import feed, shop, telecom
from tests.support.compare import connect_duckdb

DATA_DIR_FIXTURES = ["large_sample_dir", "rough_dir", "empty_dir"]


def assert_close_counts(actual_df, sql, input_dir):
    with connect_duckdb(input_dir) as conn:
        exact_counts = {row[:-2]: row[-2:] for row in conn.sql(sql).fetchall()}
    rows = actual_df.collect()
    assert sorted(map(repr, exact_counts)) == sorted(repr(row[:-2]) for row in rows)
    for row in rows:
        n_rows, n_users = exact_counts[row[:-2]]
        assert row.n_rows == n_rows
        assert 1 <= row.est_users == pytest.approx(n_users, rel=0.05, abs=3)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_active_users_is_within_tolerance(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """
        SELECT grain, date_trunc(grain, start_ts)::DATE, count(*), count(DISTINCT uid)
        FROM visits, (VALUES ('day'), ('week'), ('month')) grains(grain) GROUP BY ALL"""
    assert_close_counts(shop.approx_active_users(spark, input_dir), sql, input_dir)


_READERS_SUBQUERY = """
    (SELECT *, epoch_ms(ts)::DATE AS day FROM feed_log
    WHERE item_topic IS NOT NULL AND event_name IS NOT NULL AND user_id IS NOT NULL)"""


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_topic_reach_is_within_tolerance(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT item_topic, event_name, day, count(*), count(DISTINCT user_id)
        FROM {_READERS_SUBQUERY} GROUP BY item_topic, event_name, ROLLUP (day)"""
    assert_close_counts(feed.approx_topic_reach(spark, input_dir), sql, input_dir)


def test_stored_sketches_are_idempotent_and_support_date_range_queries(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        feed.approx_topic_reach(spark, sample_dir, store_dir=str(tmp_path))
    sql = f"""
        SELECT item_topic, event_name, count(*), count(DISTINCT user_id)
        FROM {_READERS_SUBQUERY} WHERE day BETWEEN '2019-09-24' AND '2019-09-26' GROUP BY ALL"""
    reach_df = feed.topic_reach(
        spark, str(tmp_path), start=date(2019, 9, 24), end=date(2019, 9, 26)
    )
    assert_close_counts(reach_df, sql, sample_dir)


def test_estimate_is_independent_of_order_duplicates_and_partitioning(spark):
    users_df = spark.range(0, 500_000, 1, 1)
    input_dfs = [
        users_df,
        users_df.orderBy(desc("id")),
        users_df.union(users_df).repartition(5),
    ]
    sketch_dfs = [build_user_sketches(df, "id", []) for df in input_dfs]
    (estimate,) = {
        estimate_distinct_users(sketch_df, []).first().est_users
        for sketch_df in sketch_dfs
    }
    assert estimate == pytest.approx(500_000, rel=0.03)
    assert len(sketch_dfs[0].first().sketch) < 17_000


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_usage_percentiles_are_within_rank_error(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """
        SELECT kind, list(amount)
        FROM (SELECT DISTINCT *, if(kind = 'call', duration, mb_used) AS amount FROM usage_records)
        WHERE kind IN ('call', 'internet') AND amount IS NOT NULL GROUP BY kind"""
    with connect_duckdb(input_dir) as conn:
        amounts_by_kind = {
            kind: np.array(values) for kind, values in conn.sql(sql).fetchall()
        }
    rows = telecom.approx_usage_percentiles(spark, input_dir).collect()
    assert len(rows) == 6 * len(amounts_by_kind)
    for kind, pct, n, estimate in rows:
        values = amounts_by_kind[kind]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1
