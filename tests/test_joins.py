"""Tests that joins return the same rows whichever strategy the broadcast size check selects."""

from __future__ import annotations

from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyloom.operators import joins
from tests.support.compare import assert_rows_equal
from tests.support.plan_guard import get_physical_plan


def test_lookup_join_returns_each_fact_row_once(any_size_table):
    facts = (
        [("hot", 1)] * 50
        + [(None, 2)] * 20
        + [("unknown", 3)] * 9
        + [("cold", 4), ("new", 5)]
    )
    labels = {"hot": "H", "cold": "C", None: "N", "unused": "U"}
    result = joins.lookup_join(
        any_size_table("k string, v int", facts),
        any_size_table("k string, label string", labels.items()),
        ["k"],
    )
    assert_rows_equal(result, [(key, value, labels.get(key)) for key, value in facts])


def test_small_lookup_does_not_shuffle_facts(spark):
    facts = spark.range(1000).withColumn("k", col("id") % 3)
    plan = get_physical_plan(joins.lookup_join(facts, spark.range(3).toDF("k"), ["k"]))
    assert "hashpartitioning" not in plan


def test_broadcast_size_check_includes_string_lengths(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(joins.MAX_BROADCAST_BYTES_KEY, "1000")
    for length, expect_shuffle in ((10, False), (1000, True)):
        lookup = session.range(2).withColumn("text", lit("x" * length))
        plan = get_physical_plan(joins.lookup_join(session.range(9), lookup, ["id"]))
        assert ("SortMergeJoin" in plan) == expect_shuffle


def test_hot_key_does_not_skew_partitions(large_data_spark):
    key = when(col("id") % 5 > 0, -1).otherwise(col("id"))
    facts = large_data_spark.range(0, 50_000, 1, 8).select(key.alias("k"))
    lookup = large_data_spark.range(-1, 50_000).select(col("id").alias("k"), col("id"))
    joined = joins.lookup_join(facts, lookup, ["k"])
    partition_sizes = [
        n for _, n in joined.groupBy(spark_partition_id()).agg(count("id")).collect()
    ]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) <= 5_000


def test_find_hot_keys_returns_only_keys_above_threshold(table):
    facts = table("k string", zip("aaaaabbbcd"))
    assert_rows_equal(joins.find_hot_keys(facts, ["k"], share=0.3), [("a",)])


def test_cross_join_with_empty_summary_adds_null_columns(table):
    df = table("x int", [(1,), (2,)])
    summary = table("n int, s string", [(7, "a")])
    assert_rows_equal(joins.cross_join_summary(df, summary), [(1, 7, "a"), (2, 7, "a")])
    assert_rows_equal(
        joins.cross_join_summary(df, summary.limit(0)),
        [(1, None, None), (2, None, None)],
    )


def test_outer_join_totals_fills_missing_values_with_zero(table):
    calls = table("k string, calls int", [("a", 2), ("a", 1), (None, 5)])
    data_usage = table("k string, mb double", [("b", 1.5), (None, 2.0)])
    assert_rows_equal(
        joins.outer_join_totals([calls, data_usage], ["k"]),
        [("a", 3, 0.0), ("b", 0, 1.5), (None, 5, 2.0)],
    )
