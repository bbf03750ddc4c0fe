"""Tests for connected components, using set unions as the reference implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import rebatch_by_key
from tallyloom.llm.components import connected_components, link_within_buckets
from tallyloom.llm.corpus import skew_join_aggregates
from tests.support.plan_guard import get_physical_plan


def brute_force_components(edges):
    """Map each non-root node to its root, the smallest node in its component."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_merges_chains_and_stars_across_partitions(scattered):
    rng = random.Random(5)
    nodes = rng.sample(range(-1000, 1000), 150)
    edges = [
        *pairwise(nodes[:40]),
        *[(nodes[40], leaf) for leaf in nodes[41:100]],
        *[(rng.choice(nodes[100:]), rng.choice(nodes[100:])) for _ in range(30)],
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    rng.shuffle(edges)
    edges_df = scattered("node bigint, root bigint", [*edges, (None, 1)])
    assert dict(connected_components(edges_df, 25).collect()) == brute_force_components(
        edges
    )


def test_hot_bucket_is_linked_in_linear_work_without_missing_small_clusters(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def match_by_cluster(batch):
        rows_compared.add(len(batch))
        # Nodes below 2,000 form one cluster. The rest match in pairs.
        keys = (
            np.maximum(batch["node"].to_numpy(), 1999) // 2
            + 10_000 * batch["tile"].to_numpy()
        )
        _, first_index, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        yield first_index[inverse], np.arange(len(batch))

    members = spark.range(2006).selectExpr("id AS node", "7L AS bucket", "2006 AS load")
    edges_df = link_within_buckets(members, match_by_cluster, tile_load=20)
    expected = dict.fromkeys(range(1, 2000), 0) | {2001: 2000, 2003: 2002, 2005: 2004}
    assert dict(connected_components(edges_df).collect()) == expected
    assert rows_compared.value < 4 * 2006


def test_join_with_aggregates_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    skewed_df = session.range(0, 50_000, 1, 4).selectExpr("id", "least(id, 500) AS key")
    joined_df = skew_join_aggregates(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_rebatch_keeps_each_key_in_one_batch():
    keys = [[1, 1], [1], [], [2, 2], [2, 3, 4], [4], [5]]
    batches = [pa.record_batch({"key": pa.array(chunk, pa.int64())}) for chunk in keys]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4, 4], [5]]
