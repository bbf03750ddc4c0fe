"""Connected components over candidate buckets, without materializing all pairs in a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.batches import rebatch, rebatch_by_key
from tallyloom.llm.corpus import skew_join_aggregates, settle

_LINK_SCHEMA = "node bigint, root bigint"

# Takes a batch sorted by ``tile`` and yields (left, right) row index arrays of matching pairs.
Matcher = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]


def link_within_buckets(
    members: DataFrame, matcher: Matcher, tile_load: int
) -> DataFrame:
    """Return ``node, root`` edges that connect all matching nodes within each bucket.

    ``members`` has ``bucket``, ``node``, the bucket's total ``load`` and any columns the matcher
    needs. Buckets whose load exceeds ``tile_load`` are split into chunks, and a task compares one
    tile (a pair of chunks) at a time. A tile emits at most one edge per member, regardless of how
    many pairs match.

    Adjacent chunks are compared first, which connects a large near-duplicate cluster in linear
    time. Only members still outside their bucket's largest component are then compared against
    all other chunks.
    """
    num_chunks = col("chunks")
    members = settle(members.withColumn("chunks", ceil(col("load") / tile_load)))
    chunk_id = _chunk_id(num_chunks)
    first_pair, last_pair = (
        greatest(pair, lit(0))
        for pair in (chunk_id - 1, least(chunk_id, num_chunks - 2))
    )
    tiles = members.withColumn("pair", explode(sequence(first_pair, last_pair)))
    edges = _link_within_tiles(
        tiles, xxhash64("bucket", "pair"), members.columns, matcher
    )

    large_buckets = members.filter(num_chunks > 2)
    if large_buckets.isEmpty():
        return edges
    components = connected_components(edges)
    tile_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    extra_edges = _link_within_tiles(
        _remaining_tiles(large_buckets, components), tile_key, members.columns, matcher
    )
    return components.union(extra_edges)


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from ``connected_components``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def connected_components(edges: DataFrame, edges_per_task: int = 2**19) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node, ``root``. Roots have no row.

    ``edges`` has its endpoints in ``node`` and ``root``. In each iteration, every task first
    contracts its own partition of the edges. Unless the graph is now a star forest, a large-star
    and a small-star step follow (Kiveris et al. 2014, "Connected Components in MapReduce and
    Beyond"). Both use partial aggregates and joins, so no task has to hold all neighbors of a node
    or an entire component.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, edges_per_task):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["root"].to_numpy()]
            )
            yield _build_star_links(endpoints, [np.split(np.arange(len(endpoints)), 2)])

    while True:
        edges = settle(edges.select("node", "root").dropna())
        num_partitions = edges.count() // edges_per_task + 1
        contracted = settle(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, _LINK_SCHEMA)
        )
        if _is_star_forest(contracted):
            return contracted
        edges = _small_star(_large_star(contracted))


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), num_chunks)


def _remaining_tiles(large_buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Emit each member with its ``own`` chunk, once per ``other`` chunk left to compare against.

    A bucket's core is its largest component. Non-core members are assigned to the first chunks.
    Core members are already connected, so core chunks are not paired with each other.
    """
    members = with_roots(large_buckets, components)
    component_sizes = members.groupBy("bucket", "root").agg(count("*").alias("n"))
    cores = component_sizes.groupBy("bucket").agg(
        F.max(struct("n", "root"))["root"].alias("core"),
        (F.max("n") / F.sum("n")).alias("share"),
    )
    in_core = col("root") == col("core")
    core_share = col("share")
    non_core_chunks, core_chunks = (
        ceil(col("chunks") * fraction) for fraction in (1 - core_share, core_share)
    )
    chunks_to_compare = when(in_core, non_core_chunks).otherwise(
        non_core_chunks + core_chunks
    )
    return (
        skew_join_aggregates(members, cores.filter(core_share < 1), "bucket")
        .withColumn(
            "own",
            when(in_core, non_core_chunks + _chunk_id(core_chunks)).otherwise(
                _chunk_id(non_core_chunks)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), chunks_to_compare - 1)))
        .filter(col("own") != col("other"))
    )


def _link_within_tiles(
    df: DataFrame, tile_key: Column, columns: list[str], matcher: Matcher
) -> DataFrame:
    def build_spanning_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _build_star_links(batch["node"].to_numpy(), matcher(batch))

    partitioned = df.select(tile_key.alias("tile"), *columns).repartition("tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        build_spanning_edges, _LINK_SCHEMA
    )


def _build_star_links(
    row_nodes: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Link each node to the smallest node in its component, given pairs of connected rows."""
    nodes, node_index = np.unique(row_nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        roots = _union_roots(roots, node_index[left], node_index[right])
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join_aggregates(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_join_aggregates(edges, _min_neighbours(edges), "node")
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).count() == 0


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``/``right`` pairs (union-find) and return each item's smallest-index root."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
