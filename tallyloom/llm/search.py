"""Exact top-k search by inner product with the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into slices, so a score is a sum of partial scores, one from each
slice's list (Cao and Wang 2004, "Efficient Top-K Query Calculation in Distributed Networks").

1. Every task emits the top rows of its local lists. A query's k-th best score among those rows is
   a lower bound (floor) on its final k-th score.
2. The floors are broadcast. A row that reaches the floor must score at least the floor divided by
   the number of lists in some list, so only entries that reach that cutoff are collected.
3. The missing partial scores are looked up for rows whose upper bound still reaches the floor.

The vectors are never shuffled. Queries are broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, transform

from tallyloom.llm.batches import sizes_to_offsets, concat_ranges
from tallyloom.llm.corpus import settle
from tallyloom.operators.ranking import get_top_k
from tallyloom.workspace import create_scratch_dir

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_ENTRY_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SCORE_BATCH_SIZE = 2**19


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for x in ``embedding``.

    Embeddings that are null or have a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    vector = transform(values, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id. Ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns them all. Rows with a null id or vector are dropped. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. Duplicate rows in ``vectors`` are separate
    candidates, while queries are deduplicated by id, keeping the greatest vector.

    Each query block holds about ``block_values`` components and costs two scans of the vectors.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be at least 1")
    spark = vectors.sparkSession
    vectors = _select_valid_vectors(vectors)
    queries = settle(
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    output_dir = create_scratch_dir(spark, "neighbours")

    def run_phase(phase_fn, *broadcasts: Broadcast) -> DataFrame:
        entries = vectors.mapInArrow(
            partial(phase_fn, k, slices, *broadcasts), _ENTRY_SCHEMA
        )
        return get_top_k(entries, [desc("score"), "vec_id"], k, ["query_id"], "rank")

    for rows in _query_blocks(queries.toLocalIterator(), block_values):
        query_ids = np.array([row.vec_id for row in rows])
        query_vectors = pa.array([row.vector for row in rows], pa.list_(pa.int64()))
        width = max(len(row.vector) for row in rows)
        block = spark.sparkContext.broadcast(
            (query_ids, _as_matrix(query_vectors, width))
        )

        kth_scores = run_phase(_local_top_scores, block).filter(col("rank") == k)
        floor_by_query = dict(kth_scores.select("query_id", "score").collect())
        floors = spark.sparkContext.broadcast(
            np.array([floor_by_query.get(i, _LOWEST) for i in query_ids])
        )

        run_phase(_entries_above_cutoff, block, floors).write.mode("append").parquet(
            output_dir
        )
        block.destroy()
        floors.destroy()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_dir)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()


def _query_blocks(queries: Iterable[Row], max_values: int) -> Iterator[list[Row]]:
    block, width = [], 1
    for query in queries:
        if block and (len(block) + 1) * max(width, len(query.vector)) > max_values:
            yield block
            block, width = [], 1
        block.append(query)
        width = max(width, len(query.vector))
    if block:
        yield block


def _local_top_scores(
    k: int, slices: int, block: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run phase 1: compute full scores for the top rows of each query's local lists."""
    for query_range, ids, partial_scores in _compute_partial_scores(
        block, batches, slices
    ):
        # Take k + 1 rows, because one of them may be the query itself.
        depth = min(k + 1, len(ids))
        is_candidate = np.zeros(partial_scores.shape[1:], bool)
        for scores in partial_scores:
            np.put_along_axis(
                is_candidate, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
            )
        query, row = np.nonzero(is_candidate)
        yield _top_k_per_query(
            block.value[0][query_range][query],
            ids[row],
            partial_scores[:, query, row].sum(axis=0),
            k,
        )


def _entries_above_cutoff(
    k: int,
    slices: int,
    block: Broadcast,
    floors: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run phases 2 and 3. No shuffle is needed between them, as a task has all slices of its rows."""
    for query_range, ids, partial_scores in _compute_partial_scores(
        block, batches, slices
    ):
        floor = floors.value[query_range].astype(partial_scores.dtype)
        floor[floors.value[query_range] == _LOWEST] = slices * partial_scores.min()
        cutoff = -(-floor // slices)
        query, row = np.nonzero((partial_scores >= cutoff[:, None]).any(axis=0))

        # A partial score that was not collected is at most cutoff - 1.
        upper_bound = np.maximum(partial_scores[:, query, row], cutoff[query] - 1).sum(
            axis=0
        )
        is_candidate = upper_bound >= floor[query]
        query = query[is_candidate]
        row = row[is_candidate]

        scores = partial_scores[:, query, row].sum(axis=0)
        meets_floor = scores >= floor[query]
        yield _top_k_per_query(
            block.value[0][query_range][query[meets_floor]],
            ids[row[meets_floor]],
            scores[meets_floor],
            k,
        )


def _compute_partial_scores(
    block: Broadcast, batches: Iterable[pa.RecordBatch], slices: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield a query range, a batch's ids, and partial scores indexed by slice, query and row."""
    queries = block.value[1]
    for batch in filter(len, batches):
        rows = _as_matrix(batch["vector"], queries.shape[1])
        # float64 multiplies fastest, and is exact as long as every sum fits in 53 bits.
        score_bound = _max_abs(queries) * _max_abs(rows) * queries.shape[1] * slices
        dtype = np.float64 if score_bound < 2**52 else object
        row_slices = np.array_split(rows.T.astype(dtype), slices)
        step = max(_SCORE_BATCH_SIZE // len(rows), 1)
        for start in range(0, len(queries), step):
            query_range = slice(start, start + step)
            query_slices = np.array_split(
                queries[query_range].astype(dtype), slices, axis=1
            )
            partial_scores = np.stack(
                [left @ right for left, right in zip(query_slices, row_slices)]
            )
            yield query_range, batch["vec_id"].to_numpy(), partial_scores


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    values = vectors.flatten().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(sizes_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Keep at most ``k`` entries per query, so duplicate vectors do not inflate the shuffle."""
    scores = np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64)
    order = np.lexsort((ids, ~scores, query_ids))
    order = order[(query_ids != ids)[order]]
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_rows = order[rank < k]
    entries = {
        "query_id": query_ids[top_rows],
        "vec_id": ids[top_rows],
        "score": scores[top_rows],
    }
    return pa.record_batch(entries)
