"""Exact substring deduplication with sharded suffix arrays.

Implements the exact deduplication of Lee et al. 2022, "Deduplicating Training Data Makes Language
Models Better", without an all-pairs comparison of shards. A window's anchor (minimizer) is the
minimum hash of its shorter substrings, so identical windows have the same anchor.

1. Filter out text whose anchors are unique in the corpus, since it cannot contain duplicates.
2. Split the rest into shards. Find the duplicates within each shard from its suffix array and
   longest common prefixes.
3. Bucket the remaining windows by anchor. Reshard each bucket in corpus order, and merge each
   shard's suffix array into those of the preceding shards by binary search.

Hashes only determine which windows are compared. Duplicates are confirmed on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    try_validate_utf8,
    xxhash64,
)

from tallyloom.functions.numeric import total
from tallyloom.llm import spans
from tallyloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    run_start_mask,
    split_batches,
    find_true_runs,
)
from tallyloom.llm.corpus import deduplicate_by_id, settle, text_or_empty
from tallyloom.llm.hashing import (
    uint64_windows,
    minimizer_runs,
    mix_hashes,
    window_hashes,
    window_starts,
)
from tallyloom.llm.spans import KeyedSpans
from tallyloom.llm.suffix_array import (
    MAX_SHARD_BYTES,
    MergedWindows,
    deduplicate_windows,
)

_SEGMENT_SCHEMA = "bucket bigint, doc_id bigint, start int, end int, data binary"

# Substrings that are frequent in a sample of this size are used as anchors only as a last resort.
_SAMPLE_BYTES = 2**22
_SAMPLE_UNIT = 2**12
_FREQUENT = 3
_FREQUENT_SLOTS = 2**21


def remove_exact_repeats(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2**19,
    bucket_bytes: int = 2**21,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the
    same document. Substrings may overlap, never cross documents, and are matched against the
    original input. For each document, returns ``doc_id``, its size ``n_bytes``, the removed
    ``spans``, the ``kept_bytes``, and those bytes as ``text`` without partial UTF-8 characters.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the text
    that sorts last, and other columns are ignored. ``shard_bytes`` and ``bucket_bytes`` (corpus
    bytes per bucket) bound task memory and do not affect the result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    docs_with_spans = docs.join(
        find_repeated_spans(docs, length, shard_bytes, bucket_bytes), "doc_id", "left"
    )
    kept_segments = spans.split_around_spans(text_or_empty(), col("spans"))
    return docs_with_spans.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "spans",
        array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
        array_join(transform(kept_segments, _trim_partial_utf8), "").alias("text"),
    )


def find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return merged ``spans`` of repeated bytes for each document that has any. Ids must be unique."""
    if not 0 < 2 * length <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"a shard must hold two windows, and at most {MAX_SHARD_BYTES} bytes"
        )
    spark = docs.sparkSession
    corpus_bytes = docs.agg(total(octet_length("text"))).first()[0]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(corpus_bytes // bucket_bytes, num_partitions)
    frequent = spark.sparkContext.broadcast(
        _build_frequent_hash_table(docs, corpus_bytes, length)
    )

    chunks = _chunk_texts(docs, shard_bytes, length - 1)
    runs = spans.find_occurrences(chunks, partial(_all_anchored_runs, length, frequent))
    bounded_spans = _split_long_spans(col("spans"), shard_bytes, length - 1)
    candidates = settle(
        spans.merge_spans(runs.filter("recurs")).withColumn("spans", bounded_spans)
    )

    find_within_shards = partial(
        _find_repeats_within_shards, length, shard_bytes, frequent, buckets
    )
    segments = spans.read_spans(docs, candidates).mapInArrow(
        find_within_shards, _SEGMENT_SCHEMA
    )
    sorted_segments = segments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    find_across_shards = partial(_find_repeats_across_shards, length, shard_bytes)
    repeats = sorted_segments.mapInArrow(
        find_across_shards, "doc_id bigint, start int, end int"
    )
    return settle(spans.merge_spans(repeats))


class _Shard:
    """Text segments concatenated in corpus order, with each distinct window's first occurrence."""

    def __init__(self, segments: pa.RecordBatch, length: int):
        self.stretches = segments.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        self.length = length
        self.data, self.bounds = flatten_to_bytes(self.stretches["data"])
        self.starts = window_starts(self.bounds, length)
        self.firsts = deduplicate_windows(self.data, self.starts, length)

    def repeats(self, first_occurrences: np.ndarray) -> dict[str, np.ndarray]:
        """Return the spans covered by all windows except ``first_occurrences``."""
        is_repeat = np.zeros(len(self.data) + 1, bool)
        is_repeat[self.starts], is_repeat[first_occurrences] = True, False
        # Pad after each segment so that runs of one-byte windows do not cross segment boundaries.
        run_starts, run_ends = find_true_runs(
            np.insert(is_repeat, self.bounds[1:], False)
        )
        padded_offsets = self.bounds + np.arange(len(self.bounds))
        segment_idx = np.searchsorted(padded_offsets, run_starts, "right") - 1
        run_starts = run_starts - padded_offsets[segment_idx]
        run_ends = run_ends - padded_offsets[segment_idx]
        return self.located(segment_idx, run_starts, run_ends - 1 + self.length)

    def located(
        self, segment_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> dict:
        """Convert segment-relative spans to document-relative spans."""
        offset = self.stretches["start"].to_numpy()[segment_idx]
        return {
            "doc_id": self.stretches["doc_id"].to_numpy()[segment_idx],
            "start": offset + start.astype(np.int32),
            "end": offset + end.astype(np.int32),
        }


def _find_repeats_within_shards(
    length: int,
    shard_bytes: int,
    frequent: Broadcast,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's repeats with null ``data``, then its other windows bucketed by anchor."""
    for segments in split_batches(batches, "data", shard_bytes):
        shard = _Shard(segments, length)
        repeats = shard.repeats(shard.firsts)
        null_data = pa.nulls(len(repeats["doc_id"]), pa.binary())
        yield pa.record_batch(
            {"bucket": repeats["doc_id"] % buckets, **repeats, "data": null_data}
        )

        runs = _anchored_runs(
            shard.data, shard.bounds, np.sort(shard.firsts), length, frequent
        )
        sizes = runs.end - runs.start
        data = shard.data[concat_ranges(shard.bounds[runs.stretch] + runs.start, sizes)]
        yield pa.record_batch(
            {
                "bucket": (mix_hashes(runs.key) % buckets).astype(np.int64),
                **shard.located(runs.stretch, runs.start, runs.end),
                "data": to_binary_array(data, sizes_to_offsets(sizes)),
            }
        )


def _find_repeats_across_shards(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through within-shard repeats and yield those found by merging each bucket's shards."""
    current_bucket, merged_windows = None, None
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(["doc_id", "start", "end"])
        candidates = batch.drop_null()
        bucket_ids = candidates["bucket"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(bucket_ids)), len(candidates)]
        ):
            if bucket_ids[start] != current_bucket:
                current_bucket = bucket_ids[start]
                merged_windows = MergedWindows(length)
            for segments in split_batches([candidates[start:end]], "data", shard_bytes):
                shard = _Shard(segments, length)
                yield pa.record_batch(
                    shard.repeats(merged_windows.add(shard.data, shard.firsts))
                )


def _anchor_length(length: int) -> int:
    return max(length // 3, 1)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    base_width = min(width, 8)
    chunks = uint64_windows(data)[: max(len(data) - base_width + 1, 0)] << 8 * (
        8 - base_width
    )
    return mix_hashes(window_hashes(chunks, width, base_width))


def _anchored_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    length: int,
    frequent: Broadcast,
) -> KeyedSpans:
    """Group the windows at the sorted ``starts`` into spans of adjacent windows sharing an anchor."""
    width = _anchor_length(length)
    hashes = _substring_hashes(data, width)
    is_frequent = frequent.value.take(hashes.view(np.int64) & _FREQUENT_SLOTS - 1)
    hashes >>= 1
    hashes[is_frequent] |= np.uint64(2**63)
    anchors, first_starts, last_starts = minimizer_runs(
        hashes, length - width + 1, starts, bounds
    )
    segment_idx = np.searchsorted(bounds, first_starts, "right") - 1
    offsets = bounds[segment_idx]
    return KeyedSpans(
        anchors, segment_idx, first_starts - offsets, last_starts + length - offsets
    )


def _all_anchored_runs(length: int, frequent: Broadcast, texts: pa.Array) -> KeyedSpans:
    data, bounds = flatten_to_bytes(texts)
    return _anchored_runs(data, bounds, window_starts(bounds, length), length, frequent)


def _build_frequent_hash_table(
    docs: DataFrame, corpus_bytes: int, length: int
) -> np.ndarray:
    """Build a lookup table that flags boilerplate hashes, so they do not cause bucket skew.

    The table is built from a fixed-size sample. Its contents do not affect the result, because
    all tasks use the same table.
    """

    def find_frequent_slots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = [
            flatten_to_bytes(batch["data"])[0]
            for batch in split_batches(batches, "data")
        ]
        hashes = [
            _substring_hashes(buffer, _anchor_length(length)) for buffer in buffers
        ]
        sorted_hashes = np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)
        sorted_hashes.sort()
        frequent_hashes = sorted_hashes[_FREQUENT - 1 :][
            sorted_hashes[_FREQUENT - 1 :] == sorted_hashes[: 1 - _FREQUENT]
        ]
        yield pa.record_batch(
            {"slot": np.unique(frequent_hashes & _FREQUENT_SLOTS - 1)}
        )

    sample_modulus = lit(corpus_bytes // _SAMPLE_BYTES + 1)
    is_sampled = pmod(xxhash64("doc_id", "start"), sample_modulus) == 0
    sample = _chunk_texts(docs, _SAMPLE_UNIT, 0).filter(is_sampled)
    slots = (
        sample.repartition(1)
        .mapInArrow(find_frequent_slots, "slot bigint")
        .toArrow()["slot"]
    )
    table = np.zeros(_FREQUENT_SLOTS, bool)
    table[slots.to_numpy()] = True
    return table


def _chunk_texts(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split each document's text into chunks of at most ``size`` bytes."""
    full_span = array(struct(col("start"), F.length("data").alias("end")))
    chunk_spans = _split_long_spans(full_span, size, overlap)
    return spans.documents_as_chunks(docs).select(
        "doc_id", spans.explode_spans(chunk_spans)
    )


def _split_long_spans(spans_col: Column, size: int, overlap: int) -> Column:
    """Split spans longer than ``size`` into overlapping chunks."""

    def split_span(span: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            return struct(
                start.alias("start"), least(start + size, span["end"]).alias("end")
            )

        max_start = greatest(span["end"] - overlap - 1, span["start"])
        return transform(
            sequence(span["start"], max_start, lit(size - overlap)), build_chunk
        )

    return flatten(transform(spans_col, split_span))


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return coalesce(try_validate_utf8(piece), trimmed)
