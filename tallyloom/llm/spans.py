"""Utilities for finding duplicate text spans and for merging, extracting and removing spans.

A span is a ``doc_id`` with a ``start`` and an exclusive ``end``, as UTF-8 byte offsets. A chunk is
a ``doc_id`` and ``start`` with the bytes from that offset in ``data``; it may be a whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    bool_or,
    col,
    collect_list,
    count,
    first,
    get,
    inline,
    lag,
    last,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tallyloom.llm.batches import run_start_mask, split_batches
from tallyloom.llm.corpus import let, text_or_empty
from tallyloom.llm.hashing import mix_hashes

_KEYED_SCHEMA = """
    key bigint, content bigint, doc_id bigint, start int, end int, recurs boolean, varies boolean,
    again boolean"""
_COMBINE_BATCH_BYTES = 2**23


class KeyedSpans(NamedTuple):
    """Spans in a batch of chunks: a 64-bit key, the chunk index (``stretch``) and offsets into it.

    ``content`` is a secondary hash that distinguishes spans with the same key.
    """

    key: np.ndarray
    stretch: np.ndarray
    start: np.ndarray
    end: np.ndarray
    content: np.ndarray | None = None


def documents_as_chunks(docs: DataFrame) -> DataFrame:
    """Convert each document to a single chunk, treating null text as empty."""
    data = text_or_empty().cast("binary").alias("data")
    return docs.select(col("doc_id").cast("bigint"), lit(0).alias("start"), data)


def find_occurrences(
    chunks: DataFrame, find_spans: Callable[[pa.Array], KeyedSpans]
) -> DataFrame:
    """Return the spans that ``find_spans`` extracts from the chunks, each with three flags.

    - ``recurs``: another span has the same key.
    - ``varies``: another span has the same key but different content.
    - ``again``: an earlier span, by document and start, has the same key and content. False
      negatives are possible only when ``varies`` is true.

    Spans that repeat a key within their batch are resolved map-side and excluded from the global
    comparison, so even a hot key sends only one row per batch to its partition.
    """

    def extract_keyed_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _COMBINE_BATCH_BYTES):
            parts = [
                _resolve_document_offsets(part, find_spans(part["data"]))
                for part in split_batches([batch], "data")
            ]
            yield _combine_batch_spans(*map(np.concatenate, zip(*parts)))

    ordered_window = Window.partitionBy("key").orderBy("content", "doc_id", "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content_differs = first("content").over(full_window) != last("content").over(
        full_window
    )
    matches_previous = lag("content").over(ordered_window).eqNullSafe(col("content"))
    return chunks.mapInArrow(extract_keyed_spans, _KEYED_SCHEMA).select(
        "doc_id",
        "start",
        "end",
        (col("recurs") | (count("*").over(full_window) > 1)).alias("recurs"),
        (bool_or("varies").over(full_window) | content_differs).alias("varies"),
        (col("again") | matches_previous).alias("again"),
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    starts, ends = col("starts"), col("ends")
    # With starts and ends sorted separately, a merged span begins once all earlier spans have ended.
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
    )
    merged = zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )
    sorted_bounds = [
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    ]
    return (
        spans.groupBy("doc_id")
        .agg(*sorted_bounds)
        .select("doc_id", merged.alias("spans"))
    )


def read_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Return a chunk for each of the ``spans`` in ``doc_spans``, preserving any extra span fields."""
    return (
        documents_as_chunks(docs)
        .join(doc_spans, "doc_id")
        .select("doc_id", explode_spans(col("spans")))
    )


def explode_spans(spans: Column) -> Column:
    """Explode spans into rows holding each span's fields and its slice of the row's ``data``."""

    def attach_data(data: Column) -> Column:
        return transform(
            spans,
            lambda span: span.withField(
                "data", _slice_bytes(data, span["start"], span["end"])
            ),
        )

    return inline(let(col("data"), attach_data))


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the merged ``spans``. Some may be empty.

    If a span ends inside a multi-byte character, the next segment holds its remaining bytes.
    """

    def extract_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts, ends, lambda a, b: _slice_bytes(data, a, b).cast("string")
        )

    return let(text.cast("binary"), extract_segments)


def count_covered_bytes(spans: Column) -> Column:
    """Return the total number of bytes in merged spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _resolve_document_offsets(
    chunks: pa.RecordBatch, spans: KeyedSpans
) -> tuple[np.ndarray, ...]:
    doc_id, offset = (
        chunks[name].to_numpy()[spans.stretch] for name in ("doc_id", "start")
    )
    start, end = (offset + bound.astype(np.int32) for bound in (spans.start, spans.end))
    content = np.zeros_like(spans.key) if spans.content is None else spans.content
    return spans.key, content, doc_id, start, end


def _combine_batch_spans(
    key: np.ndarray,
    content: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.RecordBatch:
    """Return the spans with the flags that can be determined from this batch alone."""
    order = np.argsort(key)
    is_repeat = ~run_start_mask(key[order])
    dup_rows = order[is_repeat | np.roll(is_repeat, -1)]
    dup_rows = dup_rows[
        np.lexsort(
            (start[dup_rows], doc_id[dup_rows], content[dup_rows], key[dup_rows])
        )
    ]
    is_new_key = run_start_mask(key[dup_rows])
    is_new_content = run_start_mask(key[dup_rows], content[dup_rows])

    flags = {name: np.zeros(len(key), bool) for name in ("recurs", "varies", "again")}
    flags["recurs"][dup_rows] = True
    flags["varies"][dup_rows] = np.isin(
        key[dup_rows], key[dup_rows[is_new_content & ~is_new_key]]
    )
    flags["again"][dup_rows] = ~is_new_content

    # Keep one representative span per key, and salt the other spans' keys to avoid skew.
    resolved_rows = dup_rows[~is_new_key]
    salted_keys = mix_hashes(doc_id[resolved_rows].view(np.uint64) + key[resolved_rows])
    key[resolved_rows] = mix_hashes(
        salted_keys + start[resolved_rows].astype(np.uint64)
    )
    hashes = {"key": key.view(np.int64), "content": content.view(np.int64)}
    return pa.record_batch(
        {**hashes, "doc_id": doc_id, "start": start, "end": end, **flags}
    )
