"""Paragraph and passage deduplication with MinHash LSH.

Each line is a paragraph. Exact duplicates are grouped first. The distinct paragraphs get MinHash
bands over their word shingles, candidates that collide in a band are verified by exact Jaccard
similarity, and only the earliest paragraph of each connected component is kept.

Line-level matching misses a passage that is embedded in another paragraph or split across short
lines. To catch these, every sliding window of the minimum paragraph length is also hashed, using
a single band in which identical windows always collide. Among windows confirmed to be identical,
the earliest is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from tallyloom.llm import spans
from tallyloom.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tallyloom.llm.components import (
    connected_components,
    link_within_buckets,
    with_roots,
)
from tallyloom.llm.corpus import (
    pack_records,
    skew_join_aggregates,
    deduplicate_by_id,
    settle,
    materialize_bucketed,
)
from tallyloom.llm.hashing import (
    Words,
    minimizer_runs,
    mix_hashes,
    split_words,
    window_hashes,
    window_starts,
)
from tallyloom.llm.spans import KeyedSpans

_PARAGRAPH_SCHEMA = (
    "doc_id bigint, start int, end int, node bigint, bands array<bigint>"
)
_WHITE_SPACE = " \t\n\v\f\r"
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. Word comparison ignores case for ASCII letters only.

    Nothing shorter than ``min_words`` is removed. Paragraphs are near-duplicates if the Jaccard
    similarity of their shingle sets is at least ``similarity``, and a pair exactly at that
    threshold collides with probability ``recall``. Large buckets are compared in chunks of about
    ``tile_bytes`` of text.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    band_rows: int = 4
    tile_bytes: int = 2**18

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("a paragraph must have at least one shingle")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the similarity must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to reach the target recall."""
        miss_probability = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall, miss_probability))
            if miss_probability
            else 1
        )


def find_repeats(docs: DataFrame, rules: DedupConfig = DedupConfig()) -> DataFrame:
    """Return each document's ``doc_id``, duplicate byte ``spans``, and ``text`` without them.

    Each removed span is replaced by one line break. Text with no duplicates, including null or
    empty text, has no spans and is unchanged. The earliest occurrence is the one with the smallest
    id and start offset. Rows with a null id are dropped, and for duplicate ids the row whose text
    sorts last is kept. Other columns are ignored.
    """
    with_spans = _with_repeated_spans(docs.select("doc_id", "text"), rules)
    return with_spans.select("doc_id", "spans", _text_without_spans().alias("text"))


def remove_repeats(docs: DataFrame, rules: DedupConfig = DedupConfig()) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeats`` and drop documents that become empty."""
    record = col("record").withField("text", _text_without_spans()).alias("record")
    deduped = _with_repeated_spans(docs, rules).select(
        "spans", explode(array(record)).alias("record")
    )
    return deduped.filter((F.size("spans") == 0) | (col("record.text") != "")).select(
        "record.*"
    )


def find_repeated_paragraphs(docs: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return duplicate paragraph spans, each with its component's earliest span as ``kept``."""
    signatures = spans.documents_as_chunks(docs).mapInArrow(
        partial(_hash_paragraphs, rules), _PARAGRAPH_SCHEMA
    )
    paragraphs = settle(signatures).withColumn(
        "place", struct("doc_id", "start", "end")
    )
    distinct = settle(
        paragraphs.groupBy("node").agg(
            F.min("place").alias("first"), F.min("bands").alias("bands")
        )
    )
    candidates = spans.read_spans(docs, settle(_find_lsh_candidates(distinct, rules)))
    candidates = candidates.select("node", "data", inline("buckets"))
    edges = link_within_buckets(
        candidates, partial(_find_similar_pairs, rules), rules.tile_bytes
    )

    clustered = with_roots(
        distinct.select("node", "first"), connected_components(edges)
    )
    canonical = clustered.groupBy("root").agg(F.min("first").alias("kept"))
    with_canonical = paragraphs.join(
        skew_join_aggregates(clustered, canonical, "root"), "node"
    )
    return with_canonical.filter(col("place") != col("kept")).select("place.*", "kept")


def find_repeated_windows(docs: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return spans covering exactly the ``min_words``-word windows that occurred earlier.

    Consecutive windows with the same band are first compared as a single run. The text is re-read
    to compare individual windows only where colliding runs differ, such as at passage boundaries.
    """
    runs = spans.find_occurrences(
        spans.documents_as_chunks(docs), partial(_window_bands, rules.min_words)
    )
    runs = settle(runs.filter(col("again") | col("varies")))
    ambiguous_chunks = settle(
        spans.read_spans(docs, spans.merge_spans(runs.filter(~col("again"))))
    )
    windows = spans.find_occurrences(
        ambiguous_chunks, partial(_window_content_hashes, rules.min_words)
    )
    return runs.union(windows).filter("again").select("doc_id", "start", "end")


def _with_repeated_spans(docs: DataFrame, rules: DedupConfig) -> DataFrame:
    # The texts are joined three times: to compare paragraphs, compare windows, and remove spans.
    docs = materialize_bucketed(deduplicate_by_id(docs), "doc_id")
    duplicates = (
        find_repeated_paragraphs(docs, rules)
        .drop("kept")
        .union(find_repeated_windows(docs, rules))
    )
    joined = pack_records(docs).join(
        settle(spans.merge_spans(duplicates)), "doc_id", "left"
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _text_without_spans() -> Column:
    segments = spans.split_around_spans(col("record.text"), col("spans"))
    trimmed = transform(segments, lambda segment: btrim(segment, lit(_WHITE_SPACE)))
    joined = array_join(array_remove(trimmed, ""), "\n")
    return when(F.size("spans") > 0, joined).otherwise(col("record.text"))


def _hash_paragraphs(
    rules: DedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span, content hash (``node``) and band keys of lines of ``min_words`` or more."""
    multipliers = (
        mix_hashes(np.arange(1, rules.bands * rules.band_rows + 1, dtype=np.uint64)) | 1
    )
    for batch in split_batches(batches, "data"):
        words = split_words(batch["data"])
        line_offsets = np.append(
            np.flatnonzero(run_start_mask(words.line)), len(words.line)
        )
        has_min_words = np.diff(line_offsets) >= rules.min_words
        first_word = line_offsets[:-1][has_min_words]
        last_word = line_offsets[1:][has_min_words] - 1

        shingle_counts = last_word - first_word + 2 - rules.shingle_words
        shingles = window_hashes(words.hashes, rules.shingle_words)[
            concat_ranges(first_word, shingle_counts)
        ]
        shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
        positions = concat_ranges(np.zeros_like(first_word), shingle_counts).astype(
            np.uint64
        )
        content_hashes = np.add.reduceat(
            mix_hashes(mix_hashes(shingles) + positions), shingle_offsets
        )

        band_keys = np.tile(
            np.arange(rules.bands, dtype=np.uint64), (len(first_word), 1)
        )
        for hash_index, multiplier in enumerate(multipliers):
            band = band_keys[:, hash_index % rules.bands]
            band[:] = mix_hashes(
                band + np.minimum.reduceat(shingles * multiplier, shingle_offsets)
            )
        key_offsets = np.arange(len(first_word) + 1, dtype=np.int32) * rules.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(words.text[first_word]),
                "start": words.starts[first_word].astype(np.int32),
                "end": words.ends[last_word].astype(np.int32),
                "node": content_hashes.view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    key_offsets, band_keys.ravel().view(np.int64)
                ),
            }
        )


def _find_lsh_candidates(paragraphs: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return, per document, the ``spans`` and ``buckets`` of paragraphs that collide in a band."""
    size = col("first.end") - col("first.start")
    # Clamp the load so a chunk holds between 4 and 1,024 paragraphs, regardless of their sizes.
    load = least(
        greatest(size, lit(rules.tile_bytes // 1024)), lit(rules.tile_bytes // 4)
    )
    banded = paragraphs.select(
        "node", load.alias("load"), explode("bands").alias("band")
    )
    # Deriving the bucket id from its members deduplicates bands that hold the same paragraphs.
    bucket_id = when(count("*") > 1, bit_xor("node")).alias("bucket")
    buckets = (
        banded.groupBy("band").agg(bucket_id, F.sum("load").alias("load")).dropna()
    )
    memberships = (
        skew_join_aggregates(banded.drop("load"), buckets, "band")
        .groupBy("node")
        .agg(collect_set(struct("bucket", "load")).alias("buckets"))
    )
    candidate_spans = collect_list(
        struct("first.start", "first.end", "node", "buckets")
    ).alias("spans")
    candidates = memberships.join(paragraphs, "node")
    return candidates.groupBy(col("first.doc_id").alias("doc_id")).agg(candidate_spans)


def _find_similar_pairs(
    rules: DedupConfig, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs that meet the Jaccard threshold, comparing unhashed word shingles."""
    numerator, denominator = (
        Fraction(str(rules.similarity)).limit_denominator(10**6).as_integer_ratio()
    )
    tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
    for start, end in pairwise([*tile_starts, len(batch)]):
        shingle_ids: dict[tuple, int] = {}
        shingle_sets = []
        for data in batch["data"][start:end].to_pylist():
            words = data.lower().split()
            shingles = set(
                zip(*[words[shift:] for shift in range(rules.shingle_words)])
            )
            shingle_sets.append(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(np.concatenate(shingle_sets), sizes)
        left, right = np.nonzero(
            intersections * (denominator + numerator)
            >= numerator * np.add.outer(sizes, sizes)
        )
        yield start + left, start + right


def _intersection_sizes(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, given their items concatenated."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_shared = np.bincount(items) > 1
    set_ids = set_ids[is_shared[items]]
    items = (np.cumsum(is_shared) - 1)[items[is_shared[items]]]
    intersections = np.zeros((len(sizes), len(sizes)))
    num_shared = is_shared.sum()
    for block in range(-(-num_shared // _SHINGLE_BATCH_SIZE)):
        in_block = items // _SHINGLE_BATCH_SIZE == block
        incidence = np.zeros(
            (len(sizes), min(num_shared, _SHINGLE_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[in_block], items[in_block] % _SHINGLE_BATCH_SIZE] = 1
        intersections += incidence @ incidence.T
    return intersections


def _window_bands(width: int, texts: pa.Array) -> KeyedSpans:
    """Return runs of windows that share a MinHash, using shingles of half the window width."""
    words = split_words(texts)
    shingle_width = (width + 1) // 2
    starts = window_starts(words.bounds, width)
    shingle_hashes = window_hashes(words.hashes, shingle_width)
    bands, first, last = minimizer_runs(
        shingle_hashes, width - shingle_width + 1, starts, words.bounds
    )
    content_hashes = mix_hashes(window_hashes(shingle_hashes, width, shingle_width))[
        starts
    ]
    run_hashes = np.add.reduceat(content_hashes, np.searchsorted(starts, first))
    return _word_spans(words, bands, first, last + width)._replace(content=run_hashes)


def _window_content_hashes(width: int, texts: pa.Array) -> KeyedSpans:
    words = split_words(texts)
    starts = window_starts(words.bounds, width)
    return _word_spans(
        words, window_hashes(words.hashes, width)[starts], starts, starts + width
    )


def _word_spans(
    words: Words, keys: np.ndarray, start: np.ndarray, end: np.ndarray
) -> KeyedSpans:
    return KeyedSpans(keys, words.text[start], words.starts[start], words.ends[end - 1])
