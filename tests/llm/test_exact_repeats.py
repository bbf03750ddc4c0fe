"""Tests for suffix arrays and exact substring deduplication, checked against brute force."""

from __future__ import annotations

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.exact_repeats import remove_exact_repeats
from tallyloom.llm.suffix_array import (
    MergedWindows,
    build_lcp_array,
    deduplicate_windows,
    build_suffix_array,
)

DOCS_SCHEMA = "doc_id bigint, text string"
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60
).map(b"".join)


def brute_force_remove_repeats(rows, length):
    """Return each document's size, removed spans and kept bytes, using a set of all windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        results[doc_id] = len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def collect_results_by_doc(df):
    return {
        r.doc_id: (r.n_bytes, list(map(tuple, r.spans)), r.kept_bytes)
        for r in df.collect()
    }


@settings(deadline=None, derandomize=True, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *[text[start : start + limit] for start in suffix_array]]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 12))
def test_merging_shards_finds_first_occurrence_of_each_window(shards, length):
    merged, seen = MergedWindows(length), {}
    for shard_id, text in enumerate(shards):
        data, starts = np.frombuffer(text, np.uint8), np.arange(len(text) - length + 1)
        first_seen = [
            seen.setdefault(text[s : s + length], (shard_id, s)) for s in starts
        ]
        new_starts = sorted({start for shard, start in first_seen if shard == shard_id})
        assert (
            sorted(merged.add(data, deduplicate_windows(data, starts, length)))
            == new_starts
        )


def test_repeats_across_many_shards_and_buckets_match_brute_force(scattered, prose):
    passage = prose(40)
    line = prose(8)
    long_text = prose(4000)
    min_repeat = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        *[f"{prose(20)} {passage} {prose(20)}" for _ in range(30)],
        *[f"{prose(10)} {line} {prose(10)}" for _ in range(30)],
        *[passage] * 40,
        f"<{min_repeat}>",
        f"({min_repeat})",
        f"[{min_repeat[:99]}]",
        min_repeat[:50],
        min_repeat[50:],
        long_text,
        f"{long_text[:9000]}!{long_text[9001:]}",
        "x" * 5000,
        "yz" * 51,
        "\0" * 150,
        "",
        None,
    ]
    ids = random.Random(2).sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts))
    result = remove_exact_repeats(
        scattered(DOCS_SCHEMA, rows), shard_bytes=3000, bucket_bytes=20_000
    )
    assert collect_results_by_doc(result) == brute_force_remove_repeats(rows, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_short_windows_over_small_alphabet_match_brute_force(table, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("aé", k=rng.randrange(60)))) for i in range(40)]
    result = remove_exact_repeats(table(DOCS_SCHEMA, rows), length, shard_bytes=200)
    assert collect_results_by_doc(result) == brute_force_remove_repeats(rows, length)


def test_handles_null_and_duplicate_ids_and_drops_partial_utf8_characters(table):
    # The two accented letters share their first UTF-8 byte, so the removed span splits the second.
    rows = [
        (1, "0123456789é", 0, 0),
        (2, "<0123456789è>", 0, 0),
        (2, "<0123456789è>", 0, 0),
        (3, "alpha", 0, 0),
        (3, "omega", None, None),
        (None, "0123456789", 0, 0),
    ]
    result = remove_exact_repeats(
        table(f"{DOCS_SCHEMA}, spans int, data int", rows), length=10
    )
    assert sorted(result.select("doc_id", "kept_bytes", "text").collect()) == [
        (1, "0123456789é".encode(), "0123456789é"),
        (2, b"<\xa8>", "<>"),
        (3, b"omega", "omega"),
    ]


def test_empty_input_returns_no_rows(table):
    assert remove_exact_repeats(table(DOCS_SCHEMA, [])).collect() == []
