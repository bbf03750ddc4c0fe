"""Tests for SimHash fingerprints and pigeonhole Hamming search, checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyloom.llm import pigeonhole
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    near_duplicate_groups,
)
from tests.llm.test_components import brute_force_components

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_simhash(*shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \t\n", []),
        ("One", ["one"]),
        ("ÉA\vB", ["Éa b"]),
        ("a b\xa0c", ["a b\xa0c"]),
        ("a b c d", ["a b c", "b c d"]),
        ("a a a a  b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, shingles):
    assert compute_fingerprint(text.encode()) % 2**64 == brute_force_simhash(*shingles)


def test_allocate_radii_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    radii = pigeonhole.allocate_radii(costs)
    assert (radii.sum(axis=0) == 3 - 3 + 1).all()
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for code in range(50):
        best = min(allocations, key=lambda units: costs[range(3), units, code].sum())
        assert tuple(radii[:, code] + 1) == best


def test_correlated_bits_are_grouped_in_same_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, [20, 41, 63]] = bits[:, [3]]
    bit_partitions = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(sum(bit_partitions, [])) == list(range(64))
    assert {3, 20, 41, 63} <= set(bit_partitions[0])


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (4, 8, 11)
    ] == [4, 3, 2]


@pytest.mark.parametrize("n_parts", [2, 3, 4])
def test_hamming_links_preserve_components_with_skewed_buckets(table, n_parts):
    rng = random.Random(n_parts)

    def flip_random_bits(code, max_flips):
        return code ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    unsigned_codes = {flip_random_bits(centre, 4) for centre in centres * 3} | {
        0,
        2**64 - 1,
    }
    unsigned_codes |= {flip_random_bits(centres[0], 5) for _ in range(400)}
    unsigned_codes |= {rng.getrandbits(24) for _ in range(400)}
    codes = [code - 2**63 for code in unsigned_codes]
    edges_df = pigeonhole.hamming_links(
        table("node bigint", zip(codes)), 3, n_parts, tile_size=60
    )
    expected = [pair for pair in combinations(codes, 2) if hamming_distance(*pair) <= 3]
    assert brute_force_components(edges_df.collect()) == brute_force_components(
        expected
    )


def test_near_duplicate_groups_match_brute_force(scattered, prose):
    bases = [prose(400) for _ in range(8)]
    texts = [
        f"{base} {prose(extra_words)}"
        for base in bases
        for extra_words in (0, 1, 2, 5, 9, 60)
    ]
    rows = list(enumerate([None, *texts, *[bases[0]] * 30, "", prose(20_000)], -5))
    codes = {
        doc_id: compute_fingerprint((text or "").encode()) for doc_id, text in rows
    }
    roots = brute_force_components(
        p for p in combinations(codes, 2) if hamming_distance(*map(codes.get, p)) <= 3
    )
    assert len({codes[doc_id] for doc_id in roots}) > len(bases)
    expected = [
        (doc_id, code, roots.get(doc_id, doc_id)) for doc_id, code in codes.items()
    ]
    assert (
        sorted(near_duplicate_groups(scattered(DOCS_SCHEMA, rows)).collect())
        == expected
    )


def test_drop_near_duplicates_keeps_one_unchanged_document_per_group(table):
    rows = [
        (1, "Red green blue", 7, None),
        (1, "Red green blue", 7, None),
        (2, "red  green BLUE", 8, 0),
        (3, None, 9, 0),
        (4, "", 9, 0),
        (None, "no id", 9, 0),
    ]
    deduped_df = drop_near_duplicates(
        table(f"{DOCS_SCHEMA}, component_id int, record int", rows)
    )
    assert sorted(deduped_df.collect()) == [rows[0], rows[3]]


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []
