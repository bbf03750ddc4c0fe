"""Tests for license scanning on handwritten texts and the containment join against brute force."""

from __future__ import annotations

import random

import pytest

from tallyloom.llm.licenses import containment_join, scan_licenses

DOCS_SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_containment_join_matches_brute_force(table, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_tokens(max_size):
        return sorted(
            set(rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(0, max_size)))
        )

    blocks = [(block_id, sample_tokens(40)) for block_id in range(200)]
    templates = [(sample_tokens(12), f"t{i}") for i in range(25)]
    expected = [
        (block_id, label, overlap / len(template))
        for block_id, tokens in blocks
        for template, label in templates
        if template
        and 10 * (overlap := len(set(tokens) & set(template))) >= tenths * len(template)
    ]
    result = containment_join(
        table("id int, tokens array<string>", blocks), templates, tenths / 10
    )
    assert expected and sorted(result.collect()) == sorted(expected)


def test_counts_phrases_and_labels_reworded_notices(table, prose):
    reworded = """Permission is hereby given, free of charge, to any person obtaining
        a copy of this software and associated documentation files"""
    texts = [
        "Under the MIT-License; CC BY-NC 4.0, under\nthe mit license",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "under the mit licenses, or cc by ncé",
        f"{prose(55)} {reworded} {prose(20_000)}",
        "",
        None,
    ]
    rows = sorted(scan_licenses(table(DOCS_SCHEMA, enumerate(texts))).collect())
    assert [row[1:8] for row in rows] == [
        (13, 3, 0, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (11, 1, 3, 3, "apache-2", "all-rights-reserved,apache-2", 1.0),
        (8, 0, None, None, "", "", 0.0),
        (20_075, 0, None, None, "", "mit", 18 / 19),
        (0, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]
    assert rows[3].notices == [(32, "mit", 18 / 19)]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(table):
    rows = [*[(1, "cc by nc", 0, 0)] * 2, (1, "none", 0, 0), (None, "CC BY-SA", 0, 0)]
    result = scan_licenses(table(f"{DOCS_SCHEMA}, row int, labels int", rows)).select(
        "labels", "doc_id"
    )
    assert sorted(result.collect()) == [
        ("", 1),
        *[("cc-by-nc", 1)] * 2,
        ("cc-by-sa", None),
    ]


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table(DOCS_SCHEMA, [])).collect() == []
