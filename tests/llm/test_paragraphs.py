"""Tests for paragraph and passage deduplication, checked against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.llm.paragraphs import DedupConfig, find_repeats, remove_repeats
from tests.llm.test_components import brute_force_components
from tests.support.plan_guard import get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"


def replace_words(text, *indices):
    """Return the text with the words at the given indices replaced by new ones."""
    return " ".join(
        f"new{i}" if i in indices else word for i, word in enumerate(text.split())
    )


def brute_force_deduplicate(rows):
    """Return each document's remaining words after comparing all paragraphs and all windows."""
    words_by_doc, removed, paragraphs, seen = {}, set(), {}, set()
    for doc_id, text in sorted(rows):
        words_by_doc[doc_id] = words = []
        for line in map(str.split, (text or "").split("\n")):
            if len(line) >= 50:
                shingles = {tuple(line[i : i + 5]) for i in range(len(line) - 4)}
                paragraphs[doc_id, len(words), len(line)] = shingles
            words += line
        for start in range(len(words) - 49):
            if tuple(words[start : start + 50]) in seen:
                removed |= {(doc_id, start + i) for i in range(50)}
            seen.add(tuple(words[start : start + 50]))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(paragraphs.items(), 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    for doc_id, start, count in brute_force_components(edges):
        removed |= {(doc_id, start + i) for i in range(count)}
    return {
        d: [w for i, w in enumerate(words) if (d, i) not in removed]
        for d, words in words_by_doc.items()
    }


def test_config_uses_fewest_lsh_bands_that_meet_recall():
    config = DedupConfig()
    band_miss_prob = 1 - 0.8**config.band_rows
    assert (
        1 - band_miss_prob**config.bands
        >= config.recall
        > 1 - band_miss_prob ** (config.bands - 1)
    )
    with pytest.raises(ValueError):
        DedupConfig(min_words=3)


def test_duplicate_heavy_corpus_with_small_tiles_matches_brute_force(scattered, prose):
    rng = random.Random(3)
    cluster_base = prose(90)
    chain_base = prose(60)
    passage = prose(51)
    long_line = prose(6000)
    texts = [
        *[
            replace_words(cluster_base, *rng.sample(range(90), rng.randint(0, 3)))
            for _ in range(60)
        ],
        # Adjacent paragraphs in this chain are near-duplicates, but the first and last are not.
        *[
            f"{prose(5)}\n{replace_words(chain_base, *range(9, stop, 11))}"
            for stop in (0, 10, 21, 32, 43)
        ],
        *[f"{prose(70)} {passage} {prose(70)}" for _ in range(20)],
        re.sub(r"((?:\S+ ){6}\S+) ", "\\1\n", passage),
        f"{prose(70)} {' '.join(passage.split()[:49])} {prose(70)}",
        long_line,
        "to and fro " * 18,
        replace_words(long_line, *range(0, 6000, 48)),
        *[prose(80) for _ in range(10)],
        "",
        None,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_repeats(
        scattered(DOCS_SCHEMA, rows), DedupConfig(tile_bytes=8000)
    ).collect()
    assert {
        row.doc_id: (row.text or "").split() for row in result
    } == brute_force_deduplicate(rows)
    assert all(row.text == dict(rows)[row.doc_id] for row in result if not row.spans)


def test_remove_repeats_keeps_first_occurrence_and_other_columns(table, prose):
    paragraph = prose(60)
    short_text = prose(49)
    prefix = prose(30)
    rows = [
        (1, f"Title\n{paragraph}\n", "a", 1),
        (2, f"Other\n{replace_words(paragraph, 30)}\n  End", "b", None),
        (3, f"{prefix} {paragraph.replace('ka', 'KA')} and left", None, 3),
        (4, paragraph, "d", 4),
        (5, f" {short_text} ", "e", 5),
        (5, f" {short_text} ", "e", 5),
        (6, short_text, "f", 6),
        (7, None, "g", 7),
        (None, paragraph, "h", 8),
    ]
    deduped_df = remove_repeats(
        table(f"{DOCS_SCHEMA}, spans string, `record.text` int", rows)
    )
    assert deduped_df.columns == ["doc_id", "text", "spans", "record.text"]
    assert sorted(deduped_df.collect()) == [
        rows[0],
        (2, "Other\nEnd", "b", None),
        (3, f"{prefix}\nand left", None, 3),
        *rows[5:8],
    ]


def test_document_joins_shuffle_only_spans(scattered, prose, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    paragraph = prose(90)
    result = find_repeats(
        scattered(DOCS_SCHEMA, [(1, paragraph), (2, replace_words(paragraph, 80))])
    )
    join_plans = [
        plan for plan in [*plans, get_physical_plan(result)] if "Join [doc_id" in plan
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in join_plans] == [1, 1, 1]
    assert result.sparkSession.catalog.listTables(pattern="tallyloom_*") == []


def test_handles_null_and_duplicate_ids_and_blank_texts(scattered, prose):
    paragraph = prose(60)
    rows = [
        (None, paragraph),
        (1, None),
        (1, paragraph),
        (2, "A"),
        (2, paragraph),
        (2, paragraph),
    ]
    rows += [(3, None), (4, ""), (5, " \n")]
    assert sorted(find_repeats(scattered(DOCS_SCHEMA, rows)).collect()) == [
        (1, [], paragraph),
        (2, [(0, len(paragraph.encode()))], ""),
        (3, [], None),
        (4, [], ""),
        (5, [], " \n"),
    ]


def test_empty_input_returns_no_rows(table):
    assert find_repeats(table(DOCS_SCHEMA, [])).collect() == []
