"""Tests for mixing data sources according to a curriculum schedule."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from tallyloom.llm import mixing

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def test_redistributes_shortfall_from_small_sources(table):
    sizes = table(
        SIZES_SCHEMA,
        [(1, "B", 845), (2, "a", 95), (3, "é", 10), (4, "ü", 0), (5, None, 50)],
    )
    schedules = mixing.assign_schedules(sizes, [(1, 1), (4, 0), (3, 3)])
    targets = dict(
        mixing.compute_source_targets(sizes, schedules)
        .select("source", "target")
        .collect()
    )
    # "a" covers its initial target and hits its cap only after absorbing the others' shortfall.
    assert targets == {"B": 535.0, "a": 285.0, "é": 30.0, "ü": 0.0, None: 150.0}


def test_rejects_negative_weight(table):
    with pytest.raises(Exception, match="none below 0"):
        mixing.compute_source_targets(
            table(SIZES_SCHEMA, [(1, "a", 5)]),
            table(SCHEDULES_SCHEMA, [("a", [1, -1])]),
        )


def test_positions_follow_inverse_cdf_of_each_schedule(table):
    sizes = table(
        SIZES_SCHEMA, [(i, ["flat", "rising", "late"][i % 3], 10) for i in range(12)]
    )
    schedules = [("flat", [1, 1]), ("rising", [0, 2]), ("late", [0, 0, 4])]
    targets = mixing.compute_source_targets(sizes, table(SCHEDULES_SCHEMA, schedules))
    samples = mixing.schedule_documents(sizes, targets).collect()
    quantiles = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    inverse_cdfs = [float, math.sqrt, lambda q: (1 + math.sqrt(q)) / 2]
    for source_index, inverse_cdf in enumerate(inverse_cdfs):
        positions = sorted(
            row.position for row in samples if row.doc_id % 3 == source_index
        )
        assert positions == pytest.approx(list(map(inverse_cdf, quantiles)))


def test_sources_approximate_targets_regardless_of_partitioning(table, scattered):
    rng = random.Random(0)
    sources = rng.choices(["hot", "mid", "rare"], [70, 25, 5], k=400)
    rows = [(i, source, rng.choice([0, 5, 5, 40])) for i, source in enumerate(sources)]

    def run_mixing(sizes):
        targets = mixing.compute_source_targets(
            sizes, mixing.assign_schedules(sizes, [(2, 0), (1, 3)])
        )
        samples = mixing.with_word_offsets(
            mixing.schedule_documents(sizes, targets)
        ).collect()
        return targets.collect(), sorted(samples, key=lambda row: row.word_offset)

    targets, samples = run_mixing(table(SIZES_SCHEMA, rows))
    assert run_mixing(scattered(SIZES_SCHEMA, rows[::-1]))[1] == samples
    for source, _, target, _ in targets:
        assert (
            abs(sum(r.size for r in samples if sources[r.doc_id] == source) - target)
            <= 40 / 2
        )
    assert max(Counter(row.doc_id for row in samples).values()) == 3
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert [r.word_offset + r.size for r in samples] == list(
        accumulate(r.size for r in samples)
    )


def test_returns_documents_unchanged_in_training_order(table):
    rows = [
        (1, "one two three four five six", "early", 0),
        (2, "word\tword", None, 1),
        (2, "word\tword", None, 1),
        (3, None, None, 2),
        (4, "x " * 30_000, "unplanned", 3),
        (None, "no id", "early", 4),
    ]
    docs = table("doc_id bigint, text string, source string, position int", rows)
    sizes = mixing.document_sizes(docs)
    assert dict(sizes.select("doc_id", "size").collect()) == {
        1: 6,
        2: 2,
        3: 0,
        4: 30_000,
    }
    schedules = table(SCHEDULES_SCHEMA, [("early", [1, 0, 0]), (None, [0, 0, 1])])
    samples = mixing.schedule_documents(
        sizes, mixing.compute_source_targets(sizes, schedules, max_epochs=2)
    )
    assert (
        mixing.sort_in_training_order(docs, samples).collect()
        == [rows[0]] * 2 + [rows[1]] * 2
    )


def test_sequence_numbers_follow_write_order(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    docs = spark.range(0, 40, 1, 4).selectExpr(
        "id", "sequence(0, id * 99) row", "0 reading_no"
    )
    docs.write.parquet(f"{tmp_path}/docs")
    for df in (spark.read.parquet(f"{tmp_path}/docs"), docs):
        numbered_df = mixing.with_sequence_numbers(df).select("id", "reading_no")
        assert sorted(numbered_df.collect()) == [(i, i) for i in range(40)]


def test_empty_input_returns_no_rows(table):
    sizes = table(SIZES_SCHEMA, [])
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_schedules(sizes, [(1, 1)])
    )
    assert (
        mixing.with_word_offsets(mixing.schedule_documents(sizes, targets)).collect()
        == []
    )
