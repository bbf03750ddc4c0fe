"""Tests for quality metrics against brute force and likelihood ratios against held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.llm import quality

DOCS_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i for start, t in enumerate(trigrams) if counts[t] > 1 for i in range(3)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_brute_force(table, prose):
    rng, passage = random.Random(0), prose(25)
    fragments = ["a", "b", "é😀", "<#>", "\n", "\r\n", " ", " ", "\t", "\xa0", "\x85"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(40)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        prose(49),
        prose(50),
        prose(30_000),
        "go on " * 9000,
    ]
    texts += [f"{passage} {prose(count)} {passage}" for count in (49, 50)]
    scored = sorted(
        quality.score_quality(table(DOCS_SCHEMA, enumerate(texts)), [0]).collect()
    )
    assert [row[2:8] for row in scored] == [
        brute_force_quality_metrics(text or "") for text in texts
    ]
    assert all(row.kept != row.base_failed for row in scored)


def test_score_is_mean_log_ratio_of_target_to_raw_multinomial(table):
    docs = table(DOCS_SCHEMA, [(1, "a b a"), (2, "b ## c"), (None, "c"), (4, None)])
    rows = docs.select("doc_id", quality.ngram_buckets(col("text"), 8)).collect()
    buckets_by_doc = {doc_id: buckets or [] for doc_id, buckets in rows}
    raw = Counter(sum(buckets_by_doc.values(), []))
    target = Counter(buckets_by_doc[1])
    assert (raw.total(), target.total()) == (14, 6)

    def log_ratio(bucket):
        return math.log(
            (target[bucket] + 8 * raw[bucket] / 14) / (6 + 8) / (raw[bucket] / 14)
        )

    trusted_ids = table("doc_id bigint", [(1,), (1,), (None,), (99,)])
    log_ratios = quality.fit_log_ratios(docs, trusted_ids, buckets=8, prior=1)
    scores = dict(
        quality.score_quality(docs, log_ratios).select("doc_id", "score").collect()
    )
    expected = {
        doc: sum(map(log_ratio, buckets)) / max(len(buckets), 1)
        for doc, buckets in buckets_by_doc.items()
    }
    assert scores == pytest.approx(expected, abs=1e-6)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    log_ratios = quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = (
        quality.score_quality(held_out, log_ratios).filter("NOT base_failed").collect()
    )
    assert {row.quality for row in rows} == {0, 1}
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)
    filtered = quality.filter_by_quality(held_out, log_ratios).collect()
    assert {row.doc_id for row in filtered} == {row.doc_id for row in rows if row.kept}


def test_falls_back_to_base_rules_without_trusted_documents(table, prose):
    valid_row = (None, prose(60), "mine")
    docs = table(
        f"{DOCS_SCHEMA}, Kept string", [valid_row, valid_row, (2, "short", None)]
    )
    log_ratios = quality.fit_log_ratios(docs, table("doc_id bigint", []), buckets=64)
    assert log_ratios == [0] * 64
    assert quality.filter_by_quality(docs, log_ratios).collect() == [
        valid_row,
        valid_row,
    ]
    scored = quality.score_quality(docs, log_ratios).collect()
    assert [row.kept for row in scored] == [True, True, False]


def test_empty_input_returns_no_rows(table):
    docs = table(DOCS_SCHEMA, [])
    assert (
        quality.score_quality(docs, quality.fit_log_ratios(docs, docs)).collect() == []
    )
