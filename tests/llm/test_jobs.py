"""End-to-end tests for the jobs and the corpus pipeline."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tallyloom.llm import jobs, sql
from tallyloom.llm.corpus import settle
from tallyloom.llm.simhash import compute_fingerprint
from tests.llm import test_exact_repeats
from tests.support.compare import assert_matches_sql
from tests.support.plan_guard import install_plan_guard

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return dict(documents.select("doc_id", "text").collect())


@pytest.fixture
def corpus(table, tmp_path):
    """Return a function that writes documents and labels as Parquet and returns the directory."""

    def write_corpus(documents, labels):
        table(DOCUMENTS_SCHEMA, documents).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_corpus


def test_nearest_embeddings_match_reference_sql(spark, folder):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, folder), sql.NEAREST_EMBEDDINGS, folder
    )


def test_license_and_quality_plans_have_no_python_udfs(
    spark, folder, texts, monkeypatch
):
    install_plan_guard(monkeypatch)
    phrases_df = jobs.license_report(spark, folder).drop("labels", "score", "notices")
    assert_matches_sql(phrases_df, sql.LICENSE_PHRASE_PLACES, folder)
    assert len(jobs.quality_report(spark, folder).collect()) == len(texts)


def test_exact_repeat_report_matches_brute_force(spark, folder, texts):
    expected = test_exact_repeats.brute_force_remove_repeats(texts.items(), 100)
    assert sorted(jobs.exact_repeat_report(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    ]


def test_fingerprints_are_reported_as_16_hex_digits(spark, folder, texts):
    actual = dict(
        jobs.near_duplicate_report(spark, folder).drop("component_id").collect()
    )
    assert actual == {
        i: f"{compute_fingerprint(text.encode()) % 2**64:016x}"
        for i, text in texts.items()
    }


def test_token_report_round_trips_every_text(spark, folder, texts):
    actual = dict(
        jobs.token_report(spark, folder).select("doc_id", "decoded_sha256").collect()
    )
    assert actual == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()
    }


def test_mixture_report_allocates_full_word_budget(spark, folder, texts):
    report = jobs.mixture_report(spark, folder).toPandas()
    by_source = report.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert len(report) == len(texts) and (report.taken <= 3 * report["size"]).all()
    assert by_source.target.sum() == pytest.approx(report["size"].sum())
    assert (abs(by_source.taken - by_source.target) <= by_source["size"] / 2).all()


def test_pipeline_applies_every_stage(spark, corpus, prose):
    long_text, passage = prose(900), prose(55)
    texts = {doc_id: prose(400) for doc_id in range(60)} | {
        60: long_text,
        61: f"{long_text} end",
        62: f"{prose(80)} {passage} {prose(80)}",
        63: f"{prose(80)} {passage} {prose(80)}",
        # Deliberately low-quality documents.
        64: prose(9000).replace(" ", " ### "),
        65: "buy now " * 100,
        66: None,
    }
    documents = [
        (i, text, None, ["a", "b", None][i % 3], None) for i, text in texts.items()
    ]
    data_dir = corpus(
        [*documents, documents[0]], [(doc_id, 1, None) for doc_id in range(40)]
    )

    docs, outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, run_stage in corpus_pipeline.STAGES[:3]:
        input_dtypes, docs = docs.dtypes, settle(run_stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        outputs.append({row.doc_id: row.text for row in docs.collect()})
    assert [set(a) - set(b) for a, b in pairwise([texts, *outputs])] == [
        {64, 65, 66},
        {61},
        set(),
    ]
    assert [i for i, text in outputs[2].items() if text != texts[i]] == [63]
    assert outputs[2][63] == texts[63].replace(f" {passage} ", "\n")

    samples = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.reading_no
    )
    assert [row.reading_no for row in samples] == list(range(len(samples)))
    assert all(row.round_trip_ok and row.doc_id in outputs[2] for row in samples)
    early, late = (
        Counter(row.source for row in half) for half in (samples[:30], samples[30:])
    )
    assert early["a"] > late["a"] and early[None] < late[None]


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).collect() == []
