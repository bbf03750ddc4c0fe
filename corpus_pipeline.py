"""Pipeline that turns raw documents into token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last keep the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyloom.llm import bpe, jobs, mixing, paragraphs, quality, simhash
from tallyloom.llm.corpus import read_corpus_table, settle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set."""
    log_ratios = quality.fit_log_ratios(docs, jobs.trusted_documents(spark, sf_dir))
    return quality.filter_by_quality(docs, log_ratios)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping first occurrences, and recompute ``n_chars``."""
    return paragraphs.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet per-source targets, in curriculum order."""
    sizes = mixing.document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_schedules(sizes, jobs.CURRICULUM)
    )
    return mixing.sort_in_training_order(
        docs, mixing.schedule_documents(sizes, targets)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training position, token ids and round-trip decoding check."""
    numbered_df = mixing.with_sequence_numbers(docs)
    return bpe.encode(numbered_df, jobs.default_tokenizer(), round_trip=True).select(
        "doc_id",
        "reading_no",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip_ok"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir))
    return docs
