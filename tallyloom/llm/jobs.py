"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2, size, zeroifnull

from tallyloom.llm import (
    bpe,
    exact_repeats,
    licenses,
    main_text,
    mixing,
    paragraphs,
    quality,
    search,
    simhash,
)
from tallyloom.llm.corpus import read_corpus_table
from tallyloom.llm.spans import count_covered_bytes
from tallyloom.operators.joins import lookup_join

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Source weights at the start, middle and end of training, with means of 1, 2 and 3. Over time,
# weight shifts from the lowest-weighted sources to the highest-weighted ones.
CURRICULUM = ((1.75, 1.0, 0.25), (2.0, 2.0, 2.0), (2.25, 3.0, 3.75))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices found in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, similarity to trusted text and keep/drop decision."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = quality.fit_log_ratios(docs, trusted_documents(spark, data_dir))
    return quality.score_quality(docs, log_ratios).drop("text")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def token_report(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, default_tokenizer(rank_file), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_tokenizer(rank_file: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer from ``rank_file``, by default the multilingual one in ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def mixture_report(
    spark: SparkSession,
    data_dir: str,
    curriculum: Sequence[Sequence[float]] = CURRICULUM,
) -> DataFrame:
    """Report each document's sampled word count and first position in the training mix."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_schedules(sizes, curriculum)
    )
    scheduled_docs = mixing.with_word_offsets(mixing.schedule_documents(sizes, targets))
    usage_by_doc = scheduled_docs.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.min("word_offset").alias("first_word_offset"),
    )
    return lookup_join(
        sizes.join(usage_by_doc, "doc_id", "left"), targets, ["source"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        "first_position",
        "first_word_offset",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.exact_top_k(vectors, vectors.filter(col("vec_id") % query_step == 0))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, and report each document's text and removed spans."""
    return paragraphs.find_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (size("spans") > 0).alias("has_repeats"),
        count_covered_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        "spans",
        "text",
    )


def exact_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, and a checksum of the rest."""
    deduplicated_docs = exact_repeats.remove_exact_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_bytes",
        count_covered_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each stored web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_labeller(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
