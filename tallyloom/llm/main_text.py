"""Main text extraction from web pages with a block-level sequence labeller.

A bidirectional LSTM classifies a page's text blocks in order, using the whole page as context
(Leonhardt et al. 2020, "Boilerplate Removal using a Neural Sequence Labeling Model"). It is
trained on a bounded sample and needs no manual labels. Extraction is one scan with no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from tallyloom.llm import lstm
from tallyloom.llm.batches import split_batches
from tallyloom.llm.corpus import hash_sample, text_or_empty
from tallyloom.llm.html_blocks import (
    ARTICLE,
    CLUTTER,
    Block,
    featurize_blocks,
    parse_blocks,
)
from tallyloom.llm.page_layouts import SyntheticPage

_MAX_WORD_LENGTH = 40
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit".split()


def fit_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 2**18,
    invented_pages: int = 1600,
    epochs: int = 5,
    seed: int = 0,
) -> lstm.Weights:
    """Train the labeller on about ``sample_size`` rows, sampled by a hash of ``page_id``.

    Pages larger than ``max_page_bytes`` are excluded. Sampled pages are labelled from their markup
    where it is explicit. Their words are also used to generate ``invented_pages`` synthetic pages
    with other layouts and known labels, so the labeller generalizes to sites unlike the sample and
    works even when the sample is empty.
    """
    sample = hash_sample(
        pages.filter(col("page_id").isNotNull()), col("page_id"), sample_size
    )
    sample = (
        sample.filter(octet_length("html") <= max_page_bytes).select("html").distinct()
    )
    sampled_rows = sample.orderBy(xxhash64("html")).limit(2 * sample_size).collect()
    return train_labeller(
        [row.html for row in sampled_rows], invented_pages, epochs, seed
    )


def train_labeller(
    htmls: Sequence[str], invented_pages: int, epochs: int, seed: int
) -> lstm.Weights:
    """Train on a small set of real pages plus synthetic pages generated from their words."""
    parsed = list(map(parse_blocks, htmls))
    labelled = [(blocks, labels_from_markup(blocks)) for blocks in parsed]

    rng = random.Random(seed)
    texts = [block.text for blocks in parsed for block in blocks]
    words = " ".join(rng.sample(texts, min(len(texts), 500))).split()
    words = [word for word in words if len(word) <= _MAX_WORD_LENGTH] or _FILLER_WORDS
    for _ in range(invented_pages):
        page = SyntheticPage(words, rng)
        blocks = parse_blocks(page.html)
        labelled.append((blocks, [block.text in page.article for block in blocks]))
    examples = [
        (featurize_blocks([page]), np.float32(labels))
        for page, labels in labelled
        if page
    ]
    return lstm.train(examples, epochs, seed=seed)


def labels_from_markup(blocks: Sequence[Block]) -> list[float]:
    """Label blocks 1 inside an article, 0 if marked as boilerplate or outside it, else NaN."""
    in_article = [block.path & (ARTICLE | CLUTTER) == ARTICLE for block in blocks]
    if any(in_article):
        return list(map(float, in_article))
    return [0.0 if block.path & CLUTTER else np.nan for block in blocks]


def extract_main_text(pages: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Add a ``text`` column with the article blocks of each row's ``html``, one per line.

    The text is empty if the page is null, is empty or has no article. Each page is processed in
    full and independently, regardless of its id. An existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"html": html})], "html")
        texts = [
            text
            for batch in batches
            for text in extract_texts_from_html(batch["html"].to_pylist(), labeller)
        ]
        return pa.array(texts, pa.string())

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each use of its result.
    return pages.withColumn(
        "text", main_text.asNondeterministic()(text_or_empty("html"))
    )


def extract_texts_from_html(htmls: Sequence[str], labeller: lstm.Weights) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = list(map(parse_blocks, htmls))
    predictions = iter(
        lstm.predict_logits(labeller, featurize_blocks(pages), list(map(len, pages)))
        > 0
    )
    return [
        "\n".join(
            block.text
            for block, is_content in zip(page, islice(predictions, len(page)))
            if is_content
        )
        for page in pages
    ]
