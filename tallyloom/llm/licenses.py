"""License detection with an exact set-similarity join, using only built-in Spark functions.

Texts are split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words, in any order. Tokens are sorted by corpus frequency, and
prefix, length and positional filters (Xiao et al. 2008, "Efficient Similarity Joins for Near
Duplicate Detection") prune the candidate pairs without false negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallyloom.functions.columns import all_of
from tallyloom.llm.corpus import (
    expand_struct,
    let,
    extract_matches,
    settle,
    text_or_empty,
)
from tallyloom.sources.tables import create_literal_table

# Applied after lowercasing. Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that unambiguously identify a license on an exact match, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard text of common license notices, mapped to their labels.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Licensed under the Apache License": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "All rights reserved": "all-rights-reserved",
}

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_SCHEMA = (
    "label string, wanted array<string>, needed int, token string, wanted_place int"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.85,
    notice_words: int = 32,
) -> DataFrame:
    """Detect license notices in each row's ``text``.

    ``phrases`` and ``templates`` map text to labels, and phrases are also used as templates.
    Blocks are ``2 * notice_words`` words long and overlap by half, so any span of
    ``notice_words`` words fits within one block. The output columns are:

    - ``doc_id`` and ``n_words``.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of exact phrase
      matches, the zero-based start positions of the first and last match, and their labels.
    - ``labels``, ``score``: the phrase and template labels combined, and the maximum containment.
    - ``notices``: every match as ``block_start``, ``label`` and ``containment``.

    Labels are deduplicated, sorted and comma-separated. If nothing matches, as with null or empty
    text, labels are empty, positions are null and the score is 0. Each input row produces one
    output row, even if its id is null or duplicated. Other input columns are ignored.
    """
    tokenized_templates = [
        (tokenize_wording(text), label)
        for text, label in [*phrases.items(), *templates.items()]
    ]
    vocabulary = sorted(
        {token for tokens, _ in tokenized_templates for token in tokens}
    )

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _build_token_blocks(words, vocabulary, notice_words).alias("blocks"),
        )

    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    scanned = settle(
        docs.select(
            "doc_id",
            expand_struct(
                let(extract_matches(lowercase_text, WORD_PATTERN), scan_words)
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    notice = struct("block_start", "label", "containment")
    notices = (
        containment_join(
            scanned.select("row", inline("blocks")), tokenized_templates, threshold
        )
        .groupBy("row")
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )
    return (
        scanned.join(notices, "row", "left")
        .withColumn("notices", coalesce("notices", array()))
        .select(
            "doc_id",
            "n_words",
            size("places").cast("bigint").alias("n_base"),
            array_min("places.start").alias("first_word"),
            array_max("places.start").alias("last_word"),
            _join_distinct_labels(col("places.label")).alias("base_labels"),
            _join_distinct_labels(concat("places.label", "notices.label")).alias(
                "labels"
            ),
            coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
            "notices",
        )
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[Sequence[str], str]], threshold: float
) -> DataFrame:
    """Join each block to the templates that have at least ``threshold`` of their tokens in it.

    ``blocks`` has an array of distinct ``tokens``, and each template is a ``(tokens, label)`` pair.
    Returns the other columns of ``blocks`` plus ``label`` and ``containment``. Only template token
    counts are collected and only the prefix index is broadcast, so the blocks are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = sorted({token for tokens, _ in templates for token in tokens})
    block_tokens = blocks.select(explode("tokens").alias("token"))
    token_counts = dict(
        block_tokens.filter(col("token").isin(vocabulary))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: token_counts.get(token, 0)
    )

    index_rows = []
    for tokens, label in templates:
        template_tokens = [token for token in tokens_by_frequency if token in tokens]
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_tokens))
        prefix = template_tokens[: len(template_tokens) - required_overlap + 1]
        index_rows += [
            (label, template_tokens, required_overlap, token, pos)
            for pos, token in enumerate(prefix)
        ]
    prefix_index = create_literal_table(blocks.sparkSession, index_rows, _INDEX_SCHEMA)
    min_overlap = min(
        (required_overlap for _, _, required_overlap, _, _ in index_rows), default=1
    )

    sorted_tokens = array_intersect(_string_array(tokens_by_frequency), "tokens").alias(
        "held"
    )
    num_tokens = size("held")
    probes = (
        blocks.select(struct("*").alias("block"), expand_struct(struct(sorted_tokens)))
        .filter(num_tokens >= min_overlap)
        .select(
            "*",
            posexplode(F.slice("held", 1, num_tokens - min_overlap + 1)).alias(
                "place", "token"
            ),
        )
    )
    max_overlap = least(num_tokens - col("place"), size("wanted") - col("wanted_place"))
    shared_tokens = array_intersect("wanted", "held")
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter((num_tokens >= col("needed")) & (max_overlap >= col("needed")))
        # A pair can join on several tokens, so deduplicate by keeping only the rarest.
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (get(shared_tokens, 0) == col("token"))
        )
        .select(
            "block.*",
            "label",
            (size(shared_tokens) / size("wanted")).alias("containment"),
        )
        .drop("tokens")
    )


def tokenize_wording(text: str) -> list[str]:
    """Tokenize a phrase or template using the same rules as for document text."""
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _build_token_blocks(
    words: Column, vocabulary: Sequence[str], stride: int
) -> Column:
    """Build overlapping blocks of vocabulary tokens only, since other words cannot affect containment."""

    def build_block(start: Column) -> Column:
        # Spark's ``slice`` would copy the entire word array for every block.
        block_words = transform(
            sequence(start, start + 2 * stride - 1), lambda i: get(words, i)
        )
        tokens = array_intersect(_string_array(vocabulary), block_words)
        return struct(start.cast("bigint").alias("block_start"), tokens.alias("tokens"))

    last_start = greatest(size(words) - stride - 1, lit(0))
    return transform(sequence(lit(0), last_start, lit(stride)), build_block)


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    no_matches = array().cast("array<struct<start: bigint, label: string>>")

    def find_matches(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return all_of(
                get(words, start + i) == word for i, word in enumerate(phrase)
            )

        def build_match(start: Column) -> Column:
            return struct(
                start.cast("bigint").alias("start"), lit(label).alias("label")
            )

        starts = F.filter(sequence(lit(0), size(words) - 1), matches_at)
        has_all_words = all_of(array_contains(words, word) for word in phrase)
        return when(has_all_words, transform(starts, build_match)).otherwise(no_matches)

    return concat(
        no_matches,
        *[
            find_matches(tokenize_wording(text), label)
            for text, label in phrases.items()
        ],
    )


def _string_array(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
