"""Quality filtering by a likelihood ratio over hashed n-grams, using only built-in Spark functions.

Two multinomials over hashed unigrams and bigrams are fitted in one scan: one from trusted
documents and one from the whole corpus. A document's score is its mean log-likelihood ratio per
n-gram (Xie et al. 2023, "Data Selection for Language Models via Importance Resampling"). Scoring
takes a second scan. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import (
    WORD_PATTERN,
    expand_struct,
    let,
    extract_matches,
    columns_except,
    text_or_empty,
)
from tallyloom.operators.joins import cross_join_summary
from tallyloom.workspace import materialize

# Match alphanumeric runs and runs of other non-space characters, so markup gets its own tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Store ratios as fixed-point integers (millionths) so scores do not depend on summation order.
_RATIO_UNIT = 1e-6
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = ("base_failed", "kept", "score")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_score`` is in nats per n-gram. The default is negative because a typical document scores
    about 0 when the whole corpus is as good as the trusted subset.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float = -0.2


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**14,
    max_trusted: int = 100_000,
    prior: float = 4.0,
) -> list[int]:
    """Return the log ratio of target to raw probability for each n-gram bucket, in millionths.

    The raw counts cover every row of ``docs``. The target counts cover the rows whose ``doc_id``
    is in ``trusted``, limited to the ``max_trusted`` ids with the smallest hashes. The target is
    smoothed towards the corpus with ``prior`` pseudo-counts per bucket, so sparse buckets have
    ratios near 0. All ratios are 0 if there are no trusted documents.
    """
    trusted_sample = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", lit(True))
    )
    counts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(trusted_sample), "doc_id", "left")
        .select(
            "trusted", explode(ngram_buckets(text_or_empty(), buckets)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    )
    totals = counts.agg(
        F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target")
    )
    raw_prob = col("raw") / col("all_raw")
    target_prob = (col("target") + prior * buckets * raw_prob) / (
        col("all_target") + prior * buckets
    )
    log_ratio = F.round(log(target_prob / raw_prob) / _RATIO_UNIT).cast("int")
    log_ratios = dict(
        cross_join_summary(counts, totals).select("bucket", log_ratio).collect()
    )
    return [log_ratios.get(bucket, 0) for bucket in range(buckets)]


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Hash a text's unigrams and bigrams into buckets, padding the last bigram with an empty token."""

    def hash_ngrams(tokens: Column) -> Column:
        def hash_bigram(token: Column, index: Column) -> Column:
            return pmod(
                F.hash(token, coalesce(get(tokens, index + 1), lit(""))), buckets
            )

        unigrams = transform(tokens, lambda token: pmod(F.hash(token), buckets))
        return concat(unigrams, transform(tokens, hash_bigram))

    return let(extract_matches(text, TOKEN_PATTERN), hash_ngrams)


def score_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, a ``score`` and a ``kept`` flag to every row.

    - ``n_words``, ``word_chars``: the number of words, and of code points in those words.
    - ``n_symbols``: the number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``base_failed``: true if there are too few words or too many repeat. Such rows are not kept.

    Null text is treated as empty: its metrics and score are 0 and it fails. Rows are scored
    independently, regardless of id. Input columns with the same names as the new ones are replaced.
    """
    text = text_or_empty()

    def apply_rules(metrics: Column) -> Column:
        failed = _fails_base_rules(metrics["n_words"], metrics["n_repeat_words"], rules)
        return struct(
            *[metrics[name].alias(name) for name in _METRIC_COLUMNS],
            failed.alias("base_failed"),
            (~failed & (metrics["score"] >= rules.min_score)).alias("kept"),
            metrics["score"].alias("score"),
        )

    def compute_metrics(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        )
        return struct(
            *[
                count.cast("bigint").alias(name)
                for name, count in zip(_METRIC_COLUMNS, counts)
            ],
            _importance_score(text, log_ratios).alias("score"),
        )

    result = let(let(extract_matches(text), compute_metrics), apply_rules)
    return docs.select(
        *columns_except(docs, _METRIC_COLUMNS + _RESULT_COLUMNS), expand_struct(result)
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` would mark as ``kept``, unchanged."""
    text = text_or_empty()
    failed = let(
        extract_matches(text),
        lambda words: _fails_base_rules(
            size(words), _count_repeated_words(words), rules
        ),
    )
    return docs.filter(
        ~failed & (_importance_score(text, log_ratios) >= rules.min_score)
    )


def _fails_base_rules(
    n_words: Column, n_repeated: Column, rules: QualityRules
) -> Column:
    n_words = n_words.cast("bigint")
    n_repeated = n_repeated.cast("bigint")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )


def _importance_score(text: Column, log_ratios: list[int]) -> Column:
    # Use one string literal, which Spark constant-folds into an array, to keep the plan small.
    ratios = split(lit(",".join(map(str, log_ratios))), ",").cast("array<bigint>")

    def mean_log_ratio(buckets: Column) -> Column:
        total = aggregate(
            buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + ratios[bucket]
        )
        return total * _RATIO_UNIT / greatest(size(buckets), lit(1))

    return let(ngram_buckets(text, len(log_ratios)), mean_log_ratio)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, finding the repeats by sorting.

    Integers sort much faster than strings, so each trigram is first packed into a bigint with its
    hash in the high bits and its start in the low bits. Only trigrams that share a hash are then
    compared by text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(start)).cast("bigint"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("text"), start.alias("start")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _filter_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    repeats = _filter_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered = transform(
        repeats, lambda trigram: array(*[trigram["start"] + i for i in range(3)])
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
