"""Data mixing with source weights that vary over the course of training.

A source's schedule lists its weights at evenly spaced points from the start of training to the
end, with linear interpolation between them. The total area under the schedule determines how many
words the source contributes, and the cumulative area how many are due by a given point. Inverting
that cumulative curve gives each document a position, and a range sort by position gives the
training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import total
from tallyloom.llm.corpus import (
    WORD_PATTERN,
    pack_records,
    let,
    deduplicate_by_id,
    columns_except,
    settle,
    text_or_empty,
)
from tallyloom.operators.joins import lookup_join, null_safe_join
from tallyloom.operators.ranking import add_cumulative_weights, add_row_numbers
from tallyloom.workspace import materialize

TRAINING_ORDER = ("position", "doc_id", "epoch")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return settle(
        _deduplicate_documents(docs).select("doc_id", "source", size.alias("size"))
    )


def assign_schedules(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with null last."""
    sources = sizes.select("source").distinct()
    schedule_array = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    numbered = add_row_numbers(sources, [col("source").asc_nulls_last()])
    return numbered.select("source", schedule_array[schedule_index].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Return each source's ``source_size``, ``target`` word count and ``schedule``.

    ``schedules`` has one row per ``source``, including null, with an array of two or more weights.
    A total of ``budget`` times the corpus word count is allocated in proportion to the sources'
    mean weights. Each target is capped at ``max_epochs`` times the source's size, and the excess
    is redistributed to the other sources by weight. A source with no schedule or no words gets a
    target of 0.
    """
    schedule = coalesce(col("schedule").cast("array<double>"), lit([0.0, 0.0]))
    is_valid = (F.size(schedule) > 1) & forall(
        schedule, lambda w: (w >= 0) & (w < float("inf"))
    )
    validation_error = raise_error(
        "a schedule needs two or more finite weights, none below 0"
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(
            totals, schedules.select("source", "schedule"), ["source"], "left"
        )
        .withColumn("schedule", when(is_valid, schedule).otherwise(validation_error))
        .withColumn(
            "weight",
            array_max(_cumulative_areas(col("schedule"))) / (F.size("schedule") - 1),
        )
    )
    max_words = col("source_size") * float(max_epochs)
    target = least(
        col("weight") * _solve_words_per_weight(sources, max_words, budget), max_words
    )
    return sources.select("source", "source_size", target.alias("target"), "schedule")


def schedule_documents(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per document and epoch: ``doc_id``, ``size``, ``epoch`` and ``position``.

    Each source is cycled through in a seeded order, with epochs numbered from 0. A document is
    included while its midpoint falls within the target, so documents are never split and a source
    misses its target by at most half a document. ``position``, between 0 and 1, is the point in
    training at which that midpoint is due. Documents with no words are skipped. A source of any
    size is distributed across many tasks.
    """
    shuffled = sizes.filter(col("size") > 0).withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    with_offsets = add_cumulative_weights(
        shuffled, ["source"], ["draw", "doc_id"], "size"
    )
    targets_with_areas = targets.withColumn("areas", _cumulative_areas(col("schedule")))

    midpoint = col("below") + col("size") / 2
    num_epochs = ceil((col("target") - midpoint) / col("source_size")).cast("int")
    target_fraction = (col("epoch") * col("source_size") + midpoint) / col("target")
    return (
        lookup_join(with_offsets, targets_with_areas, ["source"])
        .filter(midpoint < col("target"))
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .select(
            "doc_id",
            "size",
            "epoch",
            _schedule_position(target_fraction).alias("position"),
        )
    )


def with_word_offsets(scheduled: DataFrame) -> DataFrame:
    """Range-sort the scheduled rows and add ``word_offset``, the number of preceding words."""
    with_offsets = add_cumulative_weights(
        scheduled, order=TRAINING_ORDER, weight="size"
    )
    return with_offsets.select(*scheduled.columns, col("below").alias("word_offset"))


def sort_in_training_order(docs: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Return one unchanged document per scheduled row, range-sorted so output files are ordered."""
    joined = pack_records(_deduplicate_documents(docs)).join(scheduled, "doc_id")
    ordered = joined.repartitionByRange(*TRAINING_ORDER).sortWithinPartitions(
        *TRAINING_ORDER
    )
    return ordered.select("record.*")


def with_sequence_numbers(docs: DataFrame) -> DataFrame:
    """Add a 0-based ``reading_no`` to ``sort_in_training_order`` output read back from files.

    Spark reads files in arbitrary order, so downstream results need this number to restore the
    training order. It is derived from each row's file and row index. It does not depend on task
    splits, which change as executors are added or removed. Rows that are not from Parquet files
    are numbered in their current order, and an existing ``reading_no`` column is replaced.
    """
    try:
        rows = _with_file_positions(docs)
    except AnalysisException:
        rows = _with_file_positions(settle(docs))
    # Sort by part number, since by file name part 100000 would come before part 99999.
    part_number = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    files = (
        rows.groupBy("file")
        .agg((F.max("row") + 1).alias("n"))
        .withColumn("part", part_number)
    )
    file_offsets = add_cumulative_weights(
        files, order=["part", "file"], weight="n"
    ).select("file", "below")
    sequence_number = (col("below") + col("row")).alias("reading_no")
    return lookup_join(rows, file_offsets, ["file"]).select("record.*", sequence_number)


def _with_file_positions(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        struct(*columns_except(docs, ["reading_no"])).alias("record"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, prefer=("text", "source"))


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Increase the words per unit of weight until no more sources hit their cap (water-filling)."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        corpus_size, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            _deterministic_sum(when(is_capped, max_words)),
            _deterministic_sum(when(~is_capped, col("weight"))),
        ).first()
        updated = (
            (budget * corpus_size - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            return words_per_weight
        words_per_weight = updated


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and reproducible across runs."""
    return total(value.cast("decimal(38, 18)")).cast("double")


def _cumulative_areas(schedule: Column) -> Column:
    """Return the cumulative area under the schedule at each point, using unit-width trapezoids."""

    def append_area(areas: Column, step: Column) -> Column:
        return array_append(
            areas, areas[step] + (schedule[step] + schedule[step + 1]) / 2
        )

    return aggregate(sequence(lit(0), F.size(schedule) - 2), lit([0.0]), append_area)


def _schedule_position(target_fraction: Column) -> Column:
    """Return the position at which a source reaches the given fraction of its target.

    Finds the schedule step that contains it, then solves a quadratic within that step.
    """
    schedule = col("schedule")
    areas = col("areas")
    target_area = least(target_fraction, lit(1.0)) * array_max(areas)

    def solve_within_step(step: Column) -> Column:
        remaining_area = target_area - areas[step]
        weight = schedule[step]
        discriminant = (
            weight * weight + 2 * (schedule[step + 1] - weight) * remaining_area
        )
        step_fraction = (
            2 * remaining_area / (weight + sqrt(greatest(discriminant, lit(0.0))))
        )
        return (step + step_fraction) / (F.size(schedule) - 1)

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_within_step
    )
