"""Audience preference and topic reach reports for the feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    to_date,
    unix_seconds,
    when,
)

from tallyloom.functions.columns import in_range, map_values
from tallyloom.functions.temporal import WEEKDAYS, from_epoch, weekday_name
from tallyloom.operators import profiling
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.profiling import (
    COPIES_COL,
    deduplicate_with_counts,
    build_quality_report,
)
from tallyloom.operators.ranking import add_row_numbers, get_top_k
from tallyloom.operators.reshaping import compute_crosstab
from tallyloom.operators.sketches import estimate_distinct_users, build_user_sketches
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.store import VersionedTable
from tallyloom.sources.tables import read_table
from tallyloom.workspace import create_scratch_dir, materialize, stage_to_parquet


class TimeSlot(NamedTuple):
    """A time range on a given weekday, with exclusive bounds compared in whole seconds."""

    weekday: str
    after: time
    before: time

    def holds(self, timestamp: Column) -> Column:
        """Return a boolean column that is true when ``timestamp`` falls within the slot."""
        start_second, end_second = (
            t.hour * 3600 + t.minute * 60 + t.second for t in self[1:]
        )
        second_of_day = pmod(unix_seconds(timestamp), lit(86_400))
        matches_weekday = F.weekday(timestamp) == WEEKDAYS.index(self.weekday)
        return matches_weekday & in_range(
            second_of_day, start_second, end_second, inclusive=False
        )


# Maps alternative genre spellings in the log to the canonical name.
GENRE_ALIASES = {"hip": "hiphop", "hop": "hiphop", "hip-hop": "hiphop"}
CANDIDATE_SPELLINGS = ("hip", "hop", "hip-hop", "hip hop", "hiphop")

TIME_SLOTS = {
    "monday_morning": TimeSlot("Monday", time(7), time(11)),
    "friday_evening": TimeSlot("Friday", time(17), time(23)),
}

UNKNOWN_SOURCE = "unknown"

_REACH_KEYS = ["item_topic", "event_name"]


def audience_taste_job(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: Mapping[str, TimeSlot] = TIME_SLOTS,
    aliases: Mapping[str, str] = GENRE_ALIASES,
    top: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank each age segment's most played topics, overall (slot 'all') and per weekday time slot.

    Outputs ``top_topics``, ``plays_by_weekday`` and a ``quality`` report from before and after
    cleaning.
    """
    # Retried events differ only in ID and load time, so drop both columns before deduplicating.
    log_df = read_table(spark, data_dir, "feed_log").drop("event_id", "loaded_at")
    raw_df = stage_to_parquet(deduplicate_with_counts(log_df))
    plays = _clean_plays(raw_df.drop(COPIES_COL), aliases)

    event_time = from_epoch("ts")
    slot_labels = [when(slot.holds(event_time), name) for name, slot in slots.items()]
    # Both reports aggregate these totals. Slot 0 ("all") counts every play exactly once.
    totals = materialize(
        plays.select(
            "*", posexplode(array(lit("all"), *slot_labels)).alias("slot_no", "slot")
        )
        .dropna(subset=["slot"])
        .groupBy(
            "age_segment",
            "slot_no",
            "slot",
            "item_topic",
            weekday_name(event_time).alias("day"),
        )
        .agg(F.sum(COPIES_COL).alias("plays"))
    )
    counts = totals.groupBy("age_segment", "slot", "item_topic").agg(
        F.sum("plays").alias("plays")
    )
    top_topics = get_top_k(
        counts, [desc("plays"), "item_topic"], top, by=["age_segment", "slot"]
    )
    outputs = {
        "top_topics": top_topics.select(
            "age_segment", "slot", "place", "item_topic", "plays"
        ),
        "plays_by_weekday": compute_crosstab(
            totals.filter(col("slot_no") == 0),
            ["age_segment"],
            "day",
            WEEKDAYS,
            weight="plays",
        ),
        "quality": build_quality_report({"raw": raw_df, "clean": plays}),
    }
    return write_output_tables(outputs, output_dir)["top_topics"]


def _clean_plays(distinct_plays: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Clean and deduplicate plays; ``copies`` counts rows that differed only in topic spelling."""
    plays = distinct_plays.dropna(subset=["item_topic", "age_segment"])
    source = col("source_topic")
    topic = col("item_topic")
    # Cleaning can only create duplicates among rows with an unknown source or an aliased topic.
    # All other rows stay distinct and skip the second shuffle.
    has_aliases = topic.isin([*aliases, *aliases.values()])
    needs_dedup = source.isNull() | (source == UNKNOWN_SOURCE) | has_aliases
    filled_df = (
        plays.filter(needs_dedup).fillna(UNKNOWN_SOURCE, ["source_topic"]).distinct()
    )
    deduped_df = stage_to_parquet(
        deduplicate_with_counts(
            filled_df.withColumn("item_topic", map_values(topic, aliases, topic))
        )
    )
    return deduped_df.unionByName(
        plays.filter(~needs_dedup.eqNullSafe(True)).withColumn(COPIES_COL, lit(1))
    )


def spelling_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[str] = CANDIDATE_SPELLINGS,
) -> DataFrame:
    """Rank item topics by frequency and flag which candidate alias spellings occur in the log."""
    topic = col("item_topic")
    log_df = read_table(spark, data_dir, "feed_log")
    counts = profiling.value_counts(log_df, "item_topic", candidates)
    return add_row_numbers(counts, [topic.isNull(), desc("n"), topic]).select(
        topic,
        "n",
        topic.isin(list(candidates)).eqNullSafe(True).alias("is_candidate"),
        (col("n") > 0).cast("int").alias("occurs"),
        col("place").cast("int"),
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed log's string columns and dates: count, distinct count, mode, min and max."""
    columns = {
        name: name
        for name in ("event_name", "item_topic", "source_topic", "age_segment")
    }
    log_df = read_table(spark, data_dir, "feed_log")
    return profiling.describe_categorical(
        log_df, {**columns, "event_date": _get_event_date()}
    )


def approx_topic_reach(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches of users per topic and event, and estimate reach.

    The log is merged into the stored sketches, so late data can only increase a day's reach. A row
    is new only if loaded after its sketch's ``loaded_at`` watermark, so loads may overlap or
    repeat. The result has rows for each stored day, plus overall rows with a null ``event_date``.
    """
    store_dir = store_dir or create_scratch_dir(spark, "topic-reach")
    table = _get_reach_table(spark, store_dir)
    keys = [*_REACH_KEYS, "event_date"]
    log_df = read_table(spark, data_dir, "feed_log").dropna(
        subset=[*_REACH_KEYS, "user_id"]
    )
    watermarks = (
        table.snapshot().read().select(*keys, col("loaded_at").alias("counted_to"))
    )
    sketches = build_user_sketches(
        lookup_join(log_df.select("*", _get_event_date()), watermarks, keys),
        "user_id",
        keys,
        count_if(col("loaded_at") <= col("counted_to")).alias("n_counted"),
        F.max("loaded_at").alias("loaded_at"),
    )
    table.append(sketches.withColumn("n_rows", col("n_rows") - col("n_counted")))
    return union_all(
        [estimate_distinct_users(table.read(), keys), topic_reach(spark, store_dir)]
    )


def topic_reach(
    spark: SparkSession,
    store_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Estimate distinct users per topic and event over a date range, using only stored sketches."""
    sketches = (
        _get_reach_table(spark, store_dir)
        .read()
        .filter(in_range("event_date", start, end))
    )
    return estimate_distinct_users(sketches, _REACH_KEYS)


def _get_reach_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy(*_REACH_KEYS, "event_date").agg(
            F.sum("n_rows").alias("n_rows"),
            hll_union_agg("sketch").alias("sketch"),
            F.max("loaded_at").alias("loaded_at"),
        )

    schema = """
        item_topic string, event_name string, event_date date, n_rows bigint, sketch binary,
        loaded_at timestamp"""
    return VersionedTable(
        spark, f"{store_dir}/topic_reach", schema, col("event_date"), merge_sketches
    )


def _get_event_date() -> Column:
    return to_date(from_epoch("ts")).alias("event_date")
