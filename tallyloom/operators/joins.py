"""Join helpers that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tallyloom.functions.columns import all_of, to_column
from tallyloom.functions.numeric import total
from tallyloom.workspace import materialize

MAX_BROADCAST_BYTES_KEY = "spark.tallyloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# A key is hot if its share of the rows exceeds this, so there are fewer than 10,000 hot keys.
HOT_KEY_THRESHOLD = 1e-4

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_BYTES_PER_FIELD = 16


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row, or nulls if it is empty."""
    summary_struct = summary.select(struct("*")).scalar()
    return (
        df.select("*", summary_struct.alias("_summary"))
        .select("*", "_summary.*")
        .drop("_summary")
    )


def outer_join_totals(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum additive measures by ``keys`` across DataFrames, as a zero-filled full outer join."""
    unioned = union_all(dfs)
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*[total(name).alias(name) for name in measures])


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and sums all other columns."""
    return lambda df: outer_join_totals([df], keys)


def compute_join_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary of key overlap and the rows a join would drop or duplicate.

    The metrics come from per-key row counts, so the join itself is never executed. Null keys never
    match. ``is_safe`` is true if every left row has exactly one match.
    """
    sides = [
        df.select(to_column(key).alias("key"), lit(1).alias(side))
        for side, df in (("left", left), ("right", right))
    ]
    has_key = col("key").isNotNull()
    left_count = col("left")
    match_count = when(has_key, col("right")).otherwise(0)
    return outer_join_totals(sides, ["key"]).agg(
        total(left_count).alias("left_rows"),
        count_if(has_key & (left_count > 0)).alias("left_keys"),
        count_if(match_count > 0).alias("right_keys"),
        count_if((left_count > 0) & (match_count > 0)).alias("shared_keys"),
        total(left_count, where=match_count == 0).alias("unmatched_rows"),
        total(left_count * match_count).alias("joined_rows"),
        (total(left_count, where=match_count != 1) == 0).alias("is_safe"),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{position}" for position, key in enumerate(on)}
    condition = all_of(
        to_column(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    settled: bool = False,
    before_rereading: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``lookup`` with null-safe keys and skew handling.

    ``lookup`` must have at most one row per key. If its estimated size is within
    ``spark.tallyloom.maxBroadcastBytes``, it is broadcast and the facts are not shuffled.
    Otherwise only the rows for hot keys are broadcast, and the remaining, unskewed facts use a
    shuffle join. Set ``settled`` if the lookup is already checkpointed.

    A lookup too large to broadcast requires several passes over the facts. Only in that case is
    ``before_rereading`` applied to them first, e.g. to stage facts that are expensive to compute.
    """
    if not on:
        return cross_join_summary(facts, lookup)
    lookup = lookup if settled else materialize(lookup)
    if _estimate_size_bytes(lookup) <= get_max_broadcast_bytes(facts):
        return null_safe_join(facts, broadcast(lookup), on, "left")

    facts = before_rereading(facts) if before_rereading else facts
    hot_lookup = materialize(
        null_safe_join(find_hot_keys(facts, on), lookup, on, "left")
    )
    cold_facts = null_safe_join(
        facts, broadcast(hot_lookup.select(*on)), on, "left_anti"
    )
    return null_safe_join(cold_facts, lookup, on, "left").unionByName(
        null_safe_join(facts, broadcast(hot_lookup), on)
    )


def find_hot_keys(
    facts: DataFrame, on: Sequence[str], share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return repeated keys with more than ``share`` of the rows (fewer than 1 / ``share`` keys)."""
    key_counts = facts.groupBy(*on).agg(count("*").alias("_rows"))
    threshold = key_counts.agg(greatest(F.sum("_rows") * share, lit(1))).scalar()
    return key_counts.filter(col("_rows") > threshold).drop("_rows")


def get_max_broadcast_bytes(df: DataFrame) -> int:
    """Return the library's broadcast size limit in bytes from the session config."""
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    variable_widths = [
        zeroifnull(octet_length(to_column(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = sum(
        variable_widths, lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    )
    return df.agg(total(row_bytes)).first()[0]
