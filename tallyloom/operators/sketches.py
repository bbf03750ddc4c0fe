"""Approximate distinct user counts from daily HyperLogLog sketches, mergeable over any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from tallyloom.functions.columns import ColumnOrName

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_user_sketches(
    events: DataFrame, user_col: str, by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Return each group's exact ``n_rows``, an HLL ``sketch`` of its users and ``extra_aggs``."""
    return events.groupBy(*by).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(user_col, HLL_LG_CONFIG_K).alias("sketch"),
        *extra_aggs,
    )


def estimate_distinct_users(
    sketches: DataFrame, by: Sequence[ColumnOrName]
) -> DataFrame:
    """Merge each group's sketches into total ``n_rows`` and estimated distinct ``est_users``."""
    # The estimate of a sketch that has never been merged depends on insertion order.
    # Union the sketch with itself so the estimate depends only on the set of users.
    merged_sketch = hll_union_agg("sketch")
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return sketches.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), estimate.alias("est_users")
    )
